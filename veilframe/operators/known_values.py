"""Redact an owner's known values, such as names and identifiers, that pattern-based rules cannot detect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    length,
    regexp_count,
    regexp_replace,
    transform,
    trim,
    when,
)

from veilframe.functions.quoting import column
from veilframe.functions.rules import redaction_marker
from veilframe.functions.text import redact_text
from veilframe.plans.joins import skew_aware_join

KNOWN_MARKER = redaction_marker("known")


def redact_known_values(
    texts_df: DataFrame,
    owners_df: DataFrame,
    owner_col: str,
    fields: Sequence[str],
    text_col: str = "text",
    min_length: int = 6,
) -> DataFrame:
    """Redact each text, dropping ``text_col`` and ``owner_col`` and appending ``safe_text`` and ``known_hits``.

    The text rules run first. Each contiguous span covered by exact matches of the owner's ``fields``, including
    overlapping matches, is then replaced with one marker. Values are trimmed, and ignored if shorter than ``min_length``.
    ``owners_df`` must be unique on ``owner_col``. Texts with no matching owner only get the text rules. Nulls are preserved.
    """
    values = array(*[trim(column(field)) for field in fields])
    known_df = owners_df.select(
        column(owner_col),
        F.filter(values, lambda value: length(value) >= min_length).alias("_known"),
    )
    passthrough_cols = [
        name for name in texts_df.columns if name not in (owner_col, text_col)
    ]
    joined_df = skew_aware_join(
        texts_df, known_df, [owner_col], spread_by=text_col
    ).withColumn("_text", redact_text(column(text_col)))
    matched_values = F.filter("_known", lambda value: col("_text").contains(value))
    joined_df = joined_df.withColumn(
        "_covered", concat_ws("|", transform(matched_values, _inside_occurrence))
    )
    has_match = col("_covered") != ""
    span_pattern = format_string("(?s)(?:(?:%s).)++", "_covered")
    safe_text = when(
        has_match, regexp_replace("_text", span_pattern, KNOWN_MARKER)
    ).otherwise(col("_text"))
    hit_count = when(has_match, regexp_count("_text", span_pattern)).otherwise(0)
    return joined_df.select(
        *map(column, passthrough_cols),
        safe_text.alias("safe_text"),
        hit_count.alias("known_hits")
    )


def _inside_occurrence(value: Column) -> Column:
    """Build a zero-width regex that matches before each character of any occurrence of ``value``."""
    return format_string(
        "(?<=(?=%s).{0,%d})",
        regexp_replace(value, r"\p{Punct}", r"\\$0"),
        length(value) - 1,
    )
