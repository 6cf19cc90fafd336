"""Columns of JSON payloads: their shape, and typed rows made from them."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, transform, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from veilframe.functions.json_decoding import spell_outlines
from veilframe.functions.json_documents import (
    extract_json_members,
    json_outline,
    redact_json,
)
from veilframe.functions.quoting import column
from veilframe.functions.text import redact_text
from veilframe.functions.values import redact_value
from veilframe.plans.shaping import evaluate_once

LOADED = "loaded"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_JSON_TYPES = (
    (StructType, "object"),
    (StringType, "string"),
    (NumericType, "number"),
    (BooleanType, "boolean"),
)


def profile_json_paths(df: DataFrame, payload: str) -> DataFrame:
    """Per path and JSON type: how many values there are, and in how many rows. Names in paths are redacted."""
    # Most payloads share their outline with many others, so each outline is spelled out only once.
    outlines = (
        df.select(json_outline(column(payload)).alias("outline"))
        .groupBy("outline")
        .count()
    )
    names = transform("outline.names", lambda name: redact_text(name))
    named = (
        evaluate_once(outlines, names=names)
        .filter("names IS NOT NULL")
        .select("names", "outline.paths", "count")
    )
    tallies = named.mapInArrow(
        spell_outlines, "path string, json_type string, occurrences long, payloads long"
    )
    return tallies.groupBy("path", "json_type").agg(
        *[F.sum(name).alias(name) for name in ("occurrences", "payloads")]
    )


def parse_payloads(df: DataFrame, payload: str, declared: StructType) -> DataFrame:
    """Check each payload against a schema of scalars and objects, and redact what it holds.

    Adds ``outcome`` and one column per declared scalar, nested names joined by ``_``; they are null unless the outcome
    is ``loaded``. Undeclared members are dropped. The payload itself is kept, redacted, only where it was not loaded.
    """
    members = list(_members(declared))
    decoded = df.withColumn(
        "_members", extract_json_members(column(payload), [path for path, _ in members])
    )
    found = [col("_members")[place] for place in range(len(members))]
    misfits = [
        _misfit(member, data_type) for member, (_, data_type) in zip(found, members)
    ]
    outcome = (
        when(col("_members").isNull(), MALFORMED)
        .when(array_contains(array(*misfits), True), WRONG_TYPE)
        .otherwise(LOADED)
    )
    loaded = col("outcome") == LOADED
    values = {
        "_".join(path): when(
            loaded,
            redact_value(member["text"].try_cast(data_type), data_type, path[-1]),
        )
        for member, (path, data_type) in zip(found, members)
        if not isinstance(data_type, StructType)
    }
    remainder = redact_json(when(~loaded, column(payload)))
    return (
        decoded.withColumn("outcome", outcome)
        .withColumns({**values, payload: remainder})
        .drop("_members")
    )


def _members(
    struct: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in struct:
        yield (*prefix, field.name), field.dataType
        if isinstance(field.dataType, StructType):
            yield from _members(field.dataType, (*prefix, field.name))


def _misfit(member: Column, data_type: DataType) -> Column:
    """True where the member is present, not null, and not a value of the declared type."""
    expected = next(
        (name for family, name in _JSON_TYPES if isinstance(data_type, family)), None
    )
    if expected is None:
        raise TypeError(
            f"A declared member cannot be of type {data_type.simpleString()}"
        )
    fits = member["json_type"] == expected
    if isinstance(data_type, NumericType):
        fits &= member["text"].try_cast(data_type).isNotNull()
    return (member["json_type"] != "null") & ~fits
