"""Allow or block URLs using a table of pattern rules, without evaluating every rule against every URL.

A pattern is a host, optionally followed by a path: ``example.com/en/``. It matches that host and its subdomains when
its path is a prefix of the URL's path. ``*`` matches any characters within the host or within the path, and a trailing
``$`` anchors the end of the path. Hosts are ASCII case-insensitive; paths are case-sensitive.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by its literal token that occurs in the
fewest URLs, and each URL is tested only against the regexes of rules indexed under its own tokens. The rules, index and
candidates are all DataFrames, so the same steps handle a short list or millions of rules.

Long URLs are matched without truncation. An empty pages table produces empty output, and an empty rules table yields
the default verdict. Input columns with the same names as the added ones are overwritten; all others are unchanged.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from veilframe.functions.quoting import column, unique_column_name
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_CATCH_ALL_TOKEN = (
    ""  # Added to every URL's tokens; indexes rules that have no literal token
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    pattern: str
    verdict: str
    priority: int = 0


def rules_to_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to a DataFrame."""
    return create_local_df(spark, rules, "pattern string, verdict string, priority int")


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, including any user or port, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (null and ``default`` if none matches).

    ``rules`` has columns ``pattern, verdict, priority``. Precedence goes to the highest priority, then the longest
    pattern, then ``block``, then the last pattern in code point order. Rules with a null pattern or verdict are
    ignored, and a null priority defaults to 0. A URL that is null or has no ``://`` gets an empty host and path.
    Duplicate rows are preserved. Rows may be shuffled once, so drop large, unneeded columns first.
    """
    host = host_of(column(url))
    path = path_of(column(url))
    addresses_df = pages.select(concat(host, path).alias("address"))
    matches_df = candidate_rules(
        addresses_df, find_candidate_rules(rules, addresses_df)
    ).filter(regexp_like("address", "regex"))
    precedence = struct(
        "priority", length("pattern").alias("length"), "verdict", "pattern"
    )
    address_col = unique_column_name("_address", pages)
    rule_col = unique_column_name("_rule", pages)
    best_matches_df = matches_df.groupBy(col("address").alias(address_col)).agg(
        F.max(precedence).alias(rule_col)
    )

    parsed_df = pages.withColumns({"host": host, "path": path}).withColumn(
        address_col, concat("host", "path")
    )
    joined_df = skew_aware_join(
        parsed_df, best_matches_df, [address_col], spread_by=url
    )
    verdict = coalesce(col(rule_col)["verdict"], lit(default))
    return joined_df.withColumns(
        {"rule": col(rule_col)["pattern"], "verdict": verdict}
    ).drop(address_col, rule_col)


def find_candidate_rules(rules: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and index ``token``: the rarest in ``addresses_df``, then the longest."""
    rules = rules.selectExpr(
        "pattern", "verdict", "nvl(priority, 0) AS priority"
    ).dropna()
    host = _lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    rule_tokens_df = rules.select(
        "*",
        _build_rule_regex(host, path).alias("regex"),
        explode(_required_tokens(host, path)).alias("token"),
    )

    counts_df = (
        addresses_df.select(explode(_tokens(col("address"))).alias("token"))
        .groupBy("token")
        .count()
    )
    counts_df = counts_df.join(
        rule_tokens_df.select("token").distinct(), "token", "left_semi"
    )
    joined_df = skew_aware_join(
        rule_tokens_df, counts_df, ["token"], spread_by="pattern"
    )
    token_rank = struct(coalesce("count", lit(0)), -length("token"), "token")
    index_df = joined_df.groupBy("pattern", "verdict", "priority", "regex").agg(
        F.min(token_rank)["token"].alias("token")
    )
    return materialize(index_df, "url-rule-index")


def candidate_rules(addresses_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join each ``address`` (host and path) to the rules indexed under its tokens."""
    tokens_df = addresses_df.withColumn("token", explode(_tokens(col("address"))))
    return skew_aware_join(
        tokens_df, index_df, ["token"], spread_by="address", how="inner"
    )


def _tokens(address: Column) -> Column:
    return array_union(split(address, "[^A-Za-z0-9]+"), array(lit(_CATCH_ALL_TOKEN)))


def _required_tokens(host: Column, path: Column) -> Column:
    """Return the tokens every matching URL must contain: those not adjacent to a wildcard or an unanchored path end."""
    pattern = concat(host, path, when(path != "", "*").otherwise(""))
    literal_tokens = regexp_extract_all(
        pattern, lit("(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"), 0
    )
    return when(size(literal_tokens) > 0, literal_tokens).otherwise(
        array(lit(_CATCH_ALL_TOKEN))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex. Atomic groups match each literal segment at its first occurrence to avoid backtracking."""

    def glob_to_regex(pattern: Column, wildcard: str) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(f")(?>{wildcard}*?"))

    path_regex = regexp_replace(glob_to_regex(path, "."), r"\\\$\z", r"\\z")
    return format_string(
        r"(?s)^(?>(?:[^/]*?\.)??%s(?=/|\z))(?>%s)",
        glob_to_regex(host, "[^/]"),
        path_regex,
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
