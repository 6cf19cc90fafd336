"""Detect leaked secrets and values that redaction misses. Results never contain the secrets themselves.

Rows with the same id are duplicates. They are deduplicated after findings are extracted from the text, which avoids
shuffling the full text just to drop duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from veilframe.functions.measures import character_entropy
from veilframe.functions.quoting import column, sql_name, sql_string
from veilframe.functions.rules import VENDOR_KEYS, rules_of
from veilframe.functions.text import extract_matches, redact_text, trace_redaction
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import evaluate_once, union_all

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"


def find_leaked_credentials(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report each distinct vendor key by SHA-256 fingerprint, with its kind, count, sources and first/last seen times.

    Each source must have three columns, in this order: row id, timestamp and text.
    """
    kinds = lit([rule.kind for rule in VENDOR_KEYS])

    def extract_findings(source_name: str, source_df: DataFrame) -> DataFrame:
        matches = trace_redaction(col("text"), VENDOR_KEYS)["removed"]
        matches_df = source_df.toDF("row_id", "seen_at", "text").select(
            "row_id", "seen_at", posexplode(matches)
        )
        return matches_df.select(
            lit(source_name).alias("source"),
            "row_id",
            "pos",
            "seen_at",
            sha2("col.value", 256).alias("fingerprint"),
            element_at(kinds, col("col.rule_no")).alias("kind"),
        )

    findings_df = union_all(
        extract_findings(name, source_df) for name, source_df in sources.items()
    ).distinct()
    return findings_df.groupBy("fingerprint", "kind").agg(
        count("*").alias("occurrences"),
        sort_array(collect_set("source")).alias("sources"),
        *_seen("seen_at"),
    )


def find_leaked_key_owners(
    logs_df: DataFrame, stored_keys_df: DataFrame, kind: str
) -> DataFrame:
    """Find customers whose stored key appears in the logs, counting all such lines and those not attributed to them.

    ``logs_df`` has ``log_id, logged_at, customer_id, message``; ``stored_keys_df`` has a customer id and a key of ``kind``.
    Lines are aggregated per key before joining to owners, which avoids a many-to-many join on widely shared keys.
    """
    (rule,) = rules_of(kind)
    matched_key = explode(extract_matches(col("message"), rule)).alias("key")
    lines_df = logs_df.select(
        "log_id", "logged_at", "customer_id", matched_key
    ).distinct()
    per_subject_df = lines_df.groupBy("key", "customer_id").agg(
        count("*").alias("lines"), *_seen("logged_at")
    )
    per_key_df = per_subject_df.groupBy("key").agg(
        F.sum("lines").alias("log_lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    owners_df = stored_keys_df.toDF("customer_id", "key").filter("key IS NOT NULL")
    leaked_df = skew_aware_join(
        owners_df, per_key_df, ["key"], spread_by="customer_id", how="inner"
    )
    own_lines_df = per_subject_df.selectExpr(
        "key AS own_key", "customer_id AS subject", "lines AS own_lines"
    )
    # Null-safe equality adds no IS NOT NULL filter to this side, so both branches reuse one scan of the logs.
    return leaked_df.join(
        own_lines_df, expr("key = own_key AND customer_id <=> subject"), "left"
    ).selectExpr(
        "customer_id",
        "log_lines",
        "log_lines - nvl(own_lines, 0) AS other_lines",
        "first_seen",
        "last_seen",
    )


def measure_residual_leaks(
    logs_df: DataFrame,
    customers_df: DataFrame,
    fields: Sequence[str],
    min_length: int = 6,
) -> DataFrame:
    """For each field, count lines containing the customer's own value before and after redaction, with the miss rate.

    ``logs_df`` has ``log_id, customer_id, message``; ``customers_df`` has a unique ``customer_id`` and ``fields``.
    """
    trimmed_exprs = [f"trim({sql_name(field)})" for field in fields]
    values_sql = ", ".join(
        f"if(length({value}) >= {int(min_length)}, {value}, NULL)"
        for value in trimmed_exprs
    )
    known_df = customers_df.selectExpr("customer_id", f"array({values_sql}) AS known")

    def build_match_bitmask(text_col: str) -> Column:
        return expr(
            " + ".join(
                f"if(contains({text_col}, known[{bit}]), {1 << bit}L, 0L)"
                for bit in range(len(fields))
            )
        )

    lines_df = logs_df.select("log_id", "customer_id", "message").dropna()
    lines_df = skew_aware_join(
        lines_df, known_df, ["customer_id"], spread_by="log_id", how="inner"
    )
    exposed_df = evaluate_once(lines_df, before=build_match_bitmask("message")).filter(
        "before != 0"
    )
    bitmasks_df = exposed_df.withColumn("redacted", redact_text(col("message"))).select(
        "log_id",
        "customer_id",
        "before",
        build_match_bitmask("redacted").bitwiseAND(col("before")).alias("after"),
    )
    count_exprs = [
        expr(f"sum(getbit({phase}, {bit})) AS {phase}{bit}")
        for phase in ("before", "after")
        for bit in range(len(fields))
    ]
    total_exprs = [
        f"struct({sql_string(field)} AS field, nvl(sum(before{bit}), 0) AS lines_before, "
        f"nvl(sum(after{bit}), 0) AS lines_after, count_if(after{bit} > 0) AS customers_after)"
        for bit, field in enumerate(fields)
    ]
    per_customer_df = bitmasks_df.distinct().groupBy("customer_id").agg(*count_exprs)
    per_field_df = per_customer_df.selectExpr(
        f"inline_outer(array({', '.join(total_exprs)}))"
    )
    return per_field_df.withColumn(
        "miss_rate", try_divide("lines_after", "lines_before")
    )


def find_high_entropy_tokens(
    df: DataFrame,
    id_col: str,
    text_col: str,
    min_length: int = 32,
    min_bits: float = 4.3,
) -> DataFrame:
    """Locate long, high-entropy tokens that remain after redaction. Hex digests fall below the default ``min_bits``."""
    token_pattern = f"{_TOKEN_CHAR}{{{int(min_length)},}}"
    # Markers are bracketed, so redaction never lengthens a token. Rows without a long token can be skipped.
    candidates_df = evaluate_once(
        df, _suspect=column(text_col).rlike(token_pattern)
    ).filter("_suspect")
    redacted_df = candidates_df.select(
        column(id_col), redact_text(column(text_col)).alias("_text")
    )
    tokens = regexp_extract_all("_text", lit(token_pattern), 0)
    gaps = split("_text", token_pattern)
    segments_df = redacted_df.select(
        column(id_col), posexplode(arrays_zip(gaps.alias("gap"), tokens.alias("run")))
    )
    token_stats_df = segments_df.filter("col.run IS NOT NULL").select(
        column(id_col),
        "pos",
        length("col.gap").alias("gap_length"),
        length("col.run").alias("run_length"),
        character_entropy(col("col.run")).alias("entropy"),
    )
    end_pos = F.sum(col("gap_length") + col("run_length")).over(
        Window.partitionBy(column(id_col)).orderBy("pos")
    )
    start_pos = (end_pos - col("run_length") + 1).cast("int")
    positions_df = token_stats_df.distinct().select(
        column(id_col), start_pos.alias("start_pos"), "run_length", "entropy"
    )
    return positions_df.filter(col("entropy") > min_bits)


def leaking_names(df: DataFrame, id_col: str, names: Column) -> DataFrame:
    """Report the rows where the text rules would redact at least one of ``names``, such as map keys."""
    name_pairs = transform(
        array_distinct(names),
        lambda name: struct(name.alias("raw"), redact_text(name).alias("redacted")),
    )
    leaks = F.filter(name_pairs, lambda pair: pair["raw"] != pair["redacted"])[
        "redacted"
    ]
    leaks_df = evaluate_once(df, _leaks=leaks).filter(size("_leaks") > 0)
    return leaks_df.select(
        column(id_col).alias("row_id"),
        size("_leaks").alias("leaking_names"),
        sort_array(array_distinct("_leaks")).alias("redacted_names"),
    ).distinct()


def _seen(timestamp_col: str) -> tuple[Column, Column]:
    return F.min(timestamp_col).alias("first_seen"), F.max(timestamp_col).alias(
        "last_seen"
    )
