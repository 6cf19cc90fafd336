"""Audit reports over a SQL statement log. Logged statements are never executed.

The log has ``statement_id, session_id, db_user, issued_at, sql_text, duration_ms``. Rows with the same id are
duplicates. Reports deduplicate after classifying the text, so only the classification results are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    struct,
    when,
)

from veilframe import limits
from veilframe.functions import statements
from veilframe.functions.measures import micros_between
from veilframe.functions.names import split_table_name
from veilframe.operators.catalog import Catalog
from veilframe.plans.ordering import with_range_blocks
from veilframe.plans.shaping import evaluate_once

REASONS = ("empty", "multiple_statements", "bad_lead", "forbidden_keyword")


def classify(df: DataFrame, sql: Column | str = "sql_text") -> DataFrame:
    """Classify each statement with a keyword check that ignores quoting and grammar, so it errs towards rejection.

    Adds ``normalized``, ``lead_keyword``, ``forbidden``, ``reason`` (the first of ``REASONS`` that applies, else
    null) and ``is_read_only``.
    """
    sql_col = col(sql) if isinstance(sql, str) else sql
    upper_sql = col("_upper")
    normalized = df.withColumn("_sql", sql_col).withColumn(
        "_normalized", statements.normalize_sql(col("_sql"))
    )
    normalized = normalized.withColumn("_upper", expr("upper(nvl(_normalized, ''))"))
    scanned = evaluate_once(
        normalized,
        normalized=col("_normalized"),
        lead_keyword=statements.lead_keyword(upper_sql),
        forbidden=statements.find_forbidden_keywords(upper_sql),
        _several=statements.has_multiple_statements(upper_sql),
    )
    reason = (
        when(col("lead_keyword").isNull(), "empty")
        .when(col("_several"), "multiple_statements")
        .when(
            ~col("lead_keyword").isin(*statements.READ_ONLY_LEAD_KEYWORDS), "bad_lead"
        )
        .when(size("forbidden") > 0, "forbidden_keyword")
    )
    result_columns = {"reason": reason, "is_read_only": reason.isNull()}
    return scanned.withColumns(result_columns).drop(
        "_sql", "_normalized", "_upper", "_several"
    )


def rejections_by_user(log: DataFrame) -> DataFrame:
    """Count statements, sessions, accepted statements and rejections by reason for each user and day."""
    issued_on = col("issued_at").cast("date").alias("issued_on")
    classified = (
        classify(log)
        .select("statement_id", "session_id", "db_user", issued_on, "reason")
        .distinct()
    )
    return classified.groupBy("db_user", "issued_on").agg(
        count("*").alias("statements"),
        count_distinct("session_id").alias("sessions"),
        count_if(col("reason").isNull()).alias("read_only"),
        *[count_if(col("reason") == reason).alias(reason) for reason in REASONS],
        (count("reason") / count("*")).alias("rejected_share"),
    )


def forbidden_keyword_counts(log: DataFrame) -> DataFrame:
    """Summarize each forbidden keyword: statement counts (total, leading, inside reads), users and last use."""
    keyword_matches = classify(log).select(
        "statement_id",
        "db_user",
        "issued_at",
        "lead_keyword",
        "reason",
        explode("forbidden").alias("keyword"),
    )
    return (
        keyword_matches.distinct()
        .groupBy("keyword")
        .agg(
            count("*").alias("statements"),
            count_if(col("lead_keyword") == col("keyword")).alias("as_lead"),
            count_if(col("reason") == "forbidden_keyword").alias("inside_reads"),
            count_distinct("db_user").alias("users"),
            F.max("issued_at").alias("last_seen"),
        )
    )


def find_quoting_misclassifications(log: DataFrame) -> DataFrame:
    """Find statements that a quote-aware check classifies differently: rejected reads and accepted writes."""
    # The two checks can only disagree on text that contains a quote or a block comment.
    candidates = log.filter(col("sql_text").rlike(r"['\"]|/\*"))
    baseline = classify(candidates).select(
        "statement_id", "sql_text", col("reason").alias("plain_reason")
    )
    reclassified = classify(baseline, statements.hide_quoted(col("sql_text")))
    finding = when(col("is_read_only"), "wrongly_refused").otherwise("wrongly_accepted")
    return (
        reclassified.filter(col("plain_reason").isNull() != col("is_read_only"))
        .select(
            "statement_id",
            finding.alias("finding"),
            "plain_reason",
            col("reason").alias("quoted_reason"),
        )
        .distinct()
    )


def summarize_guard_bypasses(log: DataFrame) -> DataFrame:
    """Summarize accepted statements by user and bypass type: statement and session counts, first and last use."""
    accepted = evaluate_once(
        classify(log).filter("is_read_only"),
        ways=statements.detect_bypasses(col("sql_text")),
    )
    bypass = explode("ways").alias("bypass")
    bypasses = accepted.select(
        "statement_id", "session_id", "db_user", "issued_at", bypass
    ).distinct()
    return bypasses.groupBy("db_user", "bypass").agg(
        count("*").alias("statements"),
        count_distinct("session_id").alias("sessions"),
        F.min("issued_at").alias("first_seen"),
        F.max("issued_at").alias("last_seen"),
    )


def summarize_table_access(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize accepted statements by relation: statement and user counts, last read and secret column count."""
    relation = explode(statements.extract_relation_names(col("normalized"))).alias(
        "name"
    )
    reads = (
        classify(log)
        .filter("is_read_only")
        .select("statement_id", "db_user", "issued_at", relation)
    )
    reads = (
        reads.withColumn("name", split_table_name(col("name")))
        .select("name.*", "*")
        .drop("name")
        .distinct()
    )
    relation_stats = reads.groupBy("schema_name", "table_name").agg(
        count("*").alias("statements"),
        count_distinct("db_user").alias("users"),
        F.max("issued_at").alias("last_read"),
    )
    return relation_stats.join(
        catalog.secret_column_counts(), ["schema_name", "table_name"], "left"
    )


def find_slow_query_patterns(
    log: DataFrame, timeout_ms: int = limits.STATEMENT_TIMEOUT_MS
) -> DataFrame:
    """Group accepted statements by fingerprint (SQL without literals) and keep groups with a run over the timeout."""
    fingerprint = statements.fingerprint_statement(col("normalized")).alias("shape")
    executions = (
        classify(log)
        .filter("is_read_only")
        .select("statement_id", fingerprint, "duration_ms")
        .distinct()
    )
    fingerprint_stats = executions.groupBy("shape").agg(
        count("*").alias("statements"),
        count_if(col("duration_ms") > timeout_ms).alias("over_timeout"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    return fingerprint_stats.filter("over_timeout > 0")


def find_retries_after_rejection(log: DataFrame) -> DataFrame:
    """Match each rejected statement to its session's next accepted one, with the wait and the rejections in between.

    A session may be too large for one task, so the log is range-partitioned into evenly sized blocks, newest first
    within a session. The next accepted statement comes from the same block or is carried over from preceding blocks.
    """
    newest_first = [desc("issued_at"), desc("statement_id")]
    classified = (
        classify(log)
        .select("statement_id", "session_id", "issued_at", "reason")
        .distinct()
    )
    df = with_range_blocks(classified, ["session_id", *newest_first])

    block_window = Window.partitionBy("session_id", "block").orderBy(*newest_first)
    accepted = when(
        col("reason").isNull(), struct("place", "statement_id", "issued_at")
    )
    df = df.withColumn("place", row_number().over(block_window).cast("bigint"))

    preceding_blocks = (
        Window.partitionBy("session_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = df.groupBy("session_id", "block").agg(
        count("*").alias("size"), F.max(accepted).alias("oldest")
    )
    blocks = blocks.withColumn(
        "offset", coalesce(F.sum("size").over(preceding_blocks), lit(0))
    )
    session_relative = col("oldest").withField(
        "place", col("oldest.place") + col("offset")
    )
    blocks = blocks.withColumn(
        "carried", F.max(session_relative).over(preceding_blocks)
    ).filter("carried IS NOT NULL")
    block_relative = col("carried").withField(
        "place", col("carried.place") - col("offset")
    )
    # Safe to broadcast: only a block's first session can continue from another, so there is at most one row per block.
    lookup = broadcast(
        blocks.select("session_id", "block", block_relative.alias("carried"))
    )

    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rejected = df.withColumn("next", F.max(accepted).over(running_window)).filter(
        "reason IS NOT NULL"
    )
    rejected = rejected.join(lookup, ["session_id", "block"], "left").withColumn(
        "next", coalesce("next", "carried")
    )
    return rejected.withColumn(
        "wait", micros_between(col("issued_at"), col("next.issued_at"))
    ).selectExpr(
        "statement_id",
        "session_id",
        "reason",
        "next.statement_id AS next_accepted_id",
        "place - next.place - 1 AS refused_between",
        "wait DIV 1000 AS wait_ms",
    )
