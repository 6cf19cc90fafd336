"""Audit the log of SQL statements that clients sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veilframe.functions.statements import normalize_sql
from veilframe.jobs.inputs import read_catalog, read_text_table
from veilframe.operators import statement_audit


def normalize_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip comments and collapse whitespace in each statement."""
    return _read_statement_log(spark, data_dir).select(
        "statement_id", normalize_sql(col("sql_text")).alias("normalized")
    )


def classify_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement as read-only or rejected, with the rejection reason."""
    classified_df = statement_audit.classify(_read_statement_log(spark, data_dir))
    return classified_df.select(
        "statement_id", "is_read_only", "reason", "lead_keyword", "forbidden"
    )


def rejections_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statements rejected by the read-only check per user and day, broken down by reason."""
    return statement_audit.rejections_by_user(_read_statement_log(spark, data_dir))


def forbidden_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forbidden write and session keywords, whether they lead a statement or are embedded in a read query."""
    return statement_audit.forbidden_keyword_counts(
        _read_statement_log(spark, data_dir)
    )


def gate_quoting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that the read-only check misclassifies because it ignores quoting."""
    return statement_audit.find_quoting_misclassifications(
        _read_statement_log(spark, data_dir)
    )


def guard_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose accepted statements alias or probe a secret, write to a table or bypass a row limit."""
    return statement_audit.summarize_guard_bypasses(
        _read_statement_log(spark, data_dir)
    )


def table_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the relations read by accepted statements, with user counts and whether they have secret-named columns."""
    return statement_audit.summarize_table_access(
        _read_statement_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def retries_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how quickly clients retry successfully after each rejected statement."""
    return statement_audit.find_retries_after_rejection(
        _read_statement_log(spark, data_dir)
    )


def slow_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the query patterns of accepted statements that would hit the statement timeout."""
    return statement_audit.find_slow_query_patterns(
        _read_statement_log(spark, data_dir)
    )


def _read_statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "statement_log")
