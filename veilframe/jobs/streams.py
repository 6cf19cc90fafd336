"""Streaming jobs that process the files added since the last run with the same target and return the result."""

from pyspark.sql import DataFrame, SparkSession

from veilframe import limits
from veilframe.jobs.inputs import CUSTOMER_FIELDS, read_text_table
from veilframe.operators.mirror import RedactedMirror
from veilframe.plans.shaping import repartition_small_input
from veilframe.plans.workspace import make_unique_path
from veilframe.sources.databases import ParquetFolder
from veilframe.sources.files import Files
from veilframe.streaming.logs import LOG_SCHEMA, HourlyRedactionCounts, RedactedLogTable
from veilframe.streaming.runner import read_parquet_stream
from veilframe.streaming.statements import (
    STATEMENT_SCHEMA,
    RejectionBursts,
    StatementValidator,
)
from veilframe.streaming.tables import DailyProfile, merge_change_feed
from veilframe.streaming.tool_calls import CALL_SCHEMA, ToolCallAuditLog

SCHEMAS = {
    "app_logs": LOG_SCHEMA,
    "statement_log": STATEMENT_SCHEMA,
    "tool_calls": CALL_SCHEMA,
    "customer_changes": "change_id bigint, customer_id bigint, op string, changed_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in CUSTOMER_FIELDS),
    "payments": "payment_id bigint, customer_id bigint, account_id bigint, invoice_no string, attempt int, "
    "email string, amount decimal(12,2), currency string, status string, paid_at timestamp_ntz, memo string",
}


def stream_redact_logs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Redact incoming log lines and write each exactly once to a table that is safe to share."""
    table = RedactedLogTable(spark, target or make_unique_path(spark, "redacted-log"))
    table.follow(
        _read_stream(spark, data_dir, "app_logs", files_per_batch)
    ).awaitTermination()
    return table.read()


def stream_exposure_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly counts of the sensitive values that each service writes to its logs."""
    hourly_counts = HourlyRedactionCounts(
        spark, target or make_unique_path(spark, "exposure")
    )
    hourly_counts.follow(
        _read_text_stream(spark, data_dir, "app_logs", files_per_batch)
    ).awaitTermination()
    return hourly_counts.read()


def stream_statement_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Redact incoming statements and route them to the accepted or rejected table."""
    validator = StatementValidator(spark, target or make_unique_path(spark, "gate"))
    validator.follow(
        _read_stream(spark, data_dir, "statement_log", files_per_batch)
    ).awaitTermination()
    return validator.read()


def stream_rejection_bursts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Detect bursts of rejected statements per user."""
    bursts = RejectionBursts(spark, target or make_unique_path(spark, "bursts"))
    bursts.follow(
        _read_text_stream(spark, data_dir, "statement_log", files_per_batch)
    ).awaitTermination()
    return bursts.read()


def stream_tool_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Record the outcome of each incoming tool call and maintain daily totals."""
    audit_log = ToolCallAuditLog(spark, target or make_unique_path(spark, "calls"))
    audit_log.record(
        _read_text_stream(spark, data_dir, "tool_calls", files_per_batch)
    ).awaitTermination()
    audit_log.total().awaitTermination()
    return audit_log.daily_totals()


def stream_mirror_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Merge the streaming change feed into the redacted customer mirror."""
    mirror_path = target or make_unique_path(spark, "mirror")
    mirror = RedactedMirror(spark, mirror_path, key="id")
    mirror.start_from(read_text_table(spark, data_dir, "app_customers"))
    changes = _read_stream(
        spark, data_dir, "customer_changes", files_per_batch
    ).withColumnRenamed("customer_id", "id")
    merge_change_feed(mirror, changes, f"{mirror_path}/_progress").awaitTermination()
    return mirror.read()


def stream_column_profile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a daily column profile of the payments table."""
    profile = DailyProfile(
        spark,
        target or make_unique_path(spark, "profile"),
        moment="paid_at",
        day="paid_on",
    )
    profile.follow(
        _read_stream(spark, data_dir, "payments", files_per_batch)
    ).awaitTermination()
    return profile.read()


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    return read_parquet_stream(
        spark,
        ParquetFolder(spark, data_dir).path(table_name),
        SCHEMAS[table_name],
        files_per_batch,
    )


def _read_text_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream, repartitioning it if small so text matching before the first shuffle uses all cores."""
    size = Files(spark, data_dir).size(ParquetFolder(spark, data_dir).path(table_name))
    return repartition_small_input(
        _read_stream(spark, data_dir, table_name, files_per_batch), size
    )
