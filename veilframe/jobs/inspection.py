"""Jobs that run the inspection tools against the application database."""

from pyspark.sql import DataFrame, SparkSession

from veilframe import limits
from veilframe.inspector import Inspector
from veilframe.jobs.inputs import APPLICATION_TABLES, read_table, read_text_table
from veilframe.operators.tool_calls import validate_calls
from veilframe.plans.workspace import make_unique_path, checkpoint
from veilframe.sources.databases import ForeignKey, ParquetFolder
from veilframe.sources.json_lines import write_json_lines


def list_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """List the catalog's relations, counting rows where statistics are missing, and write the listing as JSON."""
    inspector = Inspector(ParquetFolder(spark, data_dir, only=APPLICATION_TABLES))
    listing_df = checkpoint(
        inspector.list_tables(schema, read_table(spark, data_dir, "catalog_tables"))
    )
    write_json_lines(listing_df, target or make_unique_path(spark, "listing"))
    return listing_df


def describe_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Describe the payments table, with its declared keys and three redacted rows, and write the result as JSON."""
    description_df = Inspector(
        ParquetFolder(spark, data_dir), redact=True
    ).describe_table(
        "payments",
        primary_key=["invoice_no", "attempt"],
        foreign_keys=[
            ForeignKey(["customer_id"], "app_customers", ["id"]),
            ForeignKey(["account_id"], "accounts", ["account_id"]),
        ],
    )
    description_df = checkpoint(description_df)
    write_json_lines(description_df, target or make_unique_path(spark, "description"))
    return description_df


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "app_customers",
    limit: int = limits.SAMPLE_LIMIT,
) -> DataFrame:
    """Draw a redacted, uniform random sample of a table, and write it as JSON."""
    inspector = Inspector(
        ParquetFolder(spark, data_dir), redact=True, timeout_ms=limits.BATCH_TIMEOUT_MS
    )
    result = inspector.fetch(inspector.sample_rows(table, limit))
    result.write(spark, target or make_unique_path(spark, "sample"))
    return result.rows


def scan_named_table(
    spark: SparkSession, data_dir: str, table: str = "public.payments"
) -> DataFrame:
    """Return all rows of the named table, unredacted. Names that could allow SQL injection are rejected."""
    return Inspector(ParquetFolder(spark, data_dir)).scan(table)


def validate_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged tool call without executing it."""
    outcomes_df = validate_calls(read_text_table(spark, data_dir, "tool_calls"))
    return outcomes_df.select(
        "call_id", "outcome", "reason", "schema_name", "table_name", "row_limit"
    )
