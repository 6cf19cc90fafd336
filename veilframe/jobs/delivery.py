"""Write redacted data for downstream consumers. Every job is safe to interrupt and rerun with the same target."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilframe.jobs.inputs import (
    APPLICATION_TABLES,
    CUSTOMER_FIELDS,
    JSON_COLUMNS,
    read_text_tables,
    read_table,
    read_tables,
    read_text_table,
)
from veilframe.operators.ingest import PayloadStore
from veilframe.operators.known_values import redact_known_values
from veilframe.operators.mirror import RedactedMirror
from veilframe.operators.profiling import report_per_table
from veilframe.operators.publishing import publish_redacted
from veilframe.operators.redaction import redact_table
from veilframe.operators.statement_archive import StatementArchive
from veilframe.plans.shaping import repartition_small_input
from veilframe.plans.workspace import make_unique_path
from veilframe.sources.json_lines import read_json_lines, write_json_lines
from veilframe.sources.replacement import replacing

CHARGE_SCHEMA = (
    "ref string, amount_cents bigint, currency string, client_secret string, "
    "payer struct<name: string, email: string, card: string>"
)


def export_redacted_json(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "payments",
) -> DataFrame:
    """Export a redacted table as JSON Lines, then read back and return the exported records."""
    output_dir = target or make_unique_path(spark, "export")
    redacted_df = redact_table(
        read_text_table(spark, data_dir, table), JSON_COLUMNS.get(table, ())
    )
    write_json_lines(redacted_df, output_dir)
    return read_json_lines(spark, output_dir, redacted_df.schema)


def publish_redacted_database(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a redacted copy of every application table, and return the manifest."""
    tables = read_text_tables(spark, data_dir, *APPLICATION_TABLES)
    return publish_redacted(
        tables, target or make_unique_path(spark, "database"), JSON_COLUMNS
    )


def ingest_charge_webhooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest charge webhooks into a typed, redacted table, quarantine invalid payloads, and return all outcomes."""
    output_dir = target or make_unique_path(spark, "charges")
    charge_store = PayloadStore(
        spark, output_dir, "hook_id", "payload", StructType.fromDDL(CHARGE_SCHEMA)
    )
    charge_store.ingest(
        read_table(spark, data_dir, "webhooks").filter("topic = 'charge'")
    )
    return charge_store.outcomes()


def redacted_mirror_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the customer CDC feed into the redacted mirror table, and return the updated table."""
    customers_df, changes_df = read_tables(
        spark, data_dir, "app_customers", "customer_changes"
    ).values()
    mirror = RedactedMirror(
        spark, target or make_unique_path(spark, "mirror"), key="id"
    )
    mirror.start_from(repartition_small_input(customers_df))
    mirror.apply(changes_df.withColumnRenamed("customer_id", "id"))
    return mirror.read()


def publish_statement_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Publish a date range (all dates by default) to the statement audit table, and return that table."""
    archive = StatementArchive(spark, target or make_unique_path(spark, "statements"))
    archive.publish(
        read_text_table(spark, data_dir, "statement_log"), first_day, last_day
    )
    return archive.read()


def scrub_known_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Redact each customer's known values from their logs and tickets, and publish them partitioned by table."""
    output_dir = target or make_unique_path(spark, "scrubbed")
    logs_df, tickets_df = read_text_tables(
        spark, data_dir, "app_logs", "support_tickets"
    ).values()
    sources = {
        "app_logs": logs_df.select("log_id", "customer_id", "message"),
        "support_tickets": tickets_df.select("ticket_id", "customer_id", "body"),
    }
    text_df = report_per_table(sources, lambda df: df.toDF("row_id", "id", "text"))
    redacted_df = redact_known_values(
        text_df, read_table(spark, data_dir, "app_customers"), "id", CUSTOMER_FIELDS
    ).distinct()
    with replacing(
        spark,
        output_dir,
        lambda name: name in {f"table_name={table}" for table in sources},
    ) as staging_dir:
        redacted_df.write.partitionBy("table_name").parquet(staging_dir)
    return (
        spark.read.schema(redacted_df.schema)
        .parquet(output_dir)
        .select(*redacted_df.columns)
    )
