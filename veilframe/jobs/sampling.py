"""Take small redacted samples of large tables. Sampling runs first, so only the sampled rows are redacted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilframe import limits
from veilframe.jobs.inputs import read_table, read_tables
from veilframe.operators import sampling
from veilframe.operators.redaction import redact_table
from veilframe.plans.shaping import run_concurrently, union_all
from veilframe.plans.workspace import make_unique_path
from veilframe.sources.versions import VersionedDirectory

SEED = 42

# Table name -> (customer join key, text column to preview) for the customer table and its child tables.
_RELATED_TABLE_COLUMNS = {
    "app_customers": ("id", "email"),
    "accounts": ("customer_id", "login"),
    "payments": ("customer_id", "memo"),
    "support_tickets": ("customer_id", "subject"),
}


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three accounts with the lowest IDs."""
    return redact_table(
        sampling.head_sample(
            read_table(spark, data_dir, "accounts"), order_by=["account_id"]
        )
    )


def keyed_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED, limit: int = 500
) -> DataFrame:
    """Return a deterministic sample of distinct log lines, capped at the maximum row limit."""
    return redact_table(
        sampling.keyed_sample(
            read_table(spark, data_dir, "app_logs"), "log_id", seed, limit
        )
    )


def sample_per_service(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of ten log lines per service, so that low-volume services are represented."""
    return redact_table(
        sampling.sample_per_group(
            read_table(spark, data_dir, "app_logs"), "service", "log_id", seed
        )
    )


def sample_with_children(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = SEED,
    customers: int = limits.MAX_ROWS,
) -> DataFrame:
    """Write a redacted, joinable sample of customers and all their child rows. Return a preview of each written row."""
    output_dir = target or make_unique_path(spark, "subset")
    join_keys = {
        name: join_key for name, (join_key, _) in _RELATED_TABLE_COLUMNS.items()
    }
    sampled_tables = sampling.sample_related_tables(
        read_tables(spark, data_dir, *_RELATED_TABLE_COLUMNS),
        join_keys,
        "app_customers",
        customers,
        seed,
    )

    def write_sample(table_name: str) -> DataFrame:
        path = VersionedDirectory(spark, f"{output_dir}/{table_name}").next_path()
        redacted_df = redact_table(sampled_tables[table_name].hint("rebalance"))
        redacted_df.write.parquet(path)
        written_df = spark.read.schema(redacted_df.schema).parquet(path)
        return written_df.select(
            lit(table_name), written_df.columns[0], *_RELATED_TABLE_COLUMNS[table_name]
        ).toDF("table_name", "row_id", "customer_id", "sample_text")

    return union_all(run_concurrently(spark, write_sample, sampled_tables))
