"""Readers for the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators.catalog import Catalog
from veilframe.plans.shaping import repartition_small_input
from veilframe.sources.databases import ParquetFolder

APPLICATION_TABLES = (
    "app_customers",
    "accounts",
    "profiles",
    "payments",
    "support_tickets",
    "webhooks",
    "app_logs",
)
JSON_COLUMNS = {"webhooks": ["payload"]}
CUSTOMER_FIELDS = (
    "name",
    "email",
    "phone",
    "ssn",
    "credit_card",
    "stripe_key",
    "session_jwt",
    "last_ip",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).table(table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return ParquetFolder(spark, data_dir).tables(*table_names)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for text matching, repartitioning small inputs to parallelize the work across cores."""
    return repartition_small_input(read_table(spark, data_dir, table_name))


def read_text_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {
        name: repartition_small_input(df)
        for name, df in read_tables(spark, data_dir, *table_names).items()
    }


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(
        *read_tables(spark, data_dir, "catalog_tables", "catalog_columns").values()
    )
