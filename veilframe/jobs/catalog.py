"""Reports on a large catalog: declared metadata, secret locations and foreign key relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilframe import limits
from veilframe.functions.names import TableName
from veilframe.inspector import Inspector
from veilframe.jobs.inputs import (
    APPLICATION_TABLES,
    JSON_COLUMNS,
    read_catalog,
    read_table,
    read_tables,
)
from veilframe.operators.declared_columns import (
    ColumnDeclaration,
    check_declared_columns,
)
from veilframe.operators.declared_keys import check_declared_keys
from veilframe.operators.redaction import Toggle
from veilframe.plans.workspace import make_unique_path
from veilframe.sources.databases import ParquetFolder
from veilframe.sources.json_lines import read_json_lines, write_json_lines

# Column constraints from the application's owners that extend or override those in the catalog.
EXPECTED_COLUMNS = (
    ColumnDeclaration("app_customers", "email", nullable=False, max_length=32),
    ColumnDeclaration("app_logs", "message", nullable=True, max_length=255),
    ColumnDeclaration("payments", "settled_at", nullable=False),
)


def describe_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one JSON description per relation, with its columns and keys, and return the written records."""
    output_dir = target or make_unique_path(spark, "descriptions")
    descriptions_df = read_catalog(spark, data_dir).descriptions()
    write_json_lines(descriptions_df, output_dir)
    return read_json_lines(spark, output_dir, descriptions_df.schema).drop(
        "member_count"
    )


def describe_database(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
    table: str | None = None,
    sample_size: int = limits.HEAD_SIZE,
    redact: Toggle = "on",
) -> DataFrame:
    """Write one JSON record per relation with column metadata and statistics, keys, indexes and sample rows.

    The output is redacted by default.
    """
    if table is not None:
        TableName.parse(table)
    output_dir = target or make_unique_path(spark, "descriptions")
    inspector = Inspector(
        ParquetFolder(spark, data_dir, only=APPLICATION_TABLES),
        redact,
        json_columns=JSON_COLUMNS,
    )
    catalog = read_catalog(spark, data_dir)
    indexes_df = read_table(spark, data_dir, "catalog_indexes")
    descriptions_df = inspector.describe_database(
        catalog, indexes_df, schema, table, sample_size
    )
    write_json_lines(descriptions_df, output_dir)
    return read_json_lines(spark, output_dir, descriptions_df.schema).drop(
        "member_count"
    )


def declared_column_check(
    spark: SparkSession,
    data_dir: str,
    overrides: Sequence[ColumnDeclaration] = EXPECTED_COLUMNS,
) -> DataFrame:
    """Report NOT NULL and maximum length violations, and missing or undeclared columns."""
    tables = read_tables(spark, data_dir, *APPLICATION_TABLES)
    return check_declared_columns(read_catalog(spark, data_dir), tables, overrides)


def declared_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against the catalog's primary and foreign key constraints."""
    return check_declared_keys(
        read_catalog(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def secret_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all columns whose names indicate a secret."""
    return read_catalog(spark, data_dir).secret_columns()


def redact_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redacted versions of the comments and column defaults that contain PII or secrets."""
    return read_catalog(spark, data_dir).redacted_texts()


def secret_join_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joins from each relation to the nearest one with a column whose name indicates a secret."""
    return read_catalog(spark, data_dir).secret_distances()


def related_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the foreign key graph. Each can be described or copied as a unit."""
    return read_catalog(spark, data_dir).related_groups()


def table_copy_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological copy order, parents first, and flag relations blocked by a cycle."""
    return read_catalog(spark, data_dir).copy_order()
