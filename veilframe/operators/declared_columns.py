"""Validate stored tables against their declared columns and constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from veilframe.functions.names import DEFAULT_SCHEMA
from veilframe.operators.catalog import Catalog
from veilframe.operators.profiling import column_profile
from veilframe.plans.shaping import create_local_df, union_all
from veilframe.plans.workspace import materialize

_COLUMN_KEY = ["table_name", "column_name"]


class ColumnDeclaration(NamedTuple):
    table_name: str
    column_name: str
    nullable: bool
    max_length: int | None = None


def check_declared_columns(
    catalog: Catalog,
    tables: Mapping[str, DataFrame],
    overrides: Sequence[ColumnDeclaration] = (),
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return one row per declared or actual column, with its presence, metrics and validation result (``holds``).

    Tables are matched by name to catalog relations in ``schema``. ``overrides`` take precedence over the catalog, where
    duplicates resolve to the lowest table id, then the lowest ordinal. Each table is scanned once, and at most one
    length limit per actual column is collected to the driver.
    """
    spark = catalog.columns.sparkSession
    matched_relations = catalog.relations.filter(
        (col("schema_name") == schema) & col("table_name").isin(*tables)
    )
    catalog_df = catalog.columns.join(matched_relations, "table_id").withColumn(
        "nullable", col("is_nullable").eqNullSafe("YES")
    )
    overrides_df = create_local_df(
        spark,
        overrides,
        "table_name string, column_name string, nullable boolean, max_length int",
    )
    # Overrides take precedence because their table_id is null, and nulls sort first.
    first_declaration = F.min(
        struct("table_id", "ordinal", "nullable", "max_length")
    ).alias("first")
    declared_df = (
        union_all([overrides_df, catalog_df])
        .groupBy(*_COLUMN_KEY)
        .agg(first_declaration)
    )
    declared_df = materialize(
        declared_df.select(*_COLUMN_KEY, "first.nullable", "first.max_length"),
        "declared-columns",
    )

    actual_columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    actual_df = create_local_df(
        spark, actual_columns, "table_name string, column_name string"
    )
    max_lengths = {name: {} for name in tables}
    for row in (
        declared_df.filter("max_length IS NOT NULL")
        .join(actual_df, _COLUMN_KEY, "left_semi")
        .collect()
    ):
        max_lengths[row.table_name][row.column_name] = row.max_length
    profile_df = union_all(
        column_profile(table, max_lengths=max_lengths[name]).withColumn(
            "table_name", lit(name)
        )
        for name, table in tables.items()
    )
    presence_sql = "CASE WHEN ordinal IS NULL THEN 'missing' WHEN nullable IS NULL THEN 'undeclared' ELSE 'both' END"
    comparison_df = declared_df.join(profile_df, _COLUMN_KEY, "full").withColumn(
        "presence", expr(presence_sql)
    )
    return comparison_df.selectExpr(
        *_COLUMN_KEY,
        "presence",
        "nullable",
        "max_length",
        "null_count",
        "observed_max_length",
        "overlong_rows",
        "presence = 'both' AND overlong_rows = 0 AND (nullable OR null_count = 0) AS holds",
    )
