"""Build per-table summaries of columns, keys and sample rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from veilframe.operators.catalog import Catalog, try_read_tables
from veilframe.operators.keys import KeyConstraint, compute_key_metrics
from veilframe.operators.profiling import column_profile
from veilframe.plans.shaping import create_local_df, union_all
from veilframe.sources.databases import Database, ForeignKey
from veilframe.sources.json_lines import to_json_rows

_KEY_REFERENCES_SCHEMA = (
    "key_no int, from_column string, to_table string, to_column string"
)
_KEY_STATS_SCHEMA = f"{_KEY_REFERENCES_SCHEMA}, null_key_rows bigint, duplicated_keys bigint, orphan_rows bigint"
_TABLE_STATS_SCHEMA = (
    "qualified_name string, row_count bigint, "
    "measures map<string, struct<null_count: bigint, observed_max_length: int>>, sample_rows array<string>"
)


def describe(
    tables: Mapping[str, DataFrame],
    name: str,
    sample: DataFrame,
    primary_key: Sequence[str] = (),
    foreign_keys: Sequence[ForeignKey] = (),
) -> DataFrame:
    """Return one row with the named table's column profile, key violation counts and ``sample`` rows as JSON.

    The primary key counts are null if no primary key is given. One scan profiles the columns, and a second checks all
    the keys.
    """
    spark = sample.sparkSession
    column_sql = (
        "struct(column_name AS name, data_type, null_count, observed_max_length)"
    )
    summary_dfs = [
        create_local_df(spark, [], _KEY_STATS_SCHEMA),
        column_profile(tables[name]).selectExpr(
            "row_count", f"struct(ordinal, {column_sql} AS entry) AS profile"
        ),
        to_json_rows(sample),
    ]
    if keys := [KeyConstraint(name, *key) for key in foreign_keys] + [
        KeyConstraint(name, primary_key)
    ] * bool(primary_key):
        references = [
            (key_no, ",".join(key.columns), key.to_table, ",".join(key.to_columns))
            for key_no, key in enumerate(keys)
        ]
        summary_dfs.append(
            compute_key_metrics(tables, keys)
            .drop("row_count")
            .join(create_local_df(spark, references, _KEY_REFERENCES_SCHEMA), "key_no")
        )
    foreign_key_sql = "nvl2(to_table, struct(key_no, struct(from_column, to_table, to_column, orphan_rows) AS entry), NULL)"
    # The union is small and each input populates only its own columns, so one aggregation merges them into one row.
    return union_all(summary_dfs).agg(
        lit(name).alias("table_name"),
        F.max("row_count").alias("row_count"),
        expr("sort_array(collect_list(profile)).entry AS column_list"),
        lit(list(primary_key)).cast("array<string>").alias("primary_key"),
        expr("max(null_key_rows) FILTER (WHERE to_table IS NULL) AS null_key_rows"),
        expr("max(duplicated_keys) FILTER (WHERE to_table IS NULL) AS duplicated_keys"),
        expr(f"sort_array(collect_list({foreign_key_sql})).entry AS foreign_keys"),
        collect_list("json").alias("sample_rows"),
    )


def describe_relations(
    catalog: Catalog,
    indexes: DataFrame,
    database: Database,
    condition: Column,
    sample: Callable[[str, DataFrame], DataFrame],
    scrub: Callable[[Column], Column],
) -> DataFrame:
    """Return column metadata and metrics, keys, indexes and sample rows per listed relation matching ``condition``.

    ``indexes`` has ``table_id, index_name, definition``. ``scrub`` is applied to column defaults and index definitions.
    The metrics and sample rows are null for relations that are missing from the database or unreadable.
    """

    def profile_table(name: str) -> tuple:
        table = database.table(name)
        profile = column_profile(table).collect()
        metrics = {
            row.column_name: (row.null_count, row.observed_max_length)
            for row in profile
        }
        return (
            name,
            profile[0].row_count,
            metrics,
            [row.json for row in to_json_rows(sample(name, table)).collect()],
        )

    table_stats = try_read_tables(
        database, profile_table, catalog.held_names(database, condition)
    )
    stats_df = create_local_df(
        database.spark, filter(None, table_stats), _TABLE_STATS_SCHEMA
    )
    index_struct = struct(
        col("index_name").alias("name"), scrub(col("definition")).alias("definition")
    )
    indexes_by_table = indexes.select("table_id", index_struct.alias("index")).groupBy(
        "table_id"
    )
    indexes_by_table = indexes_by_table.agg(
        sort_array(collect_list("index")).alias("indexes")
    )

    def enrich_column(declaration: Column) -> Column:
        metrics = try_element_at("measures", declaration["name"])
        scrubbed = declaration.withField(
            "column_default", scrub(declaration["column_default"])
        )
        with_null_count = scrubbed.withField("null_count", metrics["null_count"])
        return with_null_count.withField(
            "observed_max_length", metrics["observed_max_length"]
        )

    joined_df = (
        catalog.descriptions(condition)
        .join(indexes_by_table, "table_id", "left")
        .join(stats_df, "qualified_name", "left")
    )
    return joined_df.select(
        "table_id",
        "qualified_name",
        "row_count",
        transform("column_list", enrich_column).alias("column_list"),
        "primary_key",
        "foreign_keys",
        coalesce("indexes", array()).alias("indexes"),
        "sample_rows",
    )
