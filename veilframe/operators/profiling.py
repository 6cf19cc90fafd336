"""Table profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    inline_outer,
    length,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, VariantType

from veilframe.functions.quoting import column, sql_name, sql_string
from veilframe.functions.values import contains_type
from veilframe.operators.redaction import redacted_cells
from veilframe.plans.shaping import union_all

_SKETCH_BITS = 14  # a standard error of 0.8%
_QUANTILE_ACCURACY = 10_000  # a rank error of at most 0.01%


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on each table and union the results, with a leading ``table_name`` column."""
    return union_all(
        report_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def column_profile(
    df: DataFrame, by: Sequence[str] = (), max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each column's ordinal, type, row count, null count and maximum string length, grouped by ``by``.

    If ``max_lengths`` is given, appends ``overlong_rows``: the number of strings that exceed their column's limit.
    """
    fields = [field for field in df.schema if field.name not in by]

    def build_stats_sql(ordinal: int, field: StructField) -> str:
        col_sql = sql_name(field.name)
        length_sql = (
            f"length({col_sql})"
            if isinstance(field.dataType, StringType)
            else "CAST(NULL AS INT)"
        )
        overlong_sql = f", count_if({length_sql} > {(max_lengths or {}).get(field.name, 'NULL')}) AS overlong_rows"
        return (
            f"struct({sql_string(field.name)} AS column_name, {ordinal} AS ordinal, "
            f"{sql_string(field.dataType.simpleString())} AS data_type, count(*) AS row_count, "
            f"count(*) - count({col_sql}) AS null_count, max({length_sql}) AS observed_max_length"
            f"{'' if max_lengths is None else overlong_sql})"
        )

    column_stats = expr(
        f"array({', '.join(build_stats_sql(ordinal, field) for ordinal, field in enumerate(fields, 1))})"
    )
    group_cols = [column(name) for name in by]
    return (
        df.groupBy(*group_cols)
        .agg(column_stats.alias("_columns"))
        .select(*group_cols, inline_outer("_columns"))
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_rows`` and a ``distinct_estimate`` from a HyperLogLog sketch."""

    def build_stats_sql(field: StructField) -> str:
        col_sql = sql_name(field.name)
        hashable_sql = (
            f"to_json({col_sql})"
            if contains_type(field.dataType, (MapType, VariantType))
            else col_sql
        )
        sketch_sql = f"hll_sketch_agg(if({col_sql} IS NULL, NULL, xxhash64({hashable_sql})), {_SKETCH_BITS})"
        return (
            f"struct({sql_string(field.name)} AS column_name, count({col_sql}) AS non_null_rows, "
            f"least(count({col_sql}), hll_sketch_estimate({sketch_sql})) AS distinct_estimate)"
        )

    return df.selectExpr(
        f"inline_outer(array({', '.join(map(build_stats_sql, df.schema))}))"
    )


def length_quantiles(
    df: DataFrame, text_col: str, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Return approximate percentiles of a text column's lengths. The 100th percentile is exact."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = df.select(length(column(text_col)).alias("length")).agg(
        count("length").alias("value_count"),
        F.max("length").alias("longest"),
        percentile_approx("length", fractions, _QUANTILE_ACCURACY).alias("estimates"),
    )
    estimate = when(col("percentile") == 100, col("longest")).otherwise(
        get("estimates", "place")
    )
    return summary_df.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "percentile")
    ).select(
        lit(text_col).alias("column_name"),
        "percentile",
        "value_count",
        estimate.alias("length_estimate"),
    )


def frequent_values(tables: Mapping[str, DataFrame], top_n: int = 10) -> DataFrame:
    """Return the most frequent redacted values per text column, with exact counts. Ties go to the lower value."""
    counts_df = (
        report_per_table(tables, redacted_cells)
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all of a column's values.
    rank = row_number().over(
        Window.partitionBy("table_name", "column_name").orderBy(desc("count"), "value")
    )
    return counts_df.select(
        "table_name",
        "column_name",
        rank.alias("value_rank"),
        "value",
        col("count").alias("row_count"),
    ).filter(col("value_rank") <= top_n)
