"""Report sensitive data exposure. Text is reduced to redaction markers in the scan task; only counts are shuffled."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from veilframe.functions.quoting import column, sql_name, sql_string
from veilframe.functions.rules import KINDS, MARKER_PREFIX
from veilframe.functions.text import extract_marker_kinds, redact_text, count_by_kind
from veilframe.functions.values import texts_by_path
from veilframe.operators.profiling import report_per_table
from veilframe.operators.redaction import redact_table, redacted_cells, text_columns
from veilframe.plans.shaping import (
    run_concurrently,
    evaluate_once,
    repartition_small_input,
    union_all,
)

SAMPLE_ROWS = 25_000  # At this size, an error of 0.02 in a proportion exceeds six standard deviations


class TextSource(NamedTuple):
    """A table with the names of its row id column and a free-text column."""

    table: DataFrame
    row_id: str
    text: str


def exposure_by_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the redaction marker count, marked row count and marked share of non-null rows per text column and kind."""
    return _marker_counts(report_per_table(tables, redacted_cells))


def exposure_by_path(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`exposure_by_column`, but includes nested text fields and counts values instead of rows."""

    def redact_and_flatten(df: DataFrame) -> DataFrame:
        redacted_df = evaluate_once(redact_table(df), _row=struct("*"))
        path_structs = [
            struct(lit(path).alias("column_name"), texts.alias("texts"))
            for field in redacted_df.schema["_row"].dataType
            for path, texts in texts_by_path(
                col("_row")[field.name], field.dataType, field.name
            ).items()
        ]
        path_array = array(*path_structs).cast(
            "array<struct<column_name: string, texts: array<string>>>"
        )
        return redacted_df.select(inline(path_array)).select(
            "column_name", explode("texts").alias("value")
        )

    counts = _marker_counts(report_per_table(tables, redact_and_flatten))
    return counts.withColumnsRenamed(
        {"column_name": "path", "marked_rows": "marked_values"}
    )


def _marker_counts(cells: DataFrame) -> DataFrame:
    value = col("value")
    cells = cells.withColumn(
        "kinds", when(value.contains(MARKER_PREFIX), extract_marker_kinds(value))
    )
    exploded_df = cells.select(
        "table_name", "column_name", posexplode_outer(count_by_kind(col("kinds")))
    )
    # Each cell explodes to exactly one row whose position is null or 0, so the same aggregation also counts the cells.
    kind_counts = exploded_df.groupBy("table_name", "column_name", "col.kind").agg(
        F.sum("col.markers").alias("markers"),
        count("*").alias("marked_rows"),
        expr("count_if(nvl(pos, 0) = 0) AS cells"),
    )
    marked_share = col("marked_rows") / F.sum("cells").over(
        Window.partitionBy("table_name", "column_name")
    )
    return (
        kind_counts.withColumn("marked_share", marked_share)
        .filter("kind IS NOT NULL")
        .drop("cells")
    )


def exposure_by_owner(
    owners: DataFrame, sources: Mapping[str, TextSource]
) -> DataFrame:
    """Return each owner's distinct exposed row count per source, and the sorted marker ``kinds`` in those rows.

    Each count column is named after its source. ``owners`` must have a single column of unique ids, and every source
    must have a column with the same name.
    """
    (owner_key,) = owners.columns
    all_kinds_sql = f"array({', '.join(map(sql_string, sorted(KINDS)))})"

    def extract_findings(name: str, source: TextSource) -> DataFrame:
        kinds = array_distinct(extract_marker_kinds(redact_text(column(source.text))))
        return source.table.filter(column(owner_key).isNotNull()).select(
            column(owner_key),
            lit(name).alias("source"),
            column(source.row_id).alias("row_id"),
            explode(kinds),
        )

    # Encode each set of kinds as a bitmask. Pre-aggregating by row spreads a skewed owner key across all tasks.
    findings_df = union_all(
        extract_findings(name, source) for name, source in sources.items()
    )
    findings_df = findings_df.groupBy(column(owner_key), "source", "row_id").agg(
        expr(
            f"bit_or(shiftleft(1, CAST(array_position({all_kinds_sql}, col) AS INT) - 1)) AS bits"
        )
    )
    count_exprs = [count_if(col("source") == name).alias(name) for name in sources]
    exposure_df = findings_df.groupBy(column(owner_key)).agg(
        *count_exprs, bit_or("bits").alias("bits")
    )
    return owners.join(exposure_df, owner_key, "left").selectExpr(
        sql_name(owner_key),
        *[f"nvl({name}, 0) AS {name}" for name in map(sql_name, sources)],
        f"filter({all_kinds_sql}, (kind, place) -> getbit(bits, place) = 1) AS kinds",
    )


def estimate_exposure(
    tables: Mapping[str, DataFrame], sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Estimate the share of rows that text redaction changes per text column, from about ``sample_rows`` random rows."""
    tables = {name: table for name, table in tables.items() if text_columns(table)}
    spark = next(iter(tables.values())).sparkSession
    row_counts = dict(
        zip(
            tables,
            run_concurrently(spark, lambda table: table.count(), tables.values()),
        )
    )

    def estimate_table(table_name: str) -> DataFrame:
        column_names = text_columns(tables[table_name])
        row_count = row_counts[table_name]
        sample_df = tables[table_name].select(*map(column, column_names))
        if row_count > sample_rows:
            sample_df = sample_df.sample(sample_rows / row_count, seed)
        changed_flags = transform(
            array(*map(column, column_names)), lambda value: redact_text(value) != value
        )
        share_exprs = [
            f"struct({sql_string(table_name)} AS table_name, {sql_string(column_name)} AS column_name, "
            f"{row_count}L AS row_count, count(*) AS sampled_rows, "
            f"try_divide(count_if(changed[{index}]), count(*)) AS changed_share)"
            for index, column_name in enumerate(column_names)
        ]
        return (
            repartition_small_input(sample_df)
            .select(changed_flags.alias("changed"))
            .selectExpr(f"inline_outer(array({', '.join(share_exprs)}))")
        )

    return union_all(map(estimate_table, tables))
