"""Order-dependent operations that avoid shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    get,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from veilframe.functions.quoting import column
from veilframe.plans.workspace import checkpoint


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized blocks and add the partition ID as ``block``.

    There is at most one block per shuffle partition. Range boundaries are sampled, so the result is checkpointed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number: the row number within each block plus the row count of all preceding blocks."""
    partitioned = with_range_blocks(df, order_by)
    block_offsets, total_rows = [], 0
    for block, row_count in sorted(partitioned.groupBy("block").count().collect()):
        block_offsets += [total_rows] * (block + 1 - len(block_offsets))
        total_rows += row_count
    offsets = expr(
        f"CAST(array({', '.join(map(str, block_offsets))}) AS ARRAY<BIGINT>)"
    )
    block_row_number = row_number().over(Window.partitionBy("block").orderBy(*order_by))
    return partitioned.withColumn(
        output_col, get(offsets, "block") + block_row_number
    ).drop("block")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, nulls lowest. Map-side aggregation reduces hot keys early."""
    values = struct(*[column(name) for name in df.columns if name not in keys])
    latest = df.groupBy(*map(column, keys)).agg(
        max_by(values, struct(*map(column, order_by))).alias("_winner")
    )
    return latest.select(*map(column, keys), "_winner.*").select(
        *map(column, df.columns)
    )
