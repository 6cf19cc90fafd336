"""Sharding with jump consistent hashing: a row's shard depends only on its key and the shard count.

Scaling from n to n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard. No hash ring or assignment table is
stored. Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).

Text does not affect sharding, so null, empty and very long texts pass through like any other value. Empty input
produces empty output. Existing ``shard`` and ``slot`` columns are overwritten; all other columns are unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from veilframe.functions.quoting import column, unique_column_name
from veilframe.plans.joins import find_hot_keys
from veilframe.plans.shaping import shuffle_partitions
from veilframe.plans.workspace import checkpoint

MAX_SHARDS = 1 << 20
_LCG_MULTIPLIER = (
    2862933555777941757  # From the paper's 64-bit linear congruential generator
)
_STRIPES_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Vectorized over all keys, taking about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_idx] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the key's 0-based shard. Keys are hashed as strings, so type widening moves no rows. Null is a valid key."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    # Make the result non-nullable; otherwise a join would evaluate the UDF a second time to filter out nulls.
    return coalesce(
        arrow_udf(compute_shards, "int")(xxhash64(key.cast("string"))), lit(0)
    )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive 0-based index within the shard in deterministic pseudo-random order.

    Rows with the same key, including null, share a shard. Rows are ordered by a hash of ``row_id``, and rows with the
    same ID, including null, get adjacent slots. Slots are numbered per stripe (a hash range), so no single task has to
    sort an entire shard, hot key or hot ID.
    """
    id_expr = column(row_id)
    num_stripes = -(
        -min(_STRIPES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SHARDS)
        // max(num_shards, 1)
    )
    shard_col, hash_col, stripe_col = (
        unique_column_name(name, df) for name in ("_shard", "_draw", "_stripe")
    )
    hashed_df = df.withColumn(
        hash_col, shiftrightunsigned(xxhash64(lit("slot"), id_expr.cast("string")), 1)
    )
    hashed_df = hashed_df.withColumns(
        {
            shard_col: shard_of(column(key), num_shards),
            stripe_col: shiftright(hash_col, 63 - (num_stripes - 1).bit_length()),
        }
    )
    hashed_df = _split_hot_hashes(hashed_df, hash_col, stripe_col)

    offset_col = unique_column_name("_before", df)
    index_col = unique_column_name("_place", df)
    running_count = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(stripe_col)
    )
    offsets_df = (
        hashed_df.groupBy(shard_col, stripe_col)
        .count()
        .select(shard_col, stripe_col, (running_count - col("count")).alias(offset_col))
    )
    index_in_stripe = (
        row_number().over(
            Window.partitionBy(shard_col, stripe_col).orderBy(hash_col, id_expr)
        )
        - 1
    )
    # The join reuses the window's partitioning and sort order.
    numbered_df = hashed_df.withColumn(index_col, index_in_stripe).join(
        offsets_df, [shard_col, stripe_col], "left"
    )
    numbered_df = numbered_df.withColumns(
        {"shard": col(shard_col), "slot": col(offset_col) + col(index_col)}
    )
    return numbered_df.drop(shard_col, hash_col, stripe_col, offset_col, index_col)


def get_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return only the rows that are reassigned when shards are added, with their new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("Shards can only be appended")
    return df.withColumn("shard", shard_of(column(key), new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _split_hot_hashes(df: DataFrame, hash_col: str, stripe_col: str) -> DataFrame:
    """Salt each hash frequent enough to fill a task across several dedicated stripes, preserving hash order."""
    hot_hashes, num_salts = find_hot_keys(df, col(hash_col))
    if not hot_hashes:
        return df
    boundaries = lit(
        np.array([boundary for value in hot_hashes for boundary in (value - 1, value)])
    )
    range_idx = size(F.filter(boundaries, lambda boundary: boundary < col(hash_col)))
    # Duplicates differ only by position. Checkpoint the salt so that counting and numbering see the same stripes.
    salt = when(
        range_idx % 2 == 1, pmod(F.hash(monotonically_increasing_id()), lit(num_salts))
    ).otherwise(0)
    return checkpoint(
        df.withColumn(stripe_col, (col(stripe_col) + range_idx) * num_salts + salt)
    )
