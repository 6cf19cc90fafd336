"""Exact-size sampling. Each task keeps a local top-k, which avoids sorting or shuffling the full table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, count, lit, md5, rand, row_number, struct

from veilframe import limits
from veilframe.functions.quoting import column
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import top_rows
from veilframe.plans.workspace import materialize


def cap_limit(limit: int, max_rows: int = limits.MAX_ROWS) -> int:
    """Return ``limit`` capped at ``max_rows``."""
    if limit < 0 or max_rows < 0:
        raise ValueError("A number of rows must not be negative")
    return min(limit, max_rows)


def draw(key: Column, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key: the MD5 hash of ``seed:key``."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def head_sample(
    df: DataFrame, size: int = limits.HEAD_SIZE, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order_by``, or arbitrary rows if no order is given."""
    if size < 0:
        raise ValueError("A number of rows must not be negative")
    return (
        top_rows(df.orderBy(*map(column, order_by)), size)
        if order_by
        else df.limit(size)
    )


def random_sample(
    df: DataFrame,
    limit: int = limits.SAMPLE_LIMIT,
    max_rows: int = limits.MAX_ROWS,
    seed: int | None = None,
) -> DataFrame:
    """Return a uniform random sample without replacement."""
    return top_rows(df.orderBy(rand(seed)), cap_limit(limit, max_rows))


def sample_keys(df: DataFrame, key_col: str, size: int, seed: int) -> list[object]:
    """Return the ``size`` distinct non-null keys with the lowest seeded hashes.

    An oversampled top-k is nearly always enough. Falls back to deduplicating all keys if it has too many duplicates.
    """
    keys_df = df.select(column(key_col).alias("key")).dropna()
    sort_cols = [draw(col("key"), seed), "key"]
    oversample_size = 4 * size
    candidates = keys_df.orderBy(*sort_cols).limit(oversample_size).collect()
    if len(candidates) == oversample_size and len(set(candidates)) < size:
        candidates = keys_df.distinct().orderBy(*sort_cols).limit(size).collect()
    return list(dict.fromkeys(row.key for row in candidates))[:size]


def keyed_sample(
    df: DataFrame,
    key_col: str,
    seed: int,
    limit: int = limits.SAMPLE_LIMIT,
    max_rows: int = limits.MAX_ROWS,
) -> DataFrame:
    """Return one row per sampled key. The keys are independent of storage layout, and larger samples include them."""
    sampled_keys = sample_keys(df, key_col, cap_limit(limit, max_rows), seed)
    return df.filter(column(key_col).isin(sampled_keys)).dropDuplicates([key_col])


def sample_per_group(
    df: DataFrame,
    group_col: str,
    key_col: str,
    seed: int,
    limit: int = limits.SAMPLE_LIMIT,
    max_rows: int = limits.MAX_ROWS,
) -> DataFrame:
    """Return a keyed sample of each group, including the null group, with its distinct key count as ``group_rows``."""
    size = cap_limit(limit, max_rows)
    # Structs with null fields compare equal, so wrapping the group in a struct makes the join key null-safe.
    rows_df = df.filter(column(key_col).isNotNull()).withColumn(
        "_group", struct(column(group_col))
    )
    group_keys_df = rows_df.select("_group", column(key_col)).distinct()
    # Spark applies the row_number limit in each task before the shuffle, which limits skew from large groups.
    rank = row_number().over(
        Window.partitionBy("_group").orderBy(
            draw(column(key_col), seed), column(key_col)
        )
    )
    group_sizes_df = group_keys_df.groupBy("_group").agg(count("*").alias("group_rows"))
    sampled_keys_df = (
        group_keys_df.withColumn("_place", rank)
        .filter(col("_place") <= size)
        .drop("_place")
        .join(group_sizes_df, "_group")
    )
    sample_df = skew_aware_join(
        rows_df,
        materialize(sampled_keys_df, "sample"),
        ["_group", key_col],
        spread_by=key_col,
        how="inner",
    )
    return sample_df.dropDuplicates(["_group", key_col]).select(
        *map(column, df.columns), "group_rows"
    )


def sample_related_tables(
    tables: Mapping[str, DataFrame],
    join_keys: Mapping[str, str],
    parent: str,
    size: int,
    seed: int,
) -> dict[str, DataFrame]:
    """Sample keys from ``parent`` and filter every table to them. ``join_keys`` maps each table to its parent key column."""
    sampled_keys = sample_keys(tables[parent], join_keys[parent], size, seed)
    return {
        name: df.filter(column(join_keys[name]).isin(sampled_keys))
        for name, df in tables.items()
    }
