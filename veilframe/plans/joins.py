"""Skew-aware join that salts hot keys to keep partitions balanced."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from veilframe.functions.quoting import column, unique_column_name
from veilframe.plans.shaping import estimated_bytes, shuffle_partitions

MAX_HOT_KEYS = 1000
MIN_HOT_KEY_ROWS = 100


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has few rows per key. ``how`` is ``left``, ``inner`` or ``left_semi``.

    A broadcast is never forced. If ``lookup`` exceeds the auto-broadcast threshold, fact rows are first counted by
    join key. Hot keys, which would fill half a shuffle partition, are salted, and only their lookup rows are
    replicated. Without hot keys this is a regular join. ``spread_by`` names a fact column that varies within a key.
    """
    if (
        estimated_bytes(lookup)
        <= facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return facts.join(lookup, list(on), how)
    key_hash = xxhash64(
        *[column(name).try_cast(facts.schema[name].dataType) for name in on]
    )
    hot_hashes, num_salts = find_hot_keys(facts, key_hash)
    if not hot_hashes:
        return facts.join(lookup, list(on), how)

    salt_col = unique_column_name("_salt", facts, lookup)
    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    # Hashing the partition ID spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    salted = facts.withColumn(
        salt_col, pmod(F.hash(column(spread_by), spark_partition_id()), salts_per_key)
    )
    replicated = lookup.withColumn(
        salt_col, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def find_hot_keys(facts: DataFrame, key_hash: Column) -> tuple[list[int], int]:
    """Return the hashes of the hot keys and the number of salts needed for the most frequent key."""
    counts = facts.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count"), "hash").take(MAX_HOT_KEYS + 1))
    num_buckets = min(2 * shuffle_partitions(facts.sparkSession), MAX_HOT_KEYS)
    threshold = max(top_counts.pop(None, 0) / num_buckets, MIN_HOT_KEY_ROWS)
    hot_hashes = [key for key, row_count in top_counts.items() if row_count > threshold]
    return hot_hashes, 4 * math.ceil(max(top_counts.values(), default=0) / threshold)
