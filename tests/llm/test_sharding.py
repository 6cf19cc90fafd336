"""Tests for sharding with jump consistent hashing, checked against the published algorithm."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import LONG_TEXT, with_extra_columns
from tests.support import LARGE_TABLE_CONF, physical_plan, settings
from veilframe.llm.sharding import (
    assign_shards,
    jump_hash,
    get_rows_to_move,
    write_shards,
)
from veilframe.plans.shaping import create_local_df


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1_000_000])
def test_jump_hash_matches_reference(shards):
    keys = [
        0,
        1,
        2**63,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(500)),
    ]
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    documents = spark.range(6000).toDF("doc_id")
    rows = assign_shards(documents, 5).collect()
    assert_contiguous_slots(rows)
    assert all(
        row.shard
        == reference_jump_hash(xxhash.xxh64_intdigest(str(row.doc_id).encode(), 42), 5)
        for row in rows
    )
    assert all(
        1080 < size < 1320 for size in Counter(row.shard for row in rows).values()
    )
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(
            assign_shards(
                documents.selectExpr("int(doc_id)").repartition(5), 5
            ).collect()
        ) == sorted(rows)


def test_adding_shards_moves_proportional_rows_only_to_new_shards(spark):
    documents = spark.range(6000).toDF("doc_id")
    before, after = (
        dict(assign_shards(documents, num_shards).drop("slot").collect())
        for num_shards in (8, 10)
    )
    moved = dict(get_rows_to_move(documents, 8, 10).collect())
    assert moved == {key: shard for key, shard in after.items() if shard != before[key]}
    assert set(moved.values()) == {8, 9} and len(moved) == pytest.approx(1200, rel=0.1)


def test_slot_assignment_spreads_skewed_key_across_tasks(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS source")
    with settings(spark, LARGE_TABLE_CONF):
        rows = (
            assign_shards(df, 4, "source", row_id="id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows if row.source is None}) == 1
    assert max(Counter(row.task for row in rows).values()) < 9000 / 4


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_slot_assignment_spreads_skewed_ids_across_tasks_in_hash_order(spark, key):
    id_expr = (
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 7 ELSE id END AS doc_id"
    )
    df = spark.range(9000).selectExpr(id_expr, "id % 2 AS source")
    with settings(spark, LARGE_TABLE_CONF):
        rows = (
            assign_shards(df, 4, key).withColumn("task", spark_partition_id()).collect()
        )
    assert_contiguous_slots(rows)
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, df.collect()))
    assert max(Counter(row.task for row in rows).values()) < 9000 / 4
    hash_by_id = dict(
        df.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64('slot', string(doc_id)), 1)"
        ).collect()
    )
    sort_keys = [
        (row.shard, hash_by_id[row.doc_id])
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert sort_keys == sorted(sort_keys)


def test_rows_are_shuffled_and_sorted_once(spark):
    with settings(spark, LARGE_TABLE_CONF):
        plan = physical_plan(assign_shards(spark.range(600).toDF("doc_id"), 4))
    main_branch = plan.partition("Range")[0]
    assert (
        "row_number" in main_branch
        and main_branch.count("Exchange") == main_branch.count("Sort [") == 1
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, None),
        (None, ""),
        (1, LONG_TEXT),
        *[(2, "same")] * 3,
        *((key, "x") for key in range(3, 60)),
    ]
    documents = with_extra_columns(
        create_local_df(spark, rows, "doc_id long, text string"),
        "SHARD",
        "count",
        "_stripe",
    )
    sharded_df = assign_shards(documents, 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    reloaded_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_contiguous_slots(reloaded_df.select("shard", "slot").collect())
    assert Counter(reloaded_df.drop("shard", "slot").collect()) == Counter(
        documents.drop("SHARD").collect()
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == sorted(slots)
    assert assign_shards(documents.limit(0), 3).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents, 0)
