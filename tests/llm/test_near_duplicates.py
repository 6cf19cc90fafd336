"""Tests for anchor-point near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_clustered_fingerprints,
    distance,
    make_documents_df,
    reference_connected_components,
    reference_simhash,
    prose,
    to_signed_int64,
    with_extra_columns,
)
from tests.support import LARGE_TABLE_CONF, physical_plan, settings
from veilframe.llm.near_duplicates import (
    assign_anchor_buckets,
    drop_near_duplicates,
    find_group_min_keys,
    find_near_duplicate_groups,
)
from veilframe.plans.shaping import create_local_df


def reference_duplicate_groups(fingerprints, max_distance=3):
    ids = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= max_distance
    ]
    return reference_connected_components(ids, edges)


def test_resident_buckets_of_a_fingerprint_contain_all_its_neighbours(spark):
    centre = random.Random(1).getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in positions)
        for count in range(4)
        for positions in combinations(range(64), count)
    ]
    entries = assign_anchor_buckets(
        create_local_df(
            spark,
            [[to_signed_int64(centre ^ mask)] for mask in flip_masks],
            "fingerprint long",
        ),
        3,
    )
    entries = entries.toPandas()
    resident_buckets = entries[
        entries.resident & (entries.member == to_signed_int64(centre))
    ].bucket
    assert len(resident_buckets) == 2 and entries[
        entries.bucket.isin(resident_buckets)
    ].member.nunique() == len(flip_masks)
    assert len(entries) / len(flip_masks) == pytest.approx(33, abs=1)


@pytest.mark.parametrize("max_distance, slice_rows", [(3, 16), (1, 2048), (4, 2048)])
def test_groups_match_brute_force(spark, max_distance, slice_rows):
    fingerprints = make_clustered_fingerprints(max_distance)
    fingerprints_df = create_local_df(
        spark, enumerate(fingerprints), "key long, fingerprint long"
    )
    expected = {
        fingerprints[key]: min_key
        for key, min_key in reference_duplicate_groups(
            fingerprints, max_distance
        ).items()
    }
    assert sorted(
        find_group_min_keys(fingerprints_df, max_distance, slice_rows).collect()
    ) == sorted(expected.items())


def test_edge_case_texts_and_many_exact_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT.upper() + " more",
        *[prose(1)] * 300,
        *map(prose, range(2, 20)),
    ]
    fingerprint_by_text = {text: reference_simhash(text, 3) for text in set(texts)}
    fingerprints = [fingerprint_by_text[text] for text in texts]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "fingerprint", "component_id", "key"
    )
    with settings(spark, LARGE_TABLE_CONF):
        result = find_near_duplicate_groups(
            documents.union(documents.where("doc_id = 3"))
        ).collect()
    expected = [
        (doc_id, fingerprints[doc_id], min_id)
        for doc_id, min_id in sorted(reference_duplicate_groups(fingerprints).items())
    ]
    assert sorted(result) == sorted([*expected, expected[3]])
    assert expected[10][2] == 9 and [row[1:] for row in expected[:3]] == [(0, 0)] * 3


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (None, "a"),
        (5, "A"),
        (5, "A"),
        (9, "a"),
        (None, "b"),
        (None, "b"),
        (5, "c"),
        (7, None),
        (8, ""),
    ]
    documents = with_extra_columns(
        create_local_df(spark, rows, "doc_id int, text string"),
        "_identity",
        "fingerprint",
    )
    with settings(spark, LARGE_TABLE_CONF):
        deduped_df = drop_near_duplicates(documents)
        assert physical_plan(deduped_df).count("Exchange") == 2
    assert deduped_df.columns == documents.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == [
        (5, "A"),
        (5, "c"),
        (7, None),
        (None, "b"),
    ]


def test_empty_input_and_invalid_distance(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="distance"):
        assign_anchor_buckets(spark.range(0).toDF("fingerprint"), 8)
