"""Tests for SimHash and permuted block tables against brute-force reference implementations."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_clustered_fingerprints,
    distance,
    make_documents_df,
    reference_simhash,
    prose,
    with_extra_columns,
)
from tests.support import values
from veilframe.llm.fingerprints import (
    as_hex,
    hamming_similarity,
    count_near_duplicates,
    find_near_pairs,
    simhash,
)
from veilframe.plans.shaping import create_local_df


def make_fingerprints_df(spark, fingerprints):
    return with_extra_columns(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        "member",
        "copies",
        "bucket",
    )


def test_simhash_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        "a b c d",
        "again and " * 50 + prose(2, 20),
        LONG_TEXT,
    ]
    text_col = col("text")
    rows = (
        make_documents_df(spark, texts)
        .select(
            simhash(text_col), simhash(text_col, 3, None), simhash(text_col, 1, None)
        )
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        log_weighted_hash = reference_simhash(
            text, 2, lambda count: round(16 * (1 + math.log(count)))
        )
        assert tuple(row) == (
            log_weighted_hash,
            reference_simhash(text, 3),
            reference_simhash(text, 1),
        )


def test_hamming_similarity_reflects_text_overlap(spark):
    text = prose(1, 400)
    documents = make_documents_df(
        spark, [text.upper(), text + " " + prose(2, 60), prose(3, 400)]
    )
    same, edited, unrelated = values(
        documents.select(hamming_similarity(simhash(col("text")), simhash(lit(text))))
    )
    assert same == 1 > edited > 0.75 > unrelated
    assert tuple(spark.range(1).select(as_hex(lit(10)), as_hex(lit(-1))).first()) == (
        "0" * 15 + "a",
        "f" * 16,
    )


@pytest.mark.parametrize(
    "radius, key_blocks, slice_rows",
    [(3, 3, 2048), (3, 1, 20), (5, 2, 64), (0, 1, 2048)],
)
def test_finds_each_pair_within_radius_once(spark, radius, key_blocks, slice_rows):
    fingerprints = make_clustered_fingerprints(radius)
    result = find_near_pairs(
        make_fingerprints_df(spark, [*fingerprints, None]),
        "fingerprint",
        radius,
        key_blocks,
        slice_rows,
    )
    all_pairs = [
        (*pair, distance(*pair)) for pair in combinations(sorted(set(fingerprints)), 2)
    ]
    assert sorted(result.collect()) == [pair for pair in all_pairs if pair[2] <= radius]


def test_near_duplicate_counts_include_exact_duplicates(spark):
    fingerprints = make_clustered_fingerprints(1) + [1] * 300
    expected = {
        query: sum(distance(query, candidate) <= 3 for candidate in fingerprints) - 1
        for query in set(fingerprints)
    }
    assert (
        dict(
            count_near_duplicates(
                make_fingerprints_df(spark, [*fingerprints, None]), slice_rows=32
            ).collect()
        )
        == expected
    )


def test_empty_input_and_invalid_parameters(spark):
    assert (
        find_near_pairs(make_fingerprints_df(spark, [])).collect()
        == count_near_duplicates(make_fingerprints_df(spark, [None])).collect()
        == []
    )
    with pytest.raises(ValueError, match="radius"):
        find_near_pairs(make_fingerprints_df(spark, []), radius=64)
    with pytest.raises(ValueError, match="shingle"):
        simhash(col("text"), 0)
