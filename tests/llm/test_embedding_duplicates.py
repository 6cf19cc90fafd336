"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_connected_components, with_extra_columns
from tests.support import LARGE_TABLE_CONF, settings
from veilframe.llm.binary_codes import fit_index, learn_rotation, l2_normalize
from veilframe.llm.embedding_duplicates import find_embedding_duplicates, measure_recall
from veilframe.plans.shaping import create_local_df


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_with_brute_force(spark, vectors, **options):
    """Return the ``find_embedding_duplicates`` output sorted by id, and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32)
    embeddings = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    result = (
        find_embedding_duplicates(embeddings, **options)
        .toPandas()
        .sort_values("vec_id")
    )
    return result, (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = (
        np.sign(rng.normal(size=(800, 6))) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    )
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(6), abs=1e-5)
    assert np.abs(points @ rotation).mean() > np.abs(points).mean()


def test_codes_are_balanced_and_hash_tables_scale_with_row_count():
    sample = np.random.default_rng(0).normal(size=(3000, 32)) + 0.7
    small_index, large_index = (
        fit_index(sample, num_rows, 0.9, 0.9, 0) for num_rows in (3000, 10**7)
    )
    bit_means = np.unpackbits(small_index.encode(sample).view(np.uint8), axis=1).mean(
        axis=0
    )
    assert 0.35 < bit_means.min() and bit_means.max() < 0.65
    assert [
        np.bitwise_count(index.masks[0]).sum() for index in (small_index, large_index)
    ] == [8, 16]
    assert len(small_index.masks) < len(large_index.masks)


@pytest.mark.parametrize("width, offset", [(64, 0), (300, 0.7)])
def test_recall_at_similarity_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    base = l2_normalize(rng.normal(size=(1000, width)) + offset)
    vectors = np.vstack(
        [
            base,
            5 * rotate_vectors(base[:600], 0.9001, rng),
            rotate_vectors(base[600:], 0.8999, rng),
        ]
    )
    result, adjacency = run_with_brute_force(spark, vectors, sample_size=700)
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.95 * adjacency.sum() == 0.95 * 1200


def test_finds_all_links_in_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(300, 64)))
    clusters = [
        rotate_vectors(centres[[i] * size], 0.995, rng)
        for i, size in enumerate((400, 60, 9))
    ]
    chain = [centres[5:6]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.94, rng))
    border_points = rotate_vectors(centres[[0] * 5], 0.945, rng)
    vectors = np.vstack(
        [*clusters, border_points, *chain, centres, clusters[0][:30], centres[:9]]
    )
    with settings(spark, LARGE_TABLE_CONF):
        result, adjacency = run_with_brute_force(
            spark, rng.permutation(vectors), slice_rows=16
        )
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == [
        component_ids[vec_id] for vec_id in range(len(vectors))
    ]
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = (
        list(enumerate(invalid_vectors))
        + [(20, [1.0, 0.0])] * 2
        + [(21, [1e300, 1e299]), (None, [1e-300, 0.0])]
    )
    rows += [(22, [-1.0, 0.0]), (23, [1.0, 0.0, 0.0]), (24, [2.0, 0.01, 0.0])]
    embeddings = with_extra_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>"),
        "kept",
        "member",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)] + [
        (20, 3, 20, True)
    ] * 2
    expected += [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert sorted(
        map(tuple, find_embedding_duplicates(embeddings).collect()), key=str
    ) == sorted(expected, key=str)
    with pytest.raises(ValueError, match="threshold"):
        find_embedding_duplicates(embeddings, threshold=0)


def test_recall_is_measured_on_sampled_queries(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [1.0, 0.1],
        2: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.1, 1.0],
        6: None,
        8: [1.0, 0.0, 0.0],
    }
    embeddings = create_local_df(
        spark, vectors.items(), "vec_id long, embedding array<float>"
    )
    link_counts = create_local_df(
        spark,
        [(0, 2), (1, 9), (2, 2), (4, 0), (6, 0), (8, 0)],
        "vec_id long, n_links long",
    )
    assert measure_recall(embeddings, link_counts, every=2, block_rows=2) == 4 / 5
    assert measure_recall(embeddings.limit(0), link_counts) == 1


@pytest.mark.parametrize("component", ["decimal(5, 2)", "tinyint"])
def test_accepts_any_numeric_element_type(spark, component):
    vectors_sql = f"CAST(array(array(10, 0), array(9, 1), array(0, 5), NULL) AS array<array<{component}>>)"
    embeddings = spark.range(1).selectExpr(
        f"posexplode({vectors_sql}) AS (vec_id, embedding)"
    )
    result = find_embedding_duplicates(embeddings)
    assert sorted(result.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]
    assert measure_recall(embeddings, result, every=1) == 1
