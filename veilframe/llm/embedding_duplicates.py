"""Near-duplicate embedding detection: retrieve candidates by learned binary codes, then verify by cosine similarity.

Identical vectors are indexed once. The hash table shuffle carries 32-byte codes instead of vectors, and each vector is
then shuffled only to the buckets where its code has a candidate. Pairs are never shuffled. Dense clusters of
near-duplicates, whose pairs would dominate the search cost, are indexed like any other vectors. Only comparisons among
their members are skipped, because the triangle inequality already determines which of them are linked.

Vectors can be arrays of any numeric type. Empty input produces an empty result. Columns other than the key and vector
columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from veilframe.functions.quoting import column
from veilframe.llm.binary_codes import (
    CodeIndex,
    fit_index,
    rescale_vectors,
    l2_normalize,
)
from veilframe.llm.buckets import (
    SLICE_ROWS,
    LinkAccumulator,
    find_unique_close_pairs,
    map_tiles,
)
from veilframe.operators.graphs import find_component_roots
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.workspace import materialize

_ENTRY_COLUMNS = ("bucket", "member", "resident", "table", "code")
_ENTRY_SCHEMA = (
    "bucket long, member long, resident boolean, table int, code array<long>"
)
_ELEMENTS_PER_BATCH = 1 << 20
_VALID_VECTOR_PREDICATE = (
    "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
)


def find_embedding_duplicates(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 8192,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Find near-duplicate embeddings and return ``key, n_links, component_id, kept`` for every row.

    Two rows are linked if the index retrieves the pair and their double-precision cosine similarity is at least
    ``threshold``. The index is fitted on at most ``sample_size`` vectors, covers every row, and is sized to retrieve a
    pair at the threshold with probability ``recall``. ``n_links`` is the number of other rows linked to a row,
    ``component_id`` is the smallest key in its connected component, and ``kept`` is true if the row has that key.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other and all returned. Rows with null keys can
    be linked, but ``component_id`` is null only if every key in the component is null.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must be between 0 and 1")
    vectors_df = _keyed_vectors(embeddings, key, vector)
    vectors_df = vectors_df.withColumn(
        "digest",
        expr(
            f"if({_VALID_VECTOR_PREDICATE}, struct(xxhash64(vector), xxhash64(1, vector)), NULL)"
        ),
    )
    distinct_df = vectors_df.filter("digest IS NOT NULL").groupBy("digest", "vector")
    distinct_df = distinct_df.agg(
        F.min("key").alias("first_key"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("member", monotonically_increasing_id()),
        "distinct-vectors",
    )

    index = _fit_index_on_sample(distinct_df, threshold, recall, sample_size, seed)
    codes_df = materialize(_encode(distinct_df, index), "vector-codes")
    candidates_df = materialize(
        _retrieve_candidates(codes_df, index, slice_rows).distinct(), "code-candidates"
    )
    candidate_vectors_df = candidates_df.join(
        distinct_df.select("member", "vector", "copies"), "member"
    )
    links_df = materialize(
        _rerank(candidate_vectors_df, index, slice_rows).unionByName(
            _dense_cluster_links(codes_df)
        ),
        "vector-links",
    )

    roots_df = find_component_roots(
        links_df.selectExpr("member AS source", "root AS target")
    ).toDF("member", "root")
    degrees_df = links_df.groupBy("member").agg(F.sum("links").alias("links"))
    members_df = distinct_df.join(degrees_df, "member", "left").join(
        roots_df, "member", "left"
    )
    members_df = members_df.selectExpr(
        "digest",
        "first_key",
        "nvl(root, member) AS root",
        "nvl(links, 0) + copies - 1 AS n",
    )
    members_df = materialize(members_df.filter("n > 0"), "linked-vectors")
    labeled_df = skew_aware_join(
        members_df,
        members_df.groupBy("root").agg(F.min("first_key").alias("lowest")),
        ["root"],
        "digest",
    )
    joined_df = skew_aware_join(
        vectors_df.select("key", "digest"),
        labeled_df.select("digest", "n", "lowest"),
        ["digest"],
        "key",
    )
    result_df = joined_df.selectExpr(
        "key", "nvl(n, 0) AS n_links", "nvl(lowest, key) AS component_id"
    )
    return result_df.withColumn("kept", expr("key <=> component_id")).withColumnRenamed(
        "key", key
    )


def measure_recall(
    embeddings: DataFrame,
    duplicates_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    every: int = 50,
    block_rows: int = 4096,
) -> float:
    """Return the fraction of true links found by :func:`find_embedding_duplicates`, or 1 if there are no true links.

    Recall is measured on rows whose key is divisible by ``every``. These are compared with all rows by brute force, in
    blocks of about ``block_rows``, so choose ``every`` to suit the size of the table.
    """

    def count_links(
        batches: Iterator[pa.RecordBatch], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        groups = [
            group
            for batch in block.to_batches()
            for group in _group_by_dimension(batch)
        ]
        query_groups = [
            (sub_batch["count"].to_numpy(), l2_normalize(queries))
            for sub_batch, queries in groups
        ]
        for _, vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            for targets in np.array_split(
                l2_normalize(vectors),
                1 + len(vectors) * len(block) // _ELEMENTS_PER_BATCH,
            ):
                same_dim = [
                    (counts, queries)
                    for counts, queries in query_groups
                    if queries.shape[1] == targets.shape[1]
                ]
                total = sum(
                    counts @ (queries @ targets.T >= threshold).sum(axis=1)
                    for counts, queries in same_dim
                )
                yield pa.record_batch({"links": [int(total)]})

    valid_df = _keyed_vectors(embeddings, key, vector).filter(_VALID_VECTOR_PREDICATE)
    queries_df = materialize(
        valid_df.filter(col("key") % every == 0).groupBy("vector").count(),
        "recall-queries",
    )
    num_distinct, num_self_matches = queries_df.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()
    num_blocks = -(-num_distinct // block_rows)
    true_links = -num_self_matches
    for block_idx in range(num_blocks):
        block = (
            queries_df.filter(pmod(F.hash("vector"), lit(num_blocks)) == block_idx)
            .toArrow()
            .combine_chunks()
        )
        true_links += (
            valid_df.mapInArrow(partial(count_links, block=block), "links long")
            .groupBy()
            .sum()
            .first()[0]
        )
    return (
        duplicates_df.filter(column(key) % every == 0).agg(F.sum("n_links")).first()[0]
        / true_links
        if true_links
        else 1.0
    )


def _keyed_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``key, vector``, casting to double arrays. Float arrays are kept as is to halve the shuffle size."""
    vectors_df = embeddings.select(column(key), column(vector)).toDF("key", "vector")
    if dict(vectors_df.dtypes)["vector"] == "array<float>":
        return vectors_df
    return vectors_df.withColumn("vector", col("vector").cast("array<double>"))


def _fit_index_on_sample(
    distinct_df: DataFrame, threshold: float, recall: float, sample_size: int, seed: int
) -> CodeIndex:
    """Fit the index on a sample of the vectors with the most common dimension."""
    dim_counts_df = distinct_df.groupBy(size("vector").alias("length")).count()
    dim, num_rows = dim_counts_df.orderBy(desc("count"), "length").first() or (1, 0)
    sample_hash = xxhash64("digest", lit(seed))
    fraction = min(1.0, 2 * sample_size / max(num_rows, 1))
    sampled_df = distinct_df.filter(
        (size("vector") == dim) & (sample_hash / 2.0**64 + 0.5 <= fraction)
    )
    sample = (
        sampled_df.orderBy(sample_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    return fit_index(
        _to_matrix(sample) if len(sample) else np.ones((1, dim)),
        num_rows,
        threshold,
        recall,
        seed,
    )


def _encode(distinct_df: DataFrame, index: CodeIndex) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch, vectors in _group_by_dimension(batch):
                codes = index.encode(vectors).view(np.int64)
                code_array = pa.ListArray.from_arrays(
                    np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
                )
                index_columns = {"code": code_array, "crowd": index.crowd_of(vectors)}
                yield pa.record_batch(
                    {
                        "member": sub_batch["member"],
                        "copies": sub_batch["copies"],
                        **index_columns,
                    }
                )

    schema = "member long, copies long, code array<long>, crowd long"
    return distinct_df.select("member", "copies", "vector").mapInArrow(
        encode_batches, schema
    )


def _retrieve_candidates(
    codes_df: DataFrame, index: CodeIndex, slice_rows: int
) -> DataFrame:
    """Return the hash table entries whose bucket contains another code within the index's Hamming radius."""

    def filter_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _find_candidate_pairs(tiles, index):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(_ENTRY_COLUMNS).filter(is_candidate)

    masks_expr = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})"
        for mask in index.masks.view(np.int64)
    )
    substring_expr = ", ".join(
        f"code[{word}] & mask[{word}]" for word in range(index.masks.shape[1])
    )
    entries_df = codes_df.selectExpr(
        "*",
        "crowd < 0 AS resident",
        f"posexplode(array({masks_expr})) AS (`table`, mask)",
    )
    entries_df = entries_df.withColumn(
        "bucket", expr(f"xxhash64(`table`, {substring_expr})")
    ).select(*_ENTRY_COLUMNS)
    return map_tiles(entries_df, filter_candidates, _ENTRY_SCHEMA, slice_rows)


def _rerank(entries_df: DataFrame, index: CodeIndex, slice_rows: int) -> DataFrame:
    """Verify candidate pairs by the cosine similarity of their original vectors and aggregate the links."""

    def verify_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for sub_batch, vectors in _group_by_dimension(tiles):
            vectors = rescale_vectors(vectors)
            norms = np.linalg.norm(vectors, axis=1)
            step = max(1, _ELEMENTS_PER_BATCH // vectors.shape[1])
            links = LinkAccumulator(
                sub_batch["member"].to_numpy(), sub_batch["copies"].to_numpy()
            )
            for pairs in _find_candidate_pairs(sub_batch, index):
                for left, right in np.split(
                    np.array(pairs), range(step, len(pairs[0]), step), axis=1
                ):
                    dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
                    is_match = (
                        dot_products / (norms[left] * norms[right]) >= index.threshold
                    )
                    links.add(left[is_match], right[is_match])
            yield links.summary()

    return map_tiles(entries_df, verify_candidates, LinkAccumulator.SCHEMA, slice_rows)


def _dense_cluster_links(codes_df: DataFrame) -> DataFrame:
    """Return the links within dense clusters. The sample size bounds the cluster count, so totals are broadcast."""
    members_df = codes_df.filter("crowd >= 0")
    clusters_df = members_df.groupBy("crowd").agg(
        F.min("member").alias("root"), F.sum("copies").alias("size")
    )
    return members_df.join(broadcast(clusters_df), "crowd").selectExpr(
        "member", "root", "size - copies AS links"
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, index: CodeIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return find_unique_close_pairs(
        tiles, _to_matrix(tiles["code"]).view(np.uint64), index.radius, index.masks
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, preserving row order, and yield each group with its vectors as a matrix."""
    dims = pc.list_value_length(batch["vector"])
    for dim in dims.unique():
        sub_batch = batch.filter(pc.equal(dims, dim))
        yield sub_batch, _to_matrix(sub_batch["vector"])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
