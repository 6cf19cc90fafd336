"""Near-duplicate text detection by bucketing SimHash fingerprints on the codewords of a covering code.

Implements the anchor-points join of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Every bit string is within the
covering radius of some codeword, its home anchor. Replicating each string to all codewords within that radius plus the
distance threshold guarantees that it shares a bucket with every string within the threshold.

A code over all 64 bits that is selective enough for billions of fingerprints would replicate each one to thousands of
codewords. Instead, the two halves of a fingerprint are covered separately with half the threshold, rounded down, which
at least one half of any matching pair satisfies. The code is the Hamming code of length 31 with a free 32nd bit: 2^27
anchors with covering radius 1. At distance 3, a fingerprint is replicated to 33 anchors on average and no pair is
missed.

Texts are never truncated, and tied SimHash bits are 0. Empty input produces an empty result. Columns other than the
specified ones are ignored, and are unchanged in the retained rows.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    struct,
    xxhash64,
)

from veilframe.functions.quoting import column, unique_column_name
from veilframe.llm.buckets import (
    SLICE_ROWS,
    LinkAccumulator,
    find_close_pairs,
    map_tiles,
)
from veilframe.llm.fingerprints import as_codes, simhash
from veilframe.operators.graphs import find_component_roots
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import materialize

MAX_SUPPORTED_DISTANCE = 7
_COVERING_RADIUS = 1
_BIT_POSITIONS = range(32)


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``key, fingerprint, component_id`` for each row, labeling each connected component with its minimum key.

    Fingerprints within Hamming distance ``max_distance`` are connected. Every shingle occurrence has weight 1. Texts
    that are null or have no words get fingerprint 0 and are matched like any other. Duplicate rows are all returned.
    Rows with a null key are also matched, but ``component_id`` is null only if all keys in the group are null. The
    texts are read once and never shuffled.
    """
    fingerprint = simhash(column(text), shingle_words, weigh=None)
    fingerprints = materialize(
        documents.select(column(key), fingerprint).toDF("key", "fingerprint"),
        "fingerprints",
    )
    groups = materialize(
        find_group_min_keys(fingerprints, max_distance), "fingerprint-groups"
    )
    labeled_df = skew_aware_join(fingerprints, groups, ["fingerprint"], spread_by="key")
    return labeled_df.select("key", "fingerprint", "lowest").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the minimum key is kept, nulls last. Ties are broken by a hash of the text.
    """
    row_id = struct(
        column(key).isNull().alias("unnamed"),
        column(key).alias("key"),
        xxhash64(column(text)).alias("content"),
    )
    fingerprint = simhash(column(text), shingle_words, weigh=None)
    fingerprints = materialize(
        documents.select(row_id, fingerprint).toDF("key", "fingerprint"), "fingerprints"
    )
    id_col = unique_column_name("_identity", documents)
    retained_ids = materialize(
        find_group_min_keys(fingerprints, max_distance)
        .select(col("lowest").alias(id_col))
        .distinct(),
        "keepers",
    )
    # Cast the row ID to the exact materialized type so that deduplication and the join share one shuffle.
    distinct_df = documents.withColumn(
        id_col, row_id.cast(retained_ids.schema[id_col].dataType)
    ).dropDuplicates([id_col])
    return distinct_df.join(retained_ids, id_col, "left_semi").drop(id_col)


def find_group_min_keys(
    df: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Map each distinct fingerprint in ``df(key, fingerprint)`` to the minimum key in its group.

    Returns the columns ``fingerprint, lowest``.
    """
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )

    def link_close_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = tiles["member"].to_numpy()
        links = LinkAccumulator(members)
        for left, right in find_close_pairs(tiles, as_codes(members), max_distance):
            links.add(left, right)
        yield links.summary()

    forest = map_tiles(
        assign_anchor_buckets(distinct_df, max_distance),
        link_close_pairs,
        LinkAccumulator.SCHEMA,
        slice_rows,
    )
    roots = find_component_roots(
        forest.selectExpr("member AS source", "root AS target")
    ).toDF("fingerprint", "root")
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    group_stats = components.groupBy("root").agg(
        F.min("key").alias("lowest"), count("*").alias("size")
    )
    multi_member_groups = materialize(
        group_stats.filter("size > 1").drop("size"), "group-names"
    )
    labeled_df = skew_aware_join(
        components, multi_member_groups, ["root"], spread_by="fingerprint"
    )
    return labeled_df.select("fingerprint", coalesce("lowest", "key").alias("lowest"))


def assign_anchor_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to the bucket of every anchor within the search radius of either of its halves.

    ``resident`` is true for a half's home anchor. A word's syndrome is the XOR of its set bit positions, and anchors
    are the words with syndrome 0. Flipping a set of bits therefore yields an anchor if and only if the XOR of their
    positions equals the word's syndrome.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    search_radius = _COVERING_RADIUS + max_distance // 2
    flip_patterns, coset_leaders = [], {}
    for positions in (
        positions
        for num_flips in range(search_radius + 1)
        for positions in combinations(_BIT_POSITIONS, num_flips)
    ):
        syndrome = reduce(xor, positions, 0)
        flip_mask = sum(1 << pos for pos in positions)
        flip_patterns.append(
            (
                syndrome,
                flip_mask,
                coset_leaders.setdefault(syndrome, flip_mask) == flip_mask,
            )
        )
    syndrome_table = create_local_df(
        fingerprints.sparkSession,
        flip_patterns,
        "syndrome int, flips long, resident boolean",
    )

    parity_masks = [
        sum(1 << pos for pos in _BIT_POSITIONS if pos >> bit & 1) for bit in range(5)
    ]
    syndrome_sql = " + ".join(
        f"bit_count(word & {mask}L) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )
    halves = fingerprints.selectExpr(
        "fingerprint AS member",
        f"posexplode(array(shiftrightunsigned(fingerprint, 32), fingerprint & {2**32 - 1}L)) AS (half, word)",
    )
    entries = halves.withColumn("syndrome", expr(syndrome_sql)).join(
        broadcast(syndrome_table), "syndrome"
    )
    return entries.selectExpr(
        "2 * (word ^ flips) + half AS bucket", "member", "resident"
    )
