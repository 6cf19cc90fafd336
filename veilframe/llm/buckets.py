"""Skew-tolerant pairwise comparison of binary codes within buckets.

Each entry has a ``bucket`` and a ``member`` (both long) and a ``resident`` flag. Two entries in the same bucket are
compared exactly once if at least one is resident; pairs of non-residents (visitors) are skipped. Oversized buckets are
split into slices, and each pair of slices forms a tile that can run in a separate task. Pairs are only generated inside
tasks, in batches.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, desc, expr

from veilframe.llm.batches import sizes_to_offsets, parent_indices, concat_ranges, runs
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.workspace import materialize

SLICE_ROWS = 2048
_SAMPLES_PER_SLICE = 64
_PAIR_BATCH_SIZE = 1 << 18
_DENSE_PAIRS_THRESHOLD = 4096  # Tiles with at least this many pairs are compared as a matrix instead of a pair list

Pairs = tuple[np.ndarray, np.ndarray]


def map_tiles(
    entries_df: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, in the layout that :func:`find_close_pairs` expects.

    Bucket sizes are estimated from a sample of members. This only affects partitioning, not which pairs are compared.
    """
    stride = max(1, slice_rows // _SAMPLES_PER_SLICE)
    bucket_sizes = entries_df.filter(f"pmod(hash(member), {stride}) = 0").groupBy(
        "bucket"
    )
    bucket_sizes = bucket_sizes.agg(
        count_if("resident").alias("residents"),
        expr("count_if(NOT resident) AS visitors"),
    )
    skewed_df = bucket_sizes.filter(
        f"(residents + visitors) * {stride} > {2 * slice_rows}"
    ).selectExpr(
        "bucket",
        f"greatest(ceil(residents * {stride} / {slice_rows}), 1) AS resident_slices",
        f"greatest(ceil(visitors * {stride} / {slice_rows}), 1) AS visitor_slices",
    )
    slice_expr = """if(resident,
        pmod(xxhash64(member), resident_slices),
        resident_slices + pmod(xxhash64(member), visitor_slices))"""
    paired_slices_expr = "explode_outer(sequence(0L, resident_slices + if(resident, visitor_slices, 0) - 1))"
    sliced_df = skew_aware_join(
        entries_df,
        materialize(skewed_df, "crowded-buckets"),
        ["bucket"],
        spread_by="member",
    )
    tiled_df = sliced_df.selectExpr(
        "*", f"{slice_expr} AS own", f"{paired_slices_expr} AS met"
    ).selectExpr(
        *entries_df.columns,
        "nvl(shiftleft(least(own, met), 32) + greatest(own, met), 0) AS tile",
        "nvl(own <= met, resident) AS leads",
        "own <=> met AS diagonal",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            if last_tile_start := _tile_offsets(batch)[-2]:
                yield from compare(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        for batch in pending:
            yield from compare(batch)

    sorted_df = tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", desc("leads")
    )
    return sorted_df.mapInArrow(compare_tiles, schema)


def find_close_pairs(
    tiles: pa.RecordBatch, codes: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield row indices of each tile's pairs whose codes (rows of 64-bit words) are within Hamming ``radius``."""
    offsets = _tile_offsets(tiles)
    tile_idx = parent_indices(np.diff(offsets))
    is_left, is_diagonal = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("leads", "diagonal")
    )
    left_ends = offsets[:-1] + np.diff(sizes_to_offsets(is_left)[offsets])
    right_starts = np.where(is_diagonal, np.arange(len(tiles)) + 1, left_ends[tile_idx])
    pair_counts = (offsets[1:][tile_idx] - right_starts) * is_left
    is_dense = np.diff(sizes_to_offsets(pair_counts)[offsets]) >= _DENSE_PAIRS_THRESHOLD

    def is_within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.uint16)
                for word in codes.T
            )
            <= radius
        )

    sparse_rows = np.flatnonzero((pair_counts > 0) & ~is_dense[tile_idx])
    for row_slice in runs(pair_counts[sparse_rows], _PAIR_BATCH_SIZE):
        rows = sparse_rows[row_slice]
        left, right = np.repeat(rows, pair_counts[rows]), concat_ranges(
            right_starts[rows], pair_counts[rows]
        )
        is_close = is_within_radius(left, right)
        yield left[is_close], right[is_close]
    for tile in np.flatnonzero(is_dense):
        right_rows = np.arange(right_starts[offsets[tile]], offsets[tile + 1])
        step = max(1, _PAIR_BATCH_SIZE // len(right_rows))
        for start in range(offsets[tile], left_ends[tile], step):
            rows = np.arange(start, min(start + step, left_ends[tile]))[:, None]
            left, right = np.nonzero(
                is_within_radius(rows, right_rows) & (right_rows >= right_starts[rows])
            )
            yield start + left, right_rows[right]


def find_unique_close_pairs(
    tiles: pa.RecordBatch, codes: np.ndarray, radius: int, masks: np.ndarray
) -> Iterator[Pairs]:
    """Deduplicate :func:`find_close_pairs` across hash tables, keeping each pair in the first table where it collides.

    An entry's ``table`` is an index into ``masks``; that mask selects the code bits that form its bucket key.
    """
    table_ids = tiles["table"].to_numpy()
    for left, right in find_close_pairs(tiles, codes, radius):
        diff_bits = codes[left] ^ codes[right]
        first_table = np.full(len(left), -1)
        unmatched = np.arange(len(left))
        for table_id, mask in enumerate(masks):
            differs = (diff_bits[unmatched] & mask).any(axis=1)
            first_table[unmatched[~differs]] = table_id
            unmatched = unmatched[differs]
        in_first_table = (table_ids[left] == first_table) & (
            table_ids[right] == first_table
        )
        yield left[in_first_table], right[in_first_table]


class LinkAccumulator:
    """Aggregate a batch's links into a union-find root and weighted degree per member, to avoid shuffling pairs."""

    SCHEMA = "member long, root long, links long"

    def __init__(self, members: np.ndarray, weights: np.ndarray | None = None):
        self._members, self._node = np.unique(members, return_inverse=True)
        self._weights = np.ones(len(members), np.int64) if weights is None else weights
        self._root = np.arange(len(self._members))
        self._links = np.zeros(len(self._members), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between the entries at the given row indices."""
        src, dst = self._node[left], self._node[right]
        np.add.at(self._links, src, self._weights[right])
        np.add.at(self._links, dst, self._weights[left])
        while (unmerged := self._root[src] != self._root[dst]).any():
            src = self._root[src[unmerged]]
            dst = self._root[dst[unmerged]]
            np.minimum.at(self._root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def summary(self) -> pa.RecordBatch:
        """Return each linked member with the smallest member in its component and the total weight of its neighbors."""
        has_links = self._links > 0
        roots = self._members[self._root[has_links]]
        return pa.record_batch(
            {
                "member": self._members[has_links],
                "root": roots,
                "links": self._links[has_links],
            }
        )


def _tile_offsets(tiles: pa.RecordBatch) -> np.ndarray:
    bucket = tiles["bucket"].to_numpy()
    tile = tiles["tile"].to_numpy()
    changes = np.flatnonzero((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
    return np.concatenate([[0], changes + 1, [len(tiles)]])
