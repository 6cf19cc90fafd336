"""SimHash text fingerprints, and permuted block tables for finding all fingerprints within a Hamming radius.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al., "Detecting
Near-Duplicates for Web Crawling" (2007).

Texts are never truncated, and identical texts have identical fingerprints. Empty input produces an empty result.
Columns other than the specified one are ignored.
"""

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, lit, lower, lpad, posexplode

from veilframe.functions.quoting import column
from veilframe.llm.batches import (
    sizes_to_offsets,
    histograms,
    map_texts,
    parent_indices,
    concat_ranges,
    normalize_words,
    word_offsets,
)
from veilframe.llm.buckets import (
    SLICE_ROWS,
    LinkAccumulator,
    find_unique_close_pairs,
    map_tiles,
)
from veilframe.plans.workspace import materialize

FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_LOWER_CASE_WORDS = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

TermWeights = Callable[[np.ndarray], np.ndarray]


def damped_frequency(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency 16 * (1 + ln(count)), rounded, so repeated phrases do not dominate a text."""
    return np.rint(16 * (1 + np.log(counts)))


def simhash(
    text: Column, shingle_words: int = 2, weigh: TermWeights | None = damped_frequency
) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A term is ``shingle_words`` words joined by
    spaces, or all words of a shorter text. Each term adds its weight to the bit positions set in its XXH64 hash and
    subtracts it from the others. The weight is ``weigh`` applied to the term's count in the text, or the raw count if
    ``weigh`` is None. A fingerprint bit is 1 if its sum is positive, so ties give 0. A text that is null or has no
    words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, sizes = _shingle_hashes(texts, shingle_words)
        terms = (
            (hashes, parent_indices(sizes), None)
            if weigh is None
            else _weighted_terms(hashes, sizes, weigh)
        )
        return pa.array(_tally_bit_votes(*terms, len(texts)))

    return map_texts(text, compute_fingerprints, "long")


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_pairs(
    df: DataFrame,
    fingerprint_col: str = "fingerprint",
    radius: int = 3,
    key_blocks: int = 3,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one ``low, high, distance`` row per pair of distinct fingerprints within Hamming distance ``radius``.

    The bits are split into ``radius + key_blocks`` blocks, so any such pair matches on at least ``key_blocks`` blocks.
    Each combination of that many blocks is the key of one table, and only fingerprints with the same key are compared.
    The defaults give 20 tables with keys of about 32 bits, which scales to billions of fingerprints. Null fingerprints
    are ignored and duplicates count once.
    """
    masks = _table_masks(radius, key_blocks)

    def emit_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = tiles["member"].to_numpy()
        for left, right in find_unique_close_pairs(
            tiles, as_codes(members), radius, as_codes(masks)
        ):
            yield pa.record_batch({"one": members[left], "other": members[right]})

    pairs = map_tiles(
        _explode_to_buckets(_count_by_fingerprint(df, fingerprint_col), masks),
        emit_pairs,
        "one long, other long",
        slice_rows,
    )
    return pairs.selectExpr(
        "least(one, other) AS low",
        "greatest(one, other) AS high",
        "bit_count(one ^ other) AS distance",
    )


def count_near_duplicates(
    df: DataFrame,
    fingerprint_col: str = "fingerprint",
    radius: int = 3,
    key_blocks: int = 3,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``fingerprint, n_near`` for each distinct fingerprint.

    ``n_near`` is the number of other rows within Hamming distance ``radius`` of a row with that fingerprint. Uses the
    same tables as :func:`find_near_pairs`, but pairs are counted locally and never shuffled. Null fingerprints are
    ignored and every duplicate row is counted.
    """
    masks = _table_masks(radius, key_blocks)

    def count_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = tiles["member"].to_numpy()
        links = LinkAccumulator(members, tiles["copies"].to_numpy())
        for left, right in find_unique_close_pairs(
            tiles, as_codes(members), radius, as_codes(masks)
        ):
            links.add(left, right)
        yield links.summary()

    distinct_df = _count_by_fingerprint(df, fingerprint_col)
    neighbor_counts = map_tiles(
        _explode_to_buckets(distinct_df, masks),
        count_pairs,
        LinkAccumulator.SCHEMA,
        slice_rows,
    ).select("member", "links")
    counts = neighbor_counts.unionByName(
        distinct_df.selectExpr("member", "copies - 1 AS links")
    )
    return counts.groupBy(col("member").alias("fingerprint")).agg(
        F.sum("links").alias("n_near")
    )


def as_codes(fingerprints: np.ndarray) -> np.ndarray:
    """View int64 fingerprints as binary codes of one uint64 word each."""
    return fingerprints.view(np.uint64)[:, None]


def _count_by_fingerprint(df: DataFrame, fingerprint_col: str) -> DataFrame:
    members = df.select(column(fingerprint_col).cast("long").alias("member")).dropna()
    return materialize(
        members.groupBy("member").agg(count("*").alias("copies")),
        "distinct-fingerprints",
    )


def _table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Return the bitmask of each table's key blocks."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"The radius and at least one key block must fit into {FINGERPRINT_BITS} bits"
        )
    block_masks = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return np.array(
        [sum(key_masks) for key_masks in combinations(block_masks, key_blocks)],
        np.uint64,
    ).view(np.int64)


def _explode_to_buckets(distinct_df: DataFrame, masks: np.ndarray) -> DataFrame:
    entries = distinct_df.select("*", posexplode(lit(masks)).alias("table", "mask"))
    return entries.selectExpr(
        "*", "xxhash64(`table`, member & mask) AS bucket", "true AS resident"
    ).drop("mask")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    data, text_offsets = normalize_words(texts, _LOWER_CASE_WORDS)
    word_bounds = word_offsets(data)
    first_word_indices = np.searchsorted(word_bounds, text_offsets)
    word_counts = np.diff(first_word_indices)
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_indices = concat_ranges(first_word_indices[:-1], sizes)
    starts = word_bounds[start_indices]
    stops = (
        word_bounds[
            start_indices + np.repeat(np.minimum(word_counts, shingle_words), sizes)
        ]
        - 1
    )

    text_bytes = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.empty(len(start_indices), "<u8")
    for batch_start in range(0, len(start_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes[batch] = np.fromiter(
            [digest(text_bytes[start:stop], _SEED) for start, stop in spans], np.uint64
        )
    return hashes, sizes


def _weighted_terms(
    hashes: np.ndarray, sizes: np.ndarray, weigh: TermWeights
) -> tuple[np.ndarray, ...]:
    """Deduplicate hashes within each text and return them with their text indices and weights."""
    offsets = sizes_to_offsets(sizes).tolist()
    text_indices = parent_indices(sizes)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes), bool)
    is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts],
        text_indices[run_starts],
        weigh(np.diff(run_starts, append=len(hashes))),
    )


def _tally_bit_votes(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    weights: np.ndarray | None,
    num_texts: int,
) -> np.ndarray:
    """Combine each text's term hashes into a fingerprint by a weighted majority vote on each bit.

    Processes one byte at a time, multiplying the weighted histogram of its 256 values by the signs of their bits.
    """
    signs = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    bit_sums = [
        histograms(text_indices, byte, (num_texts, 256), weights) @ signs
        for byte in hash_bytes
    ]
    return np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little").view("<i8")[
        :, 0
    ]
