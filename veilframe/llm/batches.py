"""Executor-side helpers for processing texts as flat NumPy arrays in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SPACE = 0x20
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = (
    512  # Fixed per-row cost, so that chunks of empty texts are also bounded
)


def to_valid_utf8(text: Column) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def map_texts(
    text: Column,
    convert: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``convert`` to chunks of whole texts in an Arrow UDF. Nulls are passed as empty strings."""

    def convert_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [convert(chunk) for chunk in chunks(texts, chunk_bytes)] or [convert(texts)]
        )

    return arrow_udf(convert_texts, result_type)(to_valid_utf8(text))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` each, without splitting any text."""
    return (
        texts[row_slice] for row_slice in runs(estimate_row_bytes(texts), chunk_bytes)
    )


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate each row's size for chunking as its byte length plus a fixed overhead."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def histograms(
    row_idx: np.ndarray, bin_idx: np.ndarray, shape: tuple[int, int], weights=None
) -> np.ndarray:
    """Return a matrix of counts, or summed weights, for each (row, bin) pair."""
    return np.bincount(
        row_idx * shape[1] + bin_idx, weights, shape[0] * shape[1]
    ).reshape(shape)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array that shares memory with ``data``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def normalize_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes and offsets of the texts, with each word followed by exactly one space.

    ``translation_table`` is passed to ``bytes.translate``. Bytes that it maps to spaces act as word delimiters.
    """
    raw, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def word_offsets(data: np.ndarray) -> np.ndarray:
    """Return word offsets in the output of :func:`normalize_words`. Each word includes its trailing space."""
    return np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
