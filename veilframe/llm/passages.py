"""Split texts into passages and extract language-agnostic shape and word features for each passage."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilframe.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    to_binary_array,
    histograms,
    parent_indices,
    concat_ranges,
    runs,
    normalize_words,
    word_offsets,
)

PASSAGE_WORDS = 48

# Each entry defines one byte class. All other bytes map to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in " \n" + string.punctuation),
)
_CLASS_OF = np.uint8(
    [
        sum(n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ]
)
_LINE_ENDS_AS_WORDS = bytes.maketrans(b"\t\v\f\r", b"    ")
_WORD_LENGTH_BINS = 16
_NUM_REPETITION_FEATURES = 3

NUM_SHAPE_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + _NUM_REPETITION_FEATURES + 1
)
WORD_BUCKETS = 1 << 15
PASSAGE_DTYPE = np.dtype(
    [("shape", "<f4", NUM_SHAPE_FEATURES), ("words", "<u2", PASSAGE_WORDS)]
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one ``PASSAGE_DTYPE`` record per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words, with newlines counted as words.
    ``shape`` holds the square roots of these fractions: byte class frequencies, word length frequencies, repetition
    rates, and length relative to a full passage. ``words`` holds each word's 1-based hash bucket, padded with zeros.
    A text with no words yields a single all-zero passage.
    """
    data, text_offsets = normalize_words(
        pc.replace_substring(texts, "\n", " \n "), _LINE_ENDS_AS_WORDS
    )
    offsets = word_offsets(data)
    words_per_text = np.diff(np.searchsorted(offsets, text_offsets))
    passage_counts = np.maximum(-(-words_per_text // PASSAGE_WORDS), 1)
    text_idx = parent_indices(passage_counts)
    word_counts = (
        words_per_text[text_idx]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
    ) // passage_counts[text_idx]
    passage_idx = parent_indices(word_counts)
    num_passages = len(word_counts)

    encoded = to_binary_array(data, offsets).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    word_feature_counts = [
        histograms(
            passage_idx,
            np.minimum(np.diff(offsets) - 2, _WORD_LENGTH_BINS - 1),
            (num_passages, _WORD_LENGTH_BINS),
        ),
        *(
            np.bincount(passage_idx, is_repeat, num_passages)
            for is_repeat in _repetition_flags(
                word_ids, passage_idx, text_idx[passage_idx]
            )
        ),
    ]
    fractions = [
        _byte_class_fractions(data, offsets[sizes_to_offsets(word_counts)]),
        np.column_stack(word_feature_counts) / np.maximum(word_counts, 1)[:, None],
        word_counts / PASSAGE_WORDS,
    ]
    records = np.zeros(num_passages, PASSAGE_DTYPE)
    records["shape"] = np.sqrt(np.column_stack(fractions))
    records["words"][np.arange(PASSAGE_WORDS) < word_counts[:, None]] = (
        hashes % (WORD_BUCKETS - 1) + 1
    )[word_ids]
    return records, passage_counts


def _byte_class_fractions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.zeros((len(sizes), len(_BYTE_CLASSES) + 1))
    for row_slice in runs(sizes, CHUNK_BYTES):
        classes = _CLASS_OF[data[offsets[row_slice.start] : offsets[row_slice.stop]]]
        counts[row_slice] = histograms(
            parent_indices(sizes[row_slice]), classes, counts[row_slice].shape
        )
    return counts / np.maximum(sizes, 1)[:, None]


def _repetition_flags(
    word_ids: np.ndarray, passage_idx: np.ndarray, text_idx: np.ndarray
) -> list[np.ndarray]:
    """Return per-word masks for consecutive repeats, repeats within a passage and repeated bigrams within a text."""
    previous_ids = np.where(
        np.diff(text_idx, prepend=-1) == 0, np.roll(word_ids, 1), -1
    )
    radix = word_ids.max(initial=0) + 2
    bigram_keys = (text_idx * radix + previous_ids + 1) * radix + word_ids
    return [
        word_ids == previous_ids,
        _is_duplicate(passage_idx * radix + word_ids),
        _is_duplicate(bigram_keys),
    ]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Flag repeated values. Dictionary codes follow first-seen order, so only new values raise the running maximum."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
