"""Byte-level prediction by partial matching (PPM) with static counts.

Implements method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). A byte is encoded in
the longest context in which it was observed. Each longer known context emits an escape, whose count is the number of
distinct bytes observed in that context, and those bytes are excluded from the shorter contexts.

A tree node is a byte string packed into an integer after a leading 1 bit. ``node >> 8`` gives its context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilframe.llm.batches import CHUNK_BYTES, SPACE, sizes_to_offsets, normalize_words

MAX_ORDER = 6
_PADDING = 7  # Zero bytes prepended to each text as the context for its first bytes
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)
)
_LEADING_BITS = 1 << 8 * np.arange(MAX_ORDER + 2, dtype=np.int64)
_UNITS_PER_BIT = (
    1 << 24
)  # Sum code lengths in fixed point so a text's total is independent of the rest of its batch


class ContextTree(NamedTuple):
    """PPM model for one language: code lengths of the observed bytes and the escape in each context."""

    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from counts of distinct nodes. Each node's suffix (minus its first byte) must be included."""
        sort_idx = np.argsort(nodes)
        nodes, counts = nodes[sort_idx], counts[sort_idx]
        contexts, context_idx, escapes = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts, len(contexts)) + escapes
        probs = counts / totals[context_idx]

        lengths = np.searchsorted(_LEADING_BITS, nodes, "right") - 1
        suffix_idx = np.searchsorted(nodes, _ngram_suffixes(nodes, lengths - 1))
        excluded_mass = np.bincount(
            context_idx,
            np.where(lengths > 1, probs[suffix_idx], 1 / 256),
            len(contexts),
        )
        # Exclusion scales all remaining probabilities in the shorter context equally, so apply it to the escape cost.
        return cls(
            nodes,
            -np.log2(probs),
            contexts,
            -np.log2(escapes / totals / (1 - excluded_mass)),
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = _ngram_suffixes(ngrams[pending], length)
            node_found, positions = _search_sorted(self.nodes, nodes)
            bits[pending[node_found]] += self.node_bits[positions]
            pending = pending[~node_found]
            context_found, positions = _search_sorted(
                self.contexts, nodes[~node_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[positions]
        bits[pending] += 8
        return bits


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams of ``order + 1`` bytes and their counts for each size-bounded chunk."""
    for ngrams, _ in _iter_ngrams(*_normalize_letters(texts), order):
        yield np.unique(ngrams[ngrams & 0xFF != 0], return_counts=True)


def code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits of each text (row) under each tree (column), and the bytes encoded per text."""
    data, offsets = _normalize_letters(texts)
    total_costs = np.zeros((len(texts), len(trees)), np.int64)
    for ngrams, text_offsets in _iter_ngrams(data, offsets, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        ngram_idx = rank[encoded.indices.to_numpy()]
        for tree_idx, tree in enumerate(trees):
            cost = np.rint(tree.bits(distinct, order) * _UNITS_PER_BIT).astype(
                np.int64
            ) * (distinct & 0xFF != 0)
            total_costs[:, tree_idx] += np.diff(
                sizes_to_offsets(cost[ngram_idx])[text_offsets]
            )
    return total_costs / _UNITS_PER_BIT, np.diff(offsets)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and strip ASCII digits and punctuation, which reflect page type more than language."""
    return normalize_words(pc.utf8_lower(texts), _LETTERS_ONLY)


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the n-grams ending at each byte, with text offsets. Padding n-grams end in a zero byte."""
    padded = np.insert(data, np.repeat(offsets[:-1], _PADDING), 0)
    offsets = offsets + _PADDING * np.arange(len(offsets))
    windows = np.ndarray(max(len(padded) - _PADDING, 0), ">i8", padded, strides=(1,))
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = windows[start : start + CHUNK_BYTES] & (_LEADING_BITS[order + 1] - 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _ngram_suffixes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return ngrams & (_LEADING_BITS[length] - 1) | _LEADING_BITS[length]


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_values`` and the positions of those matches."""
    positions = np.searchsorted(sorted_values, queries)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == queries[found]
    return found, positions[found]
