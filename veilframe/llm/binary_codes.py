"""Binary vector codes and hash tables for Hamming search, both fitted on a sample.

Codes are learned with iterative quantization (Gong and Lazebnik, 2011). The tables use multi-index hashing
(Norouzi et al., 2012): each is keyed by one substring of the code.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

CODE_BITS = 256
_MIN_IMPROVEMENT = 1e-3
_ROWS_PER_BUCKET = 128  # Comparing an entry with this many rows is cheaper than shuffling it into more tables
_MAX_HASH_TABLES = 1024
_NUM_CALIBRATION_PAIRS = 4096
_CLUSTER_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SIZE = 4


class CodeIndex(NamedTuple):
    """A fitted index: encoding parameters, per-table bit masks, candidate Hamming radius and dense cluster centers."""

    centre: np.ndarray
    projection: np.ndarray
    masks: np.ndarray
    radius: int
    pivots: np.ndarray
    threshold: float

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as rows of 64-bit words, padding or wrapping them to the fitted dimension if needed."""
        dim = len(self.centre)
        padded = np.pad(l2_normalize(vectors), [(0, 0), (0, -vectors.shape[1] % dim)])
        return _pack_bits(
            (padded.reshape(len(vectors), -1, dim).sum(axis=1) - self.centre)
            @ self.projection
            > 0
        )

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster index, or -1 if no center is within half the threshold angle.

        Any two vectors in the same cluster are linked. Centers are far enough apart that no link crosses clusters.
        """
        if vectors.shape[1] != len(self.centre) or not len(self.pivots):
            return np.full(len(vectors), -1)
        cosines = l2_normalize(vectors) @ self.pivots.T
        return np.where(
            cosines.max(axis=1) >= _half_angle_cosine(self.threshold),
            cosines.argmax(axis=1),
            -1,
        )


def fit_index(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float, seed: int
) -> CodeIndex:
    """Fit an index for ``num_rows`` vectors that retrieves a pair exactly at the threshold with probability ``recall``.

    The sample should be representative. Recall is higher for more similar pairs. Substring length grows logarithmically
    with ``num_rows`` to keep buckets small, and tables are added until calibration pairs reach the target recall.
    """
    rng = np.random.default_rng(seed)
    sample = l2_normalize(sample)
    max_bits = max(8, round(math.log2(max(num_rows, 1) / _ROWS_PER_BUCKET)))
    # A cluster counts as dense if its internal pairs outnumber all random collisions in a table.
    centers = _find_dense_cluster_centers(
        sample[:_CLUSTER_SAMPLE_SIZE], threshold, least_share=2 ** (-max_bits / 2)
    )
    index = CodeIndex(np.zeros(sample.shape[1]), None, None, 0, centers, threshold)
    sample = np.vstack([sample[index.crowd_of(sample) < 0], index.pivots])
    # The rotation pushes training points away from the quantization boundaries, so calibrate on held-out points.
    held_out = sample[::4]
    train = np.delete(sample, np.s_[::4], axis=0)
    # Shrink the mean toward zero: centering a small sample on its exact mean would separate similar vectors.
    mean = train.sum(axis=0) / (len(train) + CODE_BITS)
    index = index._replace(centre=mean, projection=_fit_projection(train - mean, rng))

    left, right = _make_calibration_pairs(held_out, threshold, rng)
    diff_bits = index.encode(left) ^ index.encode(right)
    distances = np.bitwise_count(diff_bits).sum(axis=1)
    radius = int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher"))
    for num_bits in range(max_bits, -1, -1):
        masks = []
        retrieved = np.zeros(len(diff_bits), bool)
        for mask in islice(_generate_substring_masks(num_bits, rng), _MAX_HASH_TABLES):
            masks.append(mask)
            retrieved |= ~(diff_bits & mask).any(axis=1) & (distances <= radius)
            if retrieved.mean() >= recall:
                return index._replace(masks=np.array(masks), radius=radius)
    raise ValueError("The recall must be between 0 and 1")


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimizes binary quantization error, starting from a random initialization.

    Each iteration assigns points to the nearest hypercube vertices, then solves the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    objective = 0.0
    points = points.astype(np.float32)
    while True:
        u, singular_values, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation.astype(np.float32))
        )
        rotation = u @ vt
        if singular_values.sum() <= objective * (1 + _MIN_IMPROVEMENT):
            return rotation
        objective = singular_values.sum()


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so its squared norm cannot overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length, leaving zero rows unchanged."""
    vectors = rescale_vectors(vectors)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_projection(centered: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate the top principal axes, concatenating independent rotations if there are fewer axes than code bits."""
    axes = np.linalg.eigh(centered.T @ centered)[1][:, -CODE_BITS:]
    rotations = [
        axes @ learn_rotation(centered @ axes, rng)
        for _ in range(0, CODE_BITS, axes.shape[1])
    ]
    return np.hstack(rotations)[:, :CODE_BITS]


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated by the threshold angle, roughly toward another sampled vector."""
    anchors, targets = sample[
        rng.integers(len(sample), size=(2, _NUM_CALIBRATION_PAIRS))
    ]
    targets = targets + l2_normalize(rng.normal(size=targets.shape)) / 4
    orthogonal = l2_normalize(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _generate_substring_masks(
    num_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield masks that split the code into disjoint substrings, repeating indefinitely with new bit permutations."""
    while True:
        positions = rng.permutation(CODE_BITS)
        starts = np.arange(0, CODE_BITS - num_bits + 1, max(num_bits, 1))[:, None]
        yield from _pack_bits((positions >= starts) & (positions < starts + num_bits))


def _find_dense_cluster_centers(
    sample: np.ndarray, threshold: float, least_share: float
) -> np.ndarray:
    """Find centers of clusters with at least ``least_share`` of the sample, over twice the threshold angle apart."""
    is_neighbor = sample @ sample.T >= _half_angle_cosine(threshold)
    neighbor_counts = is_neighbor.sum(axis=1)
    centers = sample[:0]
    num_dense = np.count_nonzero(
        neighbor_counts >= max(_MIN_CLUSTER_SIZE, least_share * len(sample))
    )
    for row in np.argsort(-neighbor_counts, kind="stable")[:num_dense]:
        center = l2_normalize(sample[is_neighbor[row]].sum(axis=0, keepdims=True))
        if (centers @ center.T < 2 * threshold**2 - 1).all():
            centers = np.vstack([centers, center])
    return centers


def _half_angle_cosine(cosine: float) -> float:
    """Return the cosine of half the angle, plus a margin for rounding error."""
    return math.sqrt((1 + cosine) / 2) + 1e-9


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
