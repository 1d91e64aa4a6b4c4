"""Iterative quantisation (ITQ) binary codes and multi-index hash tables, fitted on a sample.

Gong and Lazebnik, "Iterative quantization: a Procrustean approach to learning binary codes", 2011;
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

from dataclasses import dataclass

import numpy as np

from matricula.llm.arrays import Ragged, concat_ranges

CODE_BITS = 256
CODE_WORDS = CODE_BITS // 64
POINTS_PER_BUCKET = 64
MIN_TABLE_BITS = 8
MAX_TABLES = 256

_ITERATIONS = 30
_MAX_COMPARED_POINTS = 1024


def to_scaled_matrix(vectors: Ragged, dimensions: int) -> np.ndarray:
    """Convert non-zero vectors to a float64 matrix, scaled by powers of two to avoid norm overflow.

    Vectors shorter than `dimensions` are zero-padded; longer ones wrap around and are summed.
    """
    values = vectors.values.astype(np.float64)
    row_indices = vectors.owners()
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.bounds[:-1]))
    flat_indices = (
        row_indices * dimensions
        + concat_ranges(np.zeros(len(vectors), int), vectors.sizes) % dimensions
    )
    sums = np.bincount(
        flat_indices,
        np.ldexp(values, -exponents[row_indices]),
        len(vectors) * dimensions,
    )
    return sums.reshape(len(vectors), dimensions)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between codes stored along the last axis."""
    popcounts = (
        np.bitwise_count(left[..., word] ^ right[..., word])
        for word in range(CODE_WORDS)
    )
    return sum(counts.astype(np.int16) for counts in popcounts)


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes by centring, rotating and taking the sign bits."""

    mean: np.ndarray
    projection: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Learn a rotation of the principal axes, or several if there are fewer axes than bits."""
        mean = points.mean(axis=0)
        centred = points - mean
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -CODE_BITS:
        ]
        num_rotations = -(-CODE_BITS // principal_axes.shape[1])
        rotations = [
            learn_rotation(centred @ principal_axes, rng) for _ in range(num_rotations)
        ]
        return Quantiser(mean, (principal_axes @ np.hstack(rotations))[:, :CODE_BITS])

    def codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.mean) @ self.projection > 0, axis=1).view(
            np.uint64
        )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vh
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """One hash table per bitmask in `masks`. Candidates are within Hamming distance `radius`."""

    masks: np.ndarray
    radius: int

    @staticmethod
    def fit(
        quantiser: Quantiser,
        points: np.ndarray,
        index_size: int,
        cosine_threshold: float,
        target_recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Build the fewest tables that reach `target_recall`.

        The target must hold both for synthetic pairs at exactly `cosine_threshold` and for the
        similar pairs in the sample. Key length grows with the logarithm of `index_size` to keep
        buckets small. Keys are shortened if `MAX_TABLES` tables would not reach the target.
        """
        distance_samples = [
            d
            for d in _sample_code_distances(quantiser, points, cosine_threshold, rng)
            if len(d)
        ]
        key_bits = max(MIN_TABLE_BITS, (index_size // POINTS_PER_BUCKET).bit_length())
        while (
            num_tables := max(
                _required_table_count(d, key_bits, target_recall)
                for d in distance_samples
            )
        ) > MAX_TABLES:
            key_bits -= 1
        # Take disjoint keys from a random permutation of the bits, redrawn whenever it runs out.
        tables_per_permutation = CODE_BITS // max(key_bits, 1)
        bit_masks = np.zeros((num_tables, CODE_BITS), bool)
        for table_index in range(num_tables):
            if table_index % tables_per_permutation == 0:
                unused_bits = rng.permutation(CODE_BITS)
            bit_masks[table_index, unused_bits[:key_bits]], unused_bits = (
                True,
                unused_bits[key_bits:],
            )
        max_distance = max(int(distances.max()) for distances in distance_samples)
        radius = max_distance + round(2 * np.sqrt(max_distance))
        return HammingTables(np.packbits(bit_masks, axis=1).view(np.uint64), radius)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_index: int
    ) -> np.ndarray:
        """Return a bucket's pairs within `radius` as a (2, n) array of indices.

        Pairs that also collide in an earlier table are dropped to avoid duplicates.
        """
        pairs = np.array(
            np.nonzero(hamming_distance(left[:, None], right[None, :]) <= self.radius)
        )
        for mask in self.masks[:table_index]:
            if not pairs.size:
                break
            keys_differ = np.zeros(pairs.shape[1], bool)
            for left_keys, right_keys in zip((left & mask).T, (right & mask).T):
                keys_differ |= left_keys[pairs[0]] != right_keys[pairs[1]]
            pairs = pairs[:, keys_differ]
        return pairs


def _sample_code_distances(
    quantiser: Quantiser,
    points: np.ndarray,
    cosine_threshold: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Hamming distances of synthetic pairs at the threshold and of real similar pairs.

    A synthetic pair is made by perturbing a point towards another sampled point, because real
    pairs differ along the axes of the data.
    """
    anchors, targets = (points[rng.integers(len(points), size=4096)] for _ in range(2))
    directions = targets + 1e-3 * rng.normal(size=anchors.shape)
    orthogonal = l2_normalize(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    synthetic = l2_normalize(
        cosine_threshold * anchors + np.sqrt(1 - cosine_threshold**2) * orthogonal
    )
    subset = points[:_MAX_COMPARED_POINTS]
    left_indices, right_indices = np.nonzero(
        np.triu(subset @ subset.T >= cosine_threshold - 1e-9, 1)
    )
    codes = quantiser.codes(subset)
    synthetic_distances = hamming_distance(
        quantiser.codes(anchors), quantiser.codes(synthetic)
    )
    return synthetic_distances, hamming_distance(
        codes[left_indices], codes[right_indices]
    )


def _required_table_count(
    distances: np.ndarray, key_bits: int, target_recall: float
) -> int:
    """Return how many tables keyed on `key_bits` random bits are needed for `target_recall`."""
    distance_pmf = np.bincount(distances, minlength=CODE_BITS + 1) / len(distances)
    remaining_bits = CODE_BITS - np.arange(key_bits)
    collision_probs = (
        np.maximum(remaining_bits - np.arange(CODE_BITS + 1)[:, None], 0)
        / remaining_bits
    ).prod(axis=1)
    miss_rates = distance_pmf @ (1 - collision_probs[:, None]) ** np.arange(
        1, MAX_TABLES + 1
    )
    return 1 + int(np.count_nonzero(miss_rates > 1 - target_recall))
