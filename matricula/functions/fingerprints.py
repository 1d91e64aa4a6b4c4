"""Fingerprints that similar strings are guaranteed to share, used as blocking keys in equi-joins.

If two texts have at most `d` unmatched characters between them, they become equal once every
occurrence of those `d` characters is removed from both. A *mask* removes a subset of the alphabet,
and a fingerprint is the hash of the masked text.

The masks form a covering family (Pagh, "Locality-sensitive hashing without false negatives",
2016). Each character is assigned a vector of `d + 1` digits modulo a prime, and a mask is another
such vector that removes the characters orthogonal to it. Any `d` vectors have a common orthogonal
vector, so some mask removes all unmatched characters, while each mask keeps at least about half of
a text.

Longer texts may have so many unmatched characters that a mask would have to remove most of the
alphabet. These are joined on their rarest n-grams instead; see `operators.rare_grams`. A text far
longer than any name has too many short n-grams for them to be selective. However, its unmatched
characters cannot be dense everywhere: there must be a run of matched characters with at most one
other character among them. These *skip-grams* are the fingerprints of the longest texts.
"""

import sys
from collections.abc import Callable
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One typo leaves at most this many characters unmatched: one in each text.
UNMATCHED_PER_TYPO = 2
# The number of masks doubles with every unmatched character. Pairs that may exceed the first limit
# are joined on rare n-grams, and those that may exceed the second on skip-grams.
MAX_MASKED_UNMATCHED = 8
MAX_SKIP_GRAM_SIZE = 32
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Maps (character hashes, equal-length texts as rows of indices into them) to rows of fingerprints.
FingerprintScheme = Callable[[np.ndarray, np.ndarray], np.ndarray]


def typo_fingerprints(text: Column | str) -> Column:
    """Return a struct of `fingerprints` and `letter_bits` for matching texts one typo apart.

    Such texts share at least one fingerprint. There are at most 31 per text, and each keeps four
    fifths of the text, so false positives are rare.
    """
    return _apply_fingerprint_udf(text, typo_scheme)


def two_typo_fingerprints(text: Column | str) -> Column:
    """Like `typo_fingerprints`, for two typos."""
    return _apply_fingerprint_udf(text, two_typo_scheme)


def cutoff_fingerprints(text: Column | str, cutoff: float) -> Column:
    """Like `typo_fingerprints`, for matches at `cutoff` not handled by the rare n-gram join."""
    return _apply_fingerprint_udf(text, partial(cutoff_scheme, cutoff=cutoff))


def max_unmatched_ratio(cutoff: float) -> float:
    """Return the maximum ratio of unmatched to matched characters for a pair at `cutoff`."""
    return 2 * (1 - cutoff) / cutoff + 1e-9


def typo_scheme(letters: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    return _masked_hashes(letters, spelled, prime=5, unmatched=UNMATCHED_PER_TYPO)


def two_typo_scheme(letters: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    return _masked_hashes(letters, spelled, prime=2, unmatched=2 * UNMATCHED_PER_TYPO)


def cutoff_scheme(
    letters: np.ndarray, spelled: np.ndarray, cutoff: float
) -> np.ndarray:
    """Compute masked hashes for pairs with few matched characters, and skip-grams for many.

    A medium-length text may need both kinds of fingerprint, or neither.
    """
    unmatched_ratio = max_unmatched_ratio(cutoff)
    length = spelled.shape[1]
    min_budget, max_budget = (
        int(unmatched_ratio * m) for m in (length * cutoff / (2 - cutoff), length)
    )
    hashes = [np.zeros((len(spelled), 0), np.uint64)]
    if min_budget <= MAX_MASKED_UNMATCHED:
        hashes.append(
            _masked_hashes(
                letters,
                spelled,
                prime=2,
                unmatched=min(max_budget, MAX_MASKED_UNMATCHED),
            )
        )
    if max_budget > MAX_SKIP_GRAM_SIZE:
        hashes.append(
            _skip_gram_hashes(letters[spelled], _guaranteed_gram_size(unmatched_ratio))
        )
    return np.hstack(hashes)


def _masked_hashes(
    letters: np.ndarray, spelled: np.ndarray, prime: int, unmatched: int
) -> np.ndarray:
    """Hash each text under every mask. A smaller `unmatched` uses a subset of the same masks."""
    powers = prime ** np.arange(unmatched + 1)
    masks = np.concatenate([np.arange(power, 2 * power) for power in powers])
    char_vectors = (letters >> 32).astype(np.int64)[:, None] // powers % prime
    is_kept = char_vectors @ (masks[:, None] // powers % prime).T % prime != 0
    factors = np.where(is_kept, _HASH_BASE, 1)
    terms = letters[:, None] * is_kept
    hashes = np.zeros((len(spelled), len(masks)), np.uint64)
    for char_ids in spelled.T:
        hashes = hashes * factors[char_ids] + terms[char_ids]
    return hashes


def _guaranteed_gram_size(unmatched_ratio: float) -> int:
    """Return the largest skip-gram size guaranteed for pairs beyond the rare n-gram limit.

    Split the gaps between a pair's matched characters into blocks of `size - 1`. It takes two
    unmatched characters to invalidate a block, and the pair has too few to invalidate every block.
    """
    unmatched = np.arange(MAX_SKIP_GRAM_SIZE + 1, 1000)
    min_gaps = np.ceil(unmatched / unmatched_ratio) - 1
    return 1 + int((min_gaps // (unmatched // 2 + 1)).min())


def _skip_gram_hashes(texts: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` characters, allowing at most one skipped character."""
    windows = sliding_window_view(np.pad(texts, ((0, 0), (0, 1))), size + 1, axis=1)
    powers = _HASH_BASE ** np.arange(size, dtype=np.uint64)
    weights = np.array(
        [np.insert(powers, skip_index, 0) for skip_index in range(1, size + 1)]
    )
    return (windows @ weights.T).reshape(len(texts), -1)


def fingerprint_texts(texts: pd.Series, scheme: FingerprintScheme) -> pd.DataFrame:
    """Compute each text's distinct `fingerprints` and its `letter_bits` signature.

    Inserting or deleting a character flips exactly one of the signature's 63 bits, so the Hamming
    distance between two signatures is a lower bound on the number of unmatched characters.
    """
    fingerprints = np.empty(len(texts), object)
    letter_bits = np.zeros(len(texts), np.int64)
    for length, rows in texts.groupby(texts.str.len()).indices.items():
        code_points = np.frombuffer(
            "".join(texts.iloc[rows]).encode("utf-32-le"), np.uint32
        )
        alphabet, char_ids = np.unique(code_points, return_inverse=True)
        char_ids = char_ids.reshape(len(rows), length)
        digests = b"".join(
            blake2b(chr(p).encode(), digest_size=8).digest() for p in alphabet
        )
        char_hashes = np.frombuffer(digests, "<u8")

        for row, hashes in zip(rows, scheme(char_hashes, char_ids).view(np.int64)):
            fingerprints[row] = pd.unique(hashes)

        sorted_ids = np.sort(char_ids)
        positions = np.arange(length)
        run_starts = np.maximum.accumulate(
            positions * (np.diff(sorted_ids, prepend=-1) != 0), axis=1
        )
        bits = (
            (char_hashes % 63).astype(np.int64)[sorted_ids] + positions - run_starts
        ) % 63
        letter_bits[rows] = np.bitwise_xor.reduce(1 << bits, axis=1)
    return pd.DataFrame({"fingerprints": fingerprints, "letter_bits": letter_bits})


def _apply_fingerprint_udf(text: Column | str, scheme: FingerprintScheme) -> Column:
    @F.pandas_udf("fingerprints array<bigint>, letter_bits bigint")
    def fingerprint_udf(texts: pd.Series) -> pd.DataFrame:
        return fingerprint_texts(texts, scheme)

    return fingerprint_udf(text)
