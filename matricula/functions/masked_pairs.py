"""Similarity join for one tile of short texts.

Candidate pairs are generated with covering masks, filtered by character counts and verified by
longest common subsequence (LCS). The masks are those of `fingerprints`, but are built and compared
in small batches within a task. Texts are encoded as columns of bytes, longest first. Characters that
map to the same byte can only increase similarity, so there are no false negatives at the cutoff.
"""

import sys
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

from matricula.functions.fingerprints import MAX_MASKED_UNMATCHED, max_unmatched_ratio

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK_BATCH_SIZE = 16
_TEXTS_AT_ONCE = 2048
_PAIR_BATCH_SIZE = 1 << 16
_PAIRS_HELD = 1 << 20
_HASH_BASE = np.uint32(0x9E3779B5)


def max_short_text_length(cutoff: float) -> int:
    """Return the maximum length that fits a 64-bit position mask and lets masks find all matches."""
    return min(ceil((MAX_MASKED_UNMATCHED + 1) / max_unmatched_ratio(cutoff)) - 1, 64)


def find_similar_pairs(
    batches: Iterable[pa.RecordBatch], cutoff: float
) -> Iterator[pa.RecordBatch]:
    """Yield (id, other_id) for pairs that include a short text and whose LCS ratio reaches `cutoff`.

    Input rows have an `id`, a `text` and a `side`. Side -1 is joined with side 1. Side 0 is never
    mixed with other sides and is self-joined. Every pair is emitted in both orders, and the output
    may contain duplicates.
    """
    tile = pa.Table.from_batches(batches)
    tile = tile.take(
        pc.array_sort_indices(pc.utf8_length(tile["text"]), order="descending")
    )
    ids = tile["id"].to_numpy()
    sides = tile["side"].to_numpy()
    lengths = pc.utf8_length(tile["text"]).to_numpy()
    encoded = _spelled(tile["text"], lengths)
    max_unmatched = np.minimum(
        lengths * max_unmatched_ratio(cutoff), MAX_MASKED_UNMATCHED
    ).astype(np.uint8)
    letter_bits, collision_probs = _compute_letter_stats(encoded)

    def to_record_batch(pairs: set[int]) -> pa.RecordBatch:
        pair_ids = ids[np.array(np.divmod(np.fromiter(pairs, np.int64), len(ids)))]
        return pa.record_batch(
            {"id": pair_ids.ravel(), "other_id": pair_ids[::-1].ravel()}
        )

    matched_pairs = set()
    for fingerprints in _iter_mask_fingerprints(
        encoded, max_unmatched, collision_probs
    ):
        for left, right in _iter_candidate_pairs(
            fingerprints, sides, letter_bits, max_unmatched
        ):
            total_length = lengths[left] + lengths[right]
            max_distance = (total_length * (1 - cutoff) + 1e-9).astype(np.int64)
            is_candidate = (
                np.bitwise_count(letter_bits[left] ^ letter_bits[right]) <= max_distance
            )
            is_candidate &= lengths[right] <= max_short_text_length(cutoff)
            left = left[is_candidate]
            right = right[is_candidate]
            min_matched = (total_length - max_distance)[is_candidate]
            is_match = (
                2 * _lcs_lengths(encoded[:, left], encoded[:64, right]) >= min_matched
            )
            matched_pairs.update((left * len(ids) + right)[is_match].tolist())
            if len(matched_pairs) > _PAIRS_HELD:
                yield to_record_batch(matched_pairs)
                matched_pairs = set()
    yield to_record_batch(matched_pairs)


def _spelled(texts: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """Encode texts as a zero-padded matrix with one column per text and one byte per character."""
    width = max(lengths.max(), 1)
    encoded = np.empty((width, len(texts)), np.uint8)
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        chunk = slice(start, start + _TEXTS_AT_ONCE)
        code_points = (
            texts[chunk]
            .to_numpy()
            .astype(f"U{width}")
            .view(np.uint32)
            .reshape(-1, width)
        )
        encoded[:, chunk] = (
            (code_points % 251 + 1) * (np.arange(width) < lengths[chunk, None])
        ).T
    return encoded


def _compute_letter_stats(spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `letter_bits` and each character's collision probability.

    The collision probability is the fraction of text pairs with equal counts of that character.
    """
    occurrences = [
        (spelled[:position] == chars).sum(axis=0, dtype=np.uint16) << 8 | chars
        for position, chars in enumerate(spelled)
    ]
    counts = sum(
        np.bincount(keys, minlength=256 * len(spelled)) for keys in occurrences
    )
    counts[::256] = 0
    bit_masks = (counts > 0).astype(np.uint64) << (
        np.argsort(np.argsort(-counts)) % 64
    ).astype("u8")
    letter_bits = np.zeros(spelled.shape[1], np.uint64)
    for keys in occurrences:
        letter_bits ^= bit_masks[keys]
    fractions = np.diff(
        counts.reshape(-1, 256) / len(letter_bits), axis=0, prepend=1, append=0
    )
    return letter_bits, (fractions**2).sum(axis=0)


def _iter_mask_fingerprints(
    spelled: np.ndarray, max_unmatched: np.ndarray, collision_probs: np.ndarray
) -> Iterator[np.ndarray]:
    """For each mask, yield the fingerprints of the leading texts that are long enough to need it."""
    masks = np.arange(1, 2 << int(max_unmatched[0]))
    texts_per_mask = np.searchsorted(-(2 << max_unmatched.astype(np.int64)), -masks)
    # Any vector assignment covers all pairs, so greedily pick vectors that minimize collisions.
    parity = (np.bitwise_count(masks[:, None] & masks) & 1).astype(float)
    is_kept = np.zeros((256, len(masks)), bool)
    expected_collisions = texts_per_mask.astype(float) ** 2
    for char in np.argsort(collision_probs)[: np.count_nonzero(collision_probs < 1)]:
        is_kept[char] = parity[np.argmax(parity @ expected_collisions)]
        expected_collisions[is_kept[char]] *= collision_probs[char]
    # Characters with the same count in every text can still differ in their order.
    for char in np.flatnonzero(collision_probs >= 1)[1:]:
        is_kept[char] = parity[char * 167 % len(masks)]

    char_hashes = np.random.default_rng(0).integers(
        1 << 32, size=(256, 1), dtype=np.uint32
    )
    for mask_start in range(0, len(masks), _MASK_BATCH_SIZE):
        mask_batch = is_kept[:, mask_start : mask_start + _MASK_BATCH_SIZE]
        factors = np.where(mask_batch, _HASH_BASE, np.uint32(1))
        terms = char_hashes * mask_batch
        fingerprints = np.empty(
            (mask_batch.shape[1], texts_per_mask[mask_start]), np.uint32
        )
        for start in range(0, texts_per_mask[mask_start], _TEXTS_AT_ONCE):
            end = min(start + _TEXTS_AT_ONCE, texts_per_mask[mask_start])
            hashes = np.zeros((end - start, mask_batch.shape[1]), np.uint32)
            for chars in spelled[:, start:end].astype(np.intp):
                hashes *= factors.take(chars, axis=0)
                hashes += terms.take(chars, axis=0)
            fingerprints[:, start:end] = hashes.T
        yield from (
            hashes[:count]
            for hashes, count in zip(fingerprints, texts_per_mask[mask_start:])
        )


def _iter_candidate_pairs(
    fingerprints: np.ndarray,
    sides: np.ndarray,
    letter_bits: np.ndarray,
    max_unmatched: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of pairs with equal fingerprints and similar `letter_bits`, longer text first."""
    count = len(fingerprints)
    packed = np.sort(
        fingerprints.astype("i8") << 31 | (sides[:count] > 0) << 30 | np.arange(count)
    )
    same_as_next = np.diff(packed >> 31) == 0
    packed = packed[np.append(same_as_next, False) | np.append(False, same_as_next)]
    rows, keys = packed & (1 << 30) - 1, packed >> 30
    probe_positions = np.flatnonzero(keys & 1 == 0)
    low = (
        np.searchsorted(keys, keys[probe_positions] + 1)
        if sides[0]
        else probe_positions + 1
    )
    high = np.searchsorted(keys, keys[probe_positions] + 2)
    probe_rows = rows[probe_positions]
    padded_bits = np.pad(letter_bits[rows], (0, _TEXTS_AT_ONCE))

    buffer, step = np.empty((2, 0), np.int64), 1
    while (is_active := low < high).any():
        probe_rows = probe_rows[is_active]
        low = low[is_active]
        high = high[is_active]
        windows = sliding_window_view(padded_bits, step)
        for start in range(0, len(probe_rows), _PAIR_BATCH_SIZE // step):
            chunk = slice(start, start + _PAIR_BATCH_SIZE // step)
            distances = np.bitwise_count(
                windows[low[chunk]] ^ letter_bits[probe_rows[chunk], None]
            )
            probe_idx, offset = np.divmod(
                np.flatnonzero(distances <= max_unmatched[probe_rows[chunk], None]),
                step,
            )
            probe_idx, match_idx = probe_idx + start, low[probe_idx + start] + offset
            in_range = match_idx < high[probe_idx]
            buffer = np.hstack(
                [buffer, [probe_rows[probe_idx[in_range]], rows[match_idx[in_range]]]]
            )
            while buffer.shape[1] > _TEXTS_AT_ONCE:
                yield np.sort(buffer[:, :_TEXTS_AT_ONCE], axis=0)
                buffer = buffer[:, _TEXTS_AT_ONCE:]
        low = low + step
        step = min(2 * step, _TEXTS_AT_ONCE)
    if buffer.size:
        yield np.sort(buffer, axis=0)


def _lcs_lengths(texts: np.ndarray, short_texts: np.ndarray) -> np.ndarray:
    """Compute each pair's LCS length, using the same method as `similarity.may_reach_similarity`."""
    word_dtype = np.uint32 if not short_texts[32:].any() else np.uint64
    texts, position_masks = np.ascontiguousarray(texts), np.zeros(
        texts.shape, word_dtype
    )
    for chars in np.ascontiguousarray(short_texts[::-1]):
        position_masks += position_masks
        position_masks += texts == chars
    unmatched = ~np.zeros(texts.shape[1], word_dtype)
    for position_mask in position_masks * (texts > 0):
        matches = unmatched & position_mask
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(np.int64)
