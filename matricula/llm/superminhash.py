"""SuperMinHash signatures (Ertl, "SuperMinHash: a new minwise hashing algorithm", 2017)."""

import numpy as np

from matricula.llm.arrays import Ragged, hash64


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` minima, in 32.32 fixed point, for each set of hashes.

    Each element permutes the slots and updates its j-th slot with rank j plus a random fraction.
    An element therefore ranks low in few slots, so the fraction of equal slots estimates Jaccard
    similarity with lower variance than independent hashes do. A set terminates early once all of
    its slots are filled, since later ranks cannot lower a minimum. A large set needs only rank 0.
    """
    empty_value = np.uint64(num_slots << 32)
    signatures = np.full((len(sets), num_slots), empty_value)
    elements, set_ids = sets.values, sets.owners()

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = hash64(elements, rank)
        swap_index = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).view(np.int64)
        return swap_index, np.uint64(rank << 32) | (random_bits & 0xFFFFFFFF)

    def update_signatures(slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slot, value)
        return np.flatnonzero((signatures.max(axis=1) == empty_value)[set_ids])

    swap_index, value = draw_candidates(0)
    active = update_signatures(swap_index, value)
    # Fisher-Yates state, allocated only for elements that are still active after rank 0.
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
    )
    offsets = num_slots * np.arange(len(active))
    permutations[offsets + swap_index[active]] = 0
    for rank in range(1, num_slots):
        if not len(active):
            break
        elements, set_ids = elements[active], set_ids[active]
        swap_index, value = draw_candidates(rank)
        slot = permutations[offsets + swap_index]
        permutations[offsets + swap_index] = permutations[offsets + rank]
        active = update_signatures(slot, value)
        offsets = offsets[active]
    return signatures


def compute_band_keys(sets: Ragged, num_bands: int, slots_per_band: int) -> Ragged:
    """Compute the LSH keys of each set, one hash per band of its signature."""
    banded_signatures = compute_signatures(sets, num_bands * slots_per_band).reshape(
        len(sets), num_bands, slots_per_band
    )
    keys = hash64(np.arange(num_bands, dtype=np.uint64))
    for slot in range(slots_per_band):
        keys = hash64(keys ^ banded_signatures[:, :, slot])
    return Ragged(keys.reshape(-1), num_bands * np.arange(len(sets) + 1))
