"""Vectorized NumPy helpers for processing batches of rows within a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a bijective hash to uint64 values. Each `salt` selects a different hash function."""
    values = values + np.uint64((salt + 1) * int(GOLDEN_RATIO_64) % 2**64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero. Sums of hashes wrap on overflow."""
    totals = np.zeros(
        len(values) + 1, values.dtype if values.itemsize == 8 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = prefix_sums(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit values as integer codes. Return the codes and the sorted unique values."""
    index_bits = len(values).bit_length()
    if values.view(np.uint64).max(initial=0) >> (63 - index_bits):
        order = np.argsort(values)
        sorted_values = values[order]
    else:
        # Small values leave room to pack in their index, and sort is several times faster than argsort.
        packed = np.sort(
            values << index_bits | np.arange(len(values), dtype=values.dtype)
        )
        order = packed.view(np.int64) & (1 << index_bits) - 1
        sorted_values = packed >> index_bits
    is_first = run_starts(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return codes, sorted_values[is_first]


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each 64-bit value in a `value_set` of the same dtype, or -1.

    A fixed-size hash table with one entry per slot resolves most lookups in half the time of
    Arrow's resizing table. Collisions fall back to Arrow.
    """
    if not len(value_set):
        return np.full(len(values), -1, np.int32)
    bits = len(value_set).bit_length() + 1
    build_slots, probe_slots = (
        (x.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)
        for x in (value_set, values)
    )
    table = np.full(1 << bits, -1, np.int32)
    table[build_slots[::-1].copy()] = np.arange(
        len(value_set) - 1, -1, -1, dtype=np.int32
    )
    indices = table.take(probe_slots)
    collisions = np.flatnonzero(value_set.take(table.take(build_slots)) != value_set)
    unresolved = np.flatnonzero((indices >= 0) & (value_set.take(indices) != values))
    fallback_indices = pc.index_in(
        pa.array(values[unresolved]), pa.array(value_set[collisions])
    )
    indices[unresolved] = np.append(collisions, -1)[
        fallback_indices.fill_null(-1).to_numpy()
    ]
    return indices


def find_overlaps(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal ranges covered by at least `min_depth` half-open intervals."""
    starts = np.sort(starts)[min_depth - 1 :]
    ends = np.sort(ends)[: len(starts)]
    non_empty = starts < ends
    starts, ends = starts[non_empty], ends[non_empty]
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def overlapping_combinations(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Find every combination of `size` intervals that overlap at a common point.

    Intervals must be sorted by start. Each output column is one combination of ascending indices.
    """
    combinations = np.arange(len(starts))[None]
    min_ends = ends
    for _ in range(1, size):
        counts = np.searchsorted(starts, min_ends) - combinations[-1] - 1
        next_indices = concat_ranges(combinations[-1] + 1, counts)
        combinations = np.vstack(
            [np.repeat(combinations, counts, axis=1), next_indices]
        )
        min_ends = np.minimum(np.repeat(min_ends, counts), ends[next_indices])
    return combinations


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds `target_size` by at most one row."""
    starts = np.flatnonzero(run_starts(prefix_sums(sizes)[:-1] // target_size))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def arrow_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean Arrow column to NumPy. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_lists(lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column. Null lists become empty rows."""
        sizes = arrow_to_numpy(pc.list_value_length(lists).fill_null(0))
        return Ragged(arrow_to_numpy(pc.list_flatten(lists)), prefix_sums(sizes))

    @staticmethod
    def of_bytes(column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from the bytes of an Arrow string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return Ragged(values, bounds - bounds[0])

    @staticmethod
    def of_owners(values: np.ndarray, row_indices: np.ndarray, rows: int) -> "Ragged":
        """Build from flat values and their row indices, which must be sorted."""
        return Ragged(values, np.searchsorted(row_indices, np.arange(rows + 1)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row. `terms` must have one entry per value."""
        sums = np.zeros(len(self), terms.dtype if terms.itemsize == 8 else np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.sizes[rows]
        return Ragged(
            self.values[concat_ranges(self.bounds[rows], sizes)], prefix_sums(sizes)
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        row_indices = self.owners()
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values, row_indices)
        return Ragged.of_owners(
            sorted_rows.values[is_first], row_indices[is_first], len(self)
        )

    def spaced(self, pad_width: int, filler: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Flatten with `pad_width` fillers around each row. Return the array and the row offsets."""
        padded = np.insert(self.values, np.repeat(self.bounds, pad_width), filler)
        return padded, self.bounds[:-1] + pad_width * np.arange(1, len(self) + 1)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column, reinterpreting uint64 hashes as Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert rows of bytes to an Arrow binary column."""
        buffers = [
            None,
            pa.array(self.bounds, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def build_struct_lists(
    row_indices: np.ndarray, rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list-of-structs column from flat field arrays sorted by row index."""
    offsets = pa.array(np.searchsorted(row_indices, np.arange(rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each struct's row index and the struct fields. Inverse of `build_struct_lists`."""
    sizes = arrow_to_numpy(pc.list_value_length(lists).fill_null(0))
    row_indices = np.repeat(np.arange(len(lists)), sizes)
    return row_indices, pa.RecordBatch.from_struct_array(lists.flatten())
