"""Range partitioning into key-ordered shards of nearly equal size, using sampled splitters.

Keys are sampled in proportion to their records' sizes, and the sample's quantiles split them into
many small ranges. The ranges are then measured exactly, and oversized ones are resampled and split
again. A shard consists of consecutive ranges. Records are shuffled once, by range, so no task holds
a whole shard. Only range statistics and `OVERSAMPLING` keys per range are collected to the driver.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged
from matricula.llm.tables import checkpoint, bucket_index, packed, unpack_row
from matricula.operators.running import with_row_number

OVERSAMPLING = 16
# If `range_size` would produce more ranges than this, the ranges grow instead to bound the sample.
MAX_SIZED_RANGES = 1 << 16

# A position encodes a key and its tiebreaker as one unsigned 128-bit integer.
_TIEBREAKER_RANGE = 1 << 64


class _Range(NamedTuple):
    first: int
    last: int
    size: int
    rows: int


def assign_shards(
    df: DataFrame,
    key: Column,
    tiebreaker: Column,
    size: Column,
    num_shards: int,
    ranges_per_shard: int = 128,
    range_size: int = 1 << 28,
) -> DataFrame:
    """Add each record's `shard` and its gapless, 0-based `slot`, ordered by `key`, `tiebreaker`.

    All three expressions must be longs. Hash the key if it has another type or if its order should
    not be visible. The target size of a range is 1 / `ranges_per_shard` of a shard, or `range_size`
    if that is smaller. Records with the same key stay together unless they exceed a range, in which
    case they are split by `tiebreaker`. A shard's size deviates from the mean by at most two ranges
    or the largest record. The result does not depend on the input partitioning.

    Null keys and tiebreakers sort first, and a size that is null or below 1 counts as 1. Records
    with the same key and tiebreaker get distinct slots in arbitrary order, and large groups of them
    are spread across tasks like any other records. With few records, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position = F.unhex(F.concat(_to_sortable_hex(key), _to_sortable_hex(tiebreaker)))
    keyed_df = packed(
        df, position=position, size=F.greatest(size.cast("long"), F.lit(1))
    )
    position_stats = keyed_df.groupBy("position").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    position_stats = checkpoint(position_stats, "positions")

    splitters: list[int] = []
    ranges = _compute_range_stats(position_stats, splitters)
    total_size = sum(r.size for r in ranges)
    target_size = min(
        total_size / (num_shards * ranges_per_shard),
        max(range_size, total_size / MAX_SIZED_RANGES),
    )
    for attempt in count():
        oversized = [r for r in ranges if r.size > 2 * target_size and r.first < r.last]
        if not oversized:
            break
        samples = _sample_ranges(
            position_stats, oversized, target_size / OVERSAMPLING, attempt
        )
        splitters = sorted(
            {
                *splitters,
                *(
                    s
                    for sample in samples
                    for s in _choose_splitters(sample, target_size)
                ),
            }
        )
        ranges = _compute_range_stats(position_stats, splitters)

    offsets = _compute_shard_offsets(ranges, num_shards)
    numbered_df = _with_row_numbers(keyed_df, ranges, 2 * target_size)
    sharded_df = numbered_df.withColumn(
        "shard", bucket_index(F.col("number"), offsets[1:])
    )
    slot = F.expr(f"number - 1 - array({', '.join(map(str, offsets))})[shard]")
    return unpack_row(sharded_df, shard=F.col("shard"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _to_sortable_hex(column: Column) -> Column:
    min_long = F.lit(-(1 << 63))
    return F.lpad(
        F.hex(F.coalesce(column.cast("long"), min_long).bitwiseXOR(min_long)), 16, "0"
    )


def _lookup_by_range(splitters: Sequence[int], values: Sequence[int]) -> Column:
    """Map each `position` to the value of its range. Splitters are exclusive upper bounds."""
    bounds = np.array(
        [s.to_bytes(16) for s in splitters if s < _TIEBREAKER_RANGE**2], "S16"
    )
    values = np.array(values, np.int64)

    @F.arrow_udf("long")
    def lookup_value(positions: pa.Array) -> pa.Array:
        search_keys = Ragged.of_bytes(positions).values.view("S16")
        return pa.array(values[np.searchsorted(bounds, search_keys, "right")])

    return lookup_value("position")


def _compute_range_stats(
    position_stats: DataFrame, splitters: Sequence[int]
) -> list[_Range]:
    """Return the statistics of the non-empty ranges between `splitters`, in sorted order."""
    range_stats = position_stats.withColumn(
        "part", _lookup_by_range(splitters, range(len(splitters) + 1))
    ).groupBy("part")
    range_stats = range_stats.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.sum("rows")
    )
    return sorted(
        _Range(int.from_bytes(first), int.from_bytes(last), size, num_rows)
        for _, first, last, size, num_rows in range_stats.collect()
    )


def _sample_ranges(
    position_stats: DataFrame, ranges: Sequence[_Range], stride: float, seed: int
) -> list[list[tuple[int, float]]]:
    """Sample about one position per `stride` of size from each range, as (position, weight)."""
    bounds = [bound for r in ranges for bound in (r.first, r.last + 1)]
    uniform = F.xxhash64("position", F.lit(seed)) / 2.0**64 + 0.5
    sampled_df = position_stats.filter(uniform * stride <= F.col("size"))
    sampled_df = sampled_df.withColumn(
        "edge", _lookup_by_range(bounds, range(len(bounds) + 1))
    ).filter("edge % 2 = 1")
    samples = [[] for _ in ranges]
    for position, size, bound_index in sampled_df.select(
        "position", "size", "edge"
    ).collect():
        samples[bound_index // 2].append((int.from_bytes(position), max(size, stride)))
    return [sorted(sample) for sample in samples]


def _choose_splitters(
    sample: Sequence[tuple[int, float]], target_size: float
) -> Iterator[int]:
    """Yield splitters at a sorted sample's weighted quantiles, splitting only oversized keys."""
    key_weights, span_weights = Counter(), Counter()
    for position, weight in sample:
        key_weights[position // _TIEBREAKER_RANGE] += weight
    for position, weight in sample:
        span = (
            1
            if key_weights[position // _TIEBREAKER_RANGE] > target_size
            else _TIEBREAKER_RANGE
        )
        span_weights[position - position % span, span] += weight
    cumulative_weight = 0.0
    for (start, span), weight in span_weights.items():
        if (
            cumulative_weight // target_size
            < (cumulative_weight + weight) // target_size
        ):
            yield start
            if 2 * weight > target_size:
                yield start + span
        cumulative_weight += weight


def _with_row_numbers(
    keyed_df: DataFrame, ranges: Sequence[_Range], max_range_size: float
) -> DataFrame:
    """Add a global, 1-based row `number`, ordered by position.

    A range that still exceeds `max_range_size` has a single position. Its records have no
    distinguishing sort key, so they are checkpointed with a unique ID that splits them across tasks.
    """
    row_offsets = list(accumulate((r.rows for r in ranges[:-1]), initial=0))
    offset_df = keyed_df.withColumn(
        "earlier", _lookup_by_range([r.first for r in ranges[1:]], row_offsets)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("earlier").orderBy("position")
    )
    skewed_offsets = [
        offset
        for offset, r in zip(row_offsets, ranges)
        if r.size > max_range_size and r.rows > 1
    ]
    if skewed_offsets:
        is_skewed = F.col("earlier").isin(skewed_offsets)
        with_ids_df = offset_df.filter(is_skewed).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        skewed_df = with_row_number(
            checkpoint(with_ids_df, "crowds"), ["earlier"], ["serial"], "place"
        )
        non_skewed_df = offset_df.filter(~is_skewed).withColumn(
            "place", local_row_number
        )
        numbered_df = non_skewed_df.unionByName(skewed_df.drop("serial"))
    else:
        numbered_df = offset_df.withColumn("place", local_row_number)
    return numbered_df.withColumn("number", F.col("earlier") + F.col("place"))


def _compute_shard_offsets(ranges: Sequence[_Range], num_shards: int) -> list[int]:
    """Return the number of records that precede each shard.

    A shard starts at the range boundary nearest to its ideal start. A range with a single position
    cannot be split by key, so a shard may start at any of its records.
    """
    size_offsets = list(accumulate((r.size for r in ranges), initial=0))
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    shard_offsets = [0]
    for shard in range(1, num_shards if ranges else 0):
        ideal_start = size_offsets[-1] * shard / num_shards
        index = bisect_right(size_offsets, ideal_start) - 1
        key_range = ranges[index]
        num_steps = key_range.rows if key_range.first == key_range.last else 1
        nearest_step = round(
            (ideal_start - size_offsets[index]) / key_range.size * num_steps
        )
        shard_offsets.append(
            row_offsets[index] + nearest_step * key_range.rows // num_steps
        )
    return shard_offsets
