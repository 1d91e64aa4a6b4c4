"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling.

See Baruah, Cohen, Plaxton and Varvel, "Proportionate progress: a notion of fairness in resource
allocation", 1996. Each source is a shuffled stream of documents, split into fixed-size blocks.
For a source with weight w, block j has release slot floor(j / w) and deadline ceil((j + 1) / w).
Each slot is assigned the released block with the earliest deadline. This keeps every source less
than one block away from its target share in every prefix of the mixture.

The schedule is periodic, so only one period is computed regardless of corpus size.
"""

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.tables import packed, get_shuffle_partitions, unpack_row
from matricula.operators.joins import lookup_join

MAX_SOURCES = 100_000
MAX_PERIOD = 1_000_000
SLICE_SIZE = 1 << 26
EPOCHS_AT_ONCE = 1 << 12
# Minimum integer weight needed to keep a source's rounding error within 1%.
_MIN_PARTS = 50

type Source = str | None


def compute_source_sizes(docs: DataFrame, size: Column) -> dict[Source, int]:
    """Return the total size of each `source`, treating null as its own source.

    Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    totals = docs.groupBy("source").agg(F.sum(_clamp_size(size)))
    sizes = dict(totals.orderBy("source").limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources: group them before giving them weights"
        )
    return sizes


def temperature_weights(
    sizes: Mapping[Source, int], exponent: float, resolution: int = 10_000
) -> dict[Source, int]:
    """Return integer weights proportional to each source's size raised to `exponent`.

    The weights sum to roughly `resolution`, which is increased as needed, up to `MAX_PERIOD`, to
    represent the smallest source accurately. Only sources with less than a millionth of the total
    weight are clamped to the minimum weight of 1.
    """
    raw_weights = {name: size**exponent for name, size in sizes.items()}
    total = sum(raw_weights.values())
    min_resolution = _MIN_PARTS * total / min(raw_weights.values(), default=1)
    resolution = min(max(resolution, min_resolution), MAX_PERIOD - len(sizes))
    return {
        name: max(round(resolution * weight / total), 1)
        for name, weight in raw_weights.items()
    }


def max_blocks_without_repeats(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], block_size: int
) -> int:
    """Return a mixture length, in blocks, at which no source has started a second epoch."""
    quotas = _compute_quotas(sizes, weights)
    period = sum(quotas.values())
    return min(
        (sizes[s] // block_size * period // quota for s, quota in quotas.items()),
        default=0,
    )


def min_blocks_for_full_coverage(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], block_size: int
) -> int:
    """Return a mixture length, in blocks, at which every source has completed its first epoch."""
    quotas = _compute_quotas(sizes, weights)
    period = sum(quotas.values())
    epoch_blocks = {name: -(-sizes[name] // block_size) for name in quotas}
    return max(
        (-(-epoch_blocks[name] * period // quota) for name, quota in quotas.items()),
        default=0,
    )


def pfair_schedule(quotas: Sequence[int]) -> list[int]:
    """Return the source index for each slot of one period, giving source `i` `quotas[i]` blocks.

    Deadline ties are broken by the lowest source index.
    """
    period = sum(quotas)
    scheduled_counts = [0] * len(quotas)
    pending = [(0, source) for source in range(len(quotas))]
    released = []
    schedule = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = -(-(scheduled_counts[source] + 1) * period // quotas[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        schedule.append(source)
        scheduled_counts[source] += 1
        heapq.heappush(
            pending, (scheduled_counts[source] * period // quotas[source], source)
        )
    return schedule


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    size: Column,
    block_size: int,
    blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a mixture of `blocks` blocks, with one row per piece of a document in a block.

    The output contains the input columns plus the source's `weight` and `block`, that block's
    `release`, `deadline` and `slot`, the `epoch`, the `piece_start` and `piece_size` within the
    document, and the piece's `position` in the mixture. Sizes use the units of `size`: bytes,
    tokens, or a constant 1 to mix by document count. By default the mixture is long enough to
    include every document in full, and exhausted sources start another epoch. To avoid repeats,
    set `blocks` to the result of `max_blocks_without_repeats`.

    Weights are relative and parsed as exact fractions. Sources without a positive weight are
    excluded, and the weight of a source with no documents is redistributed to the others. Use the
    key None for the null source. Sizes that are null or below 1 are treated as 1. Duplicate rows
    are treated as separate documents, and rows with the same id and size are ordered by their
    other columns. Empty input returns no rows.
    """
    spark = docs.sparkSession
    sizes = compute_source_sizes(docs, size)
    quotas = _compute_quotas(sizes, weights)
    schedule = pfair_schedule(list(quotas.values()))
    period = max(len(schedule), 1)
    if blocks is None:
        blocks = min_blocks_for_full_coverage(sizes, weights, block_size)

    # `plans` and `slots` are safe to broadcast: they are bounded by `MAX_SOURCES` and `MAX_PERIOD`.
    remainder_blocks = Counter(schedule[: blocks % period])
    slice_size = min(
        sum(sizes.values()) / (8 * get_shuffle_partitions(docs)), SLICE_SIZE
    )
    target_sizes = {
        name: (blocks // period * quota + remainder_blocks[source_idx]) * block_size
        for source_idx, (name, quota) in enumerate(quotas.items())
    }
    plans = [
        (
            name,
            source_idx,
            quota,
            sizes[name],
            target_sizes[name],
            math.ceil(sizes[name] / slice_size),
        )
        for source_idx, (name, quota) in enumerate(quotas.items())
    ]
    plans = _to_arrow_table(
        plans, "source", "number", "quota", "available", "wanted", "slices"
    )
    slot_counts, slots = Counter(), []
    for phase, source_idx in enumerate(schedule):
        slots.append((source_idx, slot_counts[source_idx], phase))
        slot_counts[source_idx] += 1
    slots = _to_arrow_table(slots, "number", "turn", "phase")

    shuffle_key = F.xxhash64("doc_id", size, F.lit(seed))
    tiebreaker = F.xxhash64(F.struct("*").cast("string"))
    rows = packed(
        docs,
        source=F.col("source"),
        size=_clamp_size(size),
        draw=shuffle_key,
        tie=tiebreaker,
    )
    rows = lookup_join(
        rows, F.broadcast(spark.createDataFrame(plans)), ["source"], "inner"
    )
    max_epochs = max(
        (-(-target_sizes[name] // sizes[name]) for name in quotas), default=0
    )
    rows = _explode_epochs(_with_offsets(rows), max_epochs)
    pieces = _explode_blocks(rows, block_size).withColumn(
        "turn", F.expr("block % quota")
    )
    scheduled_pieces = pieces.join(
        F.broadcast(spark.createDataFrame(slots)), ["number", "turn"]
    )
    return unpack_row(
        scheduled_pieces.withColumn(
            "slot", F.expr(f"block DIV quota * {period} + phase")
        ),
        weight=F.col("quota") / period,
        block=F.col("block"),
        release=F.expr(f"block * {period} DIV quota"),
        deadline=F.expr(f"((block + 1) * {period} + quota - 1) DIV quota"),
        slot=F.col("slot"),
        epoch=F.col("epoch"),
        piece_start=F.expr("piece_from - start"),
        piece_size=F.expr(
            f"least(start + size, (block + 1) * {block_size}) - piece_from"
        ),
        position=F.expr(f"(slot - block) * {block_size} + piece_from"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Mapping[Source, float],
    size: Column,
    block_size: int,
    blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the full, unmodified documents selected by `mix_sources`, sorted by start position."""
    rows = packed(docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size)
    pieces = mix_sources(rows, weights, F.col("size"), block_size, blocks, seed)
    return unpack_row(pieces.filter("piece_start = 0").orderBy("position"))


def _clamp_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(1))


def _compute_quotas(
    sizes: Mapping[Source, int], weights: Mapping[Source, float]
) -> dict[Source, int]:
    """Reduce the positive weights of non-empty sources to the smallest integers in that ratio."""
    shares = {
        name: Fraction(str(weights[name])) for name in sizes if weights.get(name, 0) > 0
    }
    total = sum(shares.values())
    period = math.lcm(*((share / total).denominator for share in shares.values()))
    if period > MAX_PERIOD:
        raise ValueError(
            f"Round the weights so that they are at most {MAX_PERIOD} parts"
        )
    return {name: int(share / total * period) for name, share in shares.items()}


def _to_arrow_table(rows: Sequence[tuple], *columns: str) -> pa.Table:
    schema = pa.schema(
        (name, pa.string() if name == "source" else pa.int64()) for name in columns
    )
    return pa.table(
        [[row[i] for row in rows] for i in range(len(columns))], schema=schema
    )


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add each document's `offset` within its source's stream.

    Each source is hash-partitioned into a number of slices proportional to its size. The offset is
    the running total within a slice plus the total size of the preceding slices. This avoids the
    skew of processing a dominant source in a single task.
    """
    rows = rows.withColumn("slice", F.pmod("draw", "slices"))
    preceding = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("number").orderBy("slice").rowsBetween(*preceding)
    )
    slice_window = (
        Window.partitionBy("number", "slice")
        .orderBy("draw", "tie")
        .rowsBetween(*preceding)
    )
    slices = rows.groupBy("number", "slice").agg(F.sum("size").alias("size"))
    slices = slices.select(
        "number", "slice", F.sum("size").over(source_window).alias("earlier")
    )
    offset = F.zeroifnull("earlier") + F.zeroifnull(F.sum("size").over(slice_window))
    return rows.join(slices, ["number", "slice"]).withColumn("offset", offset)


def _explode_epochs(rows: DataFrame, max_epochs: int) -> DataFrame:
    """Explode each document into one row per `epoch` in which it appears.

    A small source in a long mixture can repeat many times. Its rows are exploded in stages, by a
    factor of up to `EPOCHS_AT_ONCE` each, and repartitioned between stages so that no single array
    or task holds all of its epochs.
    """

    def explode_by_step(rows: DataFrame, step: int) -> DataFrame:
        stop = f"least(last_epoch, epoch + {step * EPOCHS_AT_ONCE - 1})"
        return rows.withColumn(
            "epoch", F.explode(F.expr(f"sequence(epoch, {stop}, {step}L)"))
        )

    rows = rows.filter("offset < wanted").selectExpr(
        "*", "0L AS epoch", "(wanted - 1 - offset) DIV available AS last_epoch"
    )
    steps = [1]
    while steps[0] * EPOCHS_AT_ONCE < max_epochs:
        steps.insert(0, steps[0] * EPOCHS_AT_ONCE)
    if len(steps) > 1:
        is_skewed = F.col("last_epoch") >= EPOCHS_AT_ONCE
        skewed = rows.filter(is_skewed)
        for step in steps[:-1]:
            skewed = explode_by_step(skewed, step).repartition(
                get_shuffle_partitions(rows), "draw", "epoch"
            )
        rows = rows.filter(~is_skewed).union(skewed)
    return explode_by_step(rows, 1)


def _explode_blocks(rows: DataFrame, block_size: int) -> DataFrame:
    """Explode each document into one row per `block` that it overlaps in its `epoch`."""
    last_offset = "least(start + size, wanted) - 1"
    blocks = F.expr(
        f"sequence(start DIV {block_size}, ({last_offset}) DIV {block_size})"
    )
    return (
        rows.withColumn("start", F.expr("epoch * available + offset"))
        .withColumn("block", F.explode(blocks))
        .withColumn("piece_from", F.expr(f"greatest(start, block * {block_size})"))
    )
