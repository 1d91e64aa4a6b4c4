"""Tiled pairwise comparison within groups, with bounded task size and no row per pair."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.tables import get_shuffle_partitions
from matricula.operators.joins import lookup_join


def with_bucket_centre(members: DataFrame, member_col: str) -> DataFrame:
    """Add each bucket's `centre`, a (company, member) struct, to (member, bucket, size) rows.

    The centre is the member with the highest `company`, the total size of all its buckets. Among
    near-duplicates this is the least edited copy, which matches most of the others and is the centre
    of nearly all their buckets.
    """
    total_bucket_size = (
        F.sum("size").over(Window.partitionBy(member_col)).alias("company")
    )
    ranked = members.withColumn("centre", F.struct(total_bucket_size, member_col))
    centres = ranked.groupBy("bucket").agg(F.max("centre").alias("centre"))
    return lookup_join(members, centres, ["bucket"])


def assign_tiles(
    members: DataFrame,
    group_col: str,
    member_col: str,
    block_weight: int,
    weight: str = "1",
    settled: str = "false",
) -> DataFrame:
    """Hash-partition each group into blocks of about `block_weight`, with one `tile` per block pair.

    Each row is replicated to every tile of its block and flagged `on_left`, `on_right`, or both on
    diagonal tiles. `weight` and `settled` are SQL expressions. Members matching `settled` need no
    comparison with each other, so a large, mostly settled group needs only a few rows of the tile
    grid. Groups with nothing to compare are dropped.
    """
    block_counts = members.groupBy(group_col).agg(
        F.expr(
            f"ceil(sum(if({settled}, 0, {weight})) / {block_weight}) AS open_blocks"
        ),
        F.expr(
            f"ceil(sum(if({settled}, {weight}, 0)) / {block_weight}) AS settled_blocks"
        ),
        F.expr("count(*) > 1 AS shared"),
    )
    hash_expr = f"xxhash64({group_col}, {member_col})"
    with_blocks = lookup_join(
        members, block_counts.filter("shared AND open_blocks > 0"), [group_col], "inner"
    )
    with_blocks = with_blocks.selectExpr(
        *members.columns,
        f"if({settled}, open_blocks + pmod({hash_expr}, settled_blocks), pmod({hash_expr}, open_blocks)) own",
        f"explode(sequence(0, open_blocks + if({settled}, 0, settled_blocks) - 1)) other",
    )
    return with_blocks.selectExpr(
        *members.columns,
        f"struct({group_col}, least(own, other) AS low, greatest(own, other) AS high) AS tile",
        "own <= other AS on_left",
        "own >= other AS on_right",
    )


def map_tiles(
    tiled: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare` to the rows of each tile."""
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    repartitioned = tiled.repartition(get_shuffle_partitions(tiled), "tile")
    return repartitioned.groupBy("tile").applyInArrow(compare, schema)
