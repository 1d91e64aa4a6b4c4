"""Skew-resistant equi-joins.

All joins here are null-safe. None forces a broadcast: Spark broadcasts a side that is under its
size threshold, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import quote_identifier
from matricula.scratch import materialize

TILE_ROWS = 4096


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `table`, which has few rows per key, to `rows`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, and a table just aggregated by the key would not be reshuffled.
    Null-safe keys are hashed differently from plain ones, so this join gets a plan that AQE can
    split. The exception is a side that is itself the result of a lookup on the same key, because
    its shuffle is reused.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    condition = " AND ".join(
        f"{quote_identifier(left)} <=> {quote_identifier(right)}"
        for left, right in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_key_in(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `table` (left semi join)."""
    return lookup_join(rows, table.select(*key), key, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `table`."""
    return lookup_join(rows, table.select(*key), key, "left_anti")


def split_by_key(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `with_key_in` and `anti_join` results, for a `table` that has nearly every key.

    A large table is joined once, on the distinct keys alone. Both outputs then join only against
    the missing keys.
    """
    if can_broadcast(table.select(*key)):
        return with_key_in(rows, table, key), anti_join(rows, table, key)
    missing_keys = materialize(
        anti_join(rows.select(*key).distinct(), table, key), "missing-keys"
    )
    return anti_join(rows, missing_keys, key), with_key_in(rows, missing_keys, key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. For stored data, this is the file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast `rows` in a join and not shuffle the other side."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join in which a task gets about `tile_rows` rows per key and side.

    The cost of such a join grows with its output, which AQE cannot see. Each skewed key is
    therefore salted into a grid of tiles: a record is hashed to one row or column of the grid and
    replicated along it. Each pair is produced in exactly one tile.
    """
    grids = _compute_tile_grids(left, right, key, tile_rows)
    tile_key = [*key, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(side: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        columns = [quote_identifier(column) for column in side.columns]
        tiled = lookup_join(side, grids, key).selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), coalesce({hash_axis}s, 1)) AS {hash_axis}",
            f"explode(sequence(0, coalesce({replicate_axis}s, 1) - 1)) AS {replicate_axis}",
        )
        # Tiles are small in bytes, so AQE would coalesce an implicit shuffle into a few tasks.
        # Spark keeps this explicit repartition only if both sides have exactly the same key type.
        tile_id = F.struct(*tile_key).cast(tiled.select(*tile_key).schema.toNullable())
        return tiled.withColumn("_tile", tile_id).repartition(num_partitions, "_tile")

    # Avoid a broadcast, since Spark's size estimates ignore the rows that explode adds.
    right_tiled = assign_tiles(right, "_column", "_row").drop(*tile_key).hint("merge")
    return (
        assign_tiles(left, "_row", "_column")
        .join(right_tiled, "_tile")
        .drop("_tile", "_row", "_column")
    )


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many left join, using the costlier `tiled_join` only for skewed keys."""
    skewed_keys = materialize(
        _compute_tile_grids(left, right, key, tile_rows), "crowded-keys"
    )
    if skewed_keys.isEmpty():
        return lookup_join(left, right, key)
    unskewed_result = lookup_join(
        *(anti_join(side, skewed_keys, key) for side in (left, right)), key
    )
    skewed_sides = (with_key_in(side, skewed_keys, key) for side in (left, right))
    return unskewed_result.unionByName(tiled_join(*skewed_sides, key, tile_rows))


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return the grid size (`_rows`, `_columns`) for each key that needs more than one tile."""
    all_keys = left.select(*key, F.lit(True).alias("_left")).union(
        right.select(*key, F.lit(False))
    )
    return (
        all_keys.groupBy(*key)
        .agg(
            F.expr(f"ceil(count_if(_left) / {tile_rows}) AS _rows"),
            F.expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _columns"),
        )
        .filter("_rows * _columns > 1")
    )
