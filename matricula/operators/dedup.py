"""Helpers for unioning tables and deduplicating rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import quote_identifier


def union_tables(
    tables: Iterable[DataFrame], rank_column: str | None = None
) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    If given, `rank_column` stores each table's index, for resolving source precedence later.
    """
    if rank_column:
        tables = (
            table.withColumn(rank_column, F.lit(i)) for i, table in enumerate(tables)
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def keep_first(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted by `order`. Null is treated as a regular key value."""
    return _deduplicate_by_key(
        rows, key, [f"{quote_identifier(column)} ASC" for column in order]
    )


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by `order`, preserving any null values in that row."""
    return _deduplicate_by_key(
        rows, key, [f"{quote_identifier(column)} DESC" for column in order]
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the top-ranked row per key using `row_number`.

    This is safe for skewed keys: Spark applies the window group limit both before and after the
    shuffle, so each input partition emits one row per key, as with `min_by`. Unlike an aggregate
    over a struct, the window allows unused columns to be pruned from the scan.
    """
    window = f"PARTITION BY {', '.join(map(quote_identifier, key))} ORDER BY {', '.join(order)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS _place")
    return ranked.filter("_place = 1").drop("_place")
