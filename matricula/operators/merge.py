"""Merges by key as pure functions of a table and a batch. `stored` is None on the initial load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.bloom import BloomFilter
from matricula.operators.dedup import union_tables
from matricula.operators.ids import assign_surrogate_ids
from matricula.operators.joins import can_broadcast, lookup_join, anti_join


def get_rows_to_insert(
    stored: DataFrame | None, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each key that is not yet in an insert-only table."""
    return (
        summarize_batch_by_key(stored, batch, key, order)
        .filter("is_new")
        .select("row.*")
    )


def summarize_batch_by_key(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    last: bool = False,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate a batch to each key's first (or `last`) full `row`, plus any `aggregates`.

    `is_new` is true if the key is not in the table, and `is_later` if the row is new or sorts after
    the stored one. A Bloom filter of the batch's keys is applied at the table scan, so only
    possible matches are shuffled for the exact join. Without `aggregates`, a large batch has its
    keys counted first, so that rows with a unique key skip sorting and grouping.
    """
    sort_key = F.struct(*order)
    selected_row = (F.max_by if last else F.min_by)(F.struct("*"), sort_key).alias(
        "row"
    )
    if aggregates or can_broadcast(batch):
        deduplicated = batch.groupBy(*key).agg(selected_row, *aggregates)
    else:
        key_counts = batch.groupBy(*key).agg(F.count("*").alias("_rows"))
        duplicate_filter = BloomFilter.stored(key_counts.filter("_rows > 1"), key)
        unique_rows = duplicate_filter.ruled_out(batch).select(
            *key, F.struct("*").alias("row")
        )
        deduplicated = (
            duplicate_filter.possible(batch)
            .groupBy(*key)
            .agg(selected_row)
            .union(unique_rows)
        )
    if stored is None:
        return deduplicated.selectExpr("*", "true AS is_new", "true AS is_later")
    possible_matches = (
        BloomFilter.of(batch, key)
        .possible(stored)
        .select(*key, sort_key.alias("_held"))
    )
    is_later = F.struct(*(f"row.{column}" for column in order)) > F.col("_held")
    flags = {"is_new": F.isnull("_held"), "is_later": F.coalesce(is_later, F.lit(True))}
    return (
        lookup_join(deduplicated, possible_matches, key)
        .withColumns(flags)
        .drop("_held")
    )


def replace_by_key(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch plus the stored rows whose key is not in the batch."""
    return union_tables([anti_join(stored, batch, key), batch])


def upsert(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    day: date | Column,
    lasting: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with nulls. Nothing is deleted.

    `created_on` and `updated_on` are the first and last `day` on which a key was loaded, and the
    `lasting` columns keep their stored value. The batch has one row per key and day, so it can hold
    multiple loads when `day` is a column, and a key's window is bounded by the number of loads.
    """
    incoming = batch.withColumns({"created_on": F.lit(day), "updated_on": F.lit(day)})
    if stored is None and isinstance(day, date):
        return incoming
    combined = union_tables(
        [incoming] if stored is None else [stored, incoming], rank_column="_source"
    )
    window = Window.partitionBy(*key).orderBy("_source", "updated_on")
    preserved = {
        column: F.first(column).over(window) for column in ("created_on", *lasting)
    }
    merged = combined.withColumns(
        {**preserved, "_next": F.lead("_source").over(window)}
    )
    return merged.filter("_next IS NULL").drop("_source", "_next")


def with_audit_dates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], day: date
) -> DataFrame:
    """Return the batch with `created_on` and `updated_on` set as `upsert` would set them.

    Both sides must have unique, non-null keys. Only the key and `created_on` are read from `stored`.
    """
    joined = batch.join(stored.select(*key, "created_on"), list(key), "left")
    created_on = F.coalesce("created_on", F.lit(day)).alias("created_on")
    return joined.select(*batch.columns, created_on, F.lit(day).alias("updated_on"))


def upsert_members(
    matched_rows: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    id_column: str,
    day: date,
    max_id: int,
) -> DataFrame:
    """Upsert a batch into its matching stored rows. Ids are kept, and new ones exceed `max_id`."""
    merged = upsert(matched_rows, batch, key, day, lasting=[id_column])
    return assign_surrogate_ids(merged, id_column, key, after=max_id)
