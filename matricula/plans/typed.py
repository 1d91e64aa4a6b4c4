"""Typed layer: cleaned values, deduplicated by normalised key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, quote_identifier
from matricula.operators.bloom import bloom_semi_join
from matricula.operators.dedup import keep_first, keep_last, union_tables
from matricula.operators.history import with_validity_columns
from matricula.operators.merge import with_audit_dates, upsert
from matricula.plans.changes import get_pending_changes, get_watermarks
from matricula.plans.quarantine import quarantine
from matricula.plans.staging import (
    LINEAGE_COLUMNS,
    get_arrival_columns,
    conform_to_staging_schema,
    read_staged,
    staging_table_name,
)
from matricula.session import run_concurrently
from matricula.sources.exports import Export
from matricula.sources.warehouse import Warehouse

type Rule = Callable[[str], str]

# Progress flag: 1 while every typed row is the result of deduplicating the currently staged rows.
_MIRRORS_STAGING = "mirrors_staging"


@dataclass(frozen=True, eq=False)
class TypedTable:
    """Defines how an export is transformed into a typed table. Arrival columns are preserved."""

    export: Export
    key: tuple[str, ...]
    # Parsing rule for each typed column, in output order.
    rules: Mapping[str, Rule]
    # Maps typed columns to their source columns in the export, where the names differ.
    sources: Mapping[str, str] = field(default_factory=dict)
    # Staging keeps the first row per raw key variant. By default, the earliest of those is kept.
    last_spelling_wins: bool = False
    # Optional SQL predicate that validates a raw key more cheaply than its parsing rule.
    key_test: str | None = None
    # Post-processing step for logic that spans multiple columns.
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    # Manually maintained sheets stay small. All other tables are bucketed by key.
    is_sheet: bool = False

    @property
    def table(self) -> str:
        return f"{self.export.feed}/ods_{self.export.entity}"

    @property
    def columns(self) -> list[str]:
        return list(self.rules)

    @property
    def has_key(self) -> str:
        """SQL predicate that matches raw rows whose key columns can all be parsed."""
        not_null_checks = (
            f"({self.expression(column)}) IS NOT NULL" for column in self.key
        )
        return self.key_test or " AND ".join(not_null_checks)

    def source(self, column: str) -> str:
        return self.sources.get(column, column)

    def expression(self, column: str) -> str:
        """Return the SQL expression that computes a typed column from a raw row."""
        return self.rules[column](quote_identifier(self.source(column)))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Parse all rows in one projection without filtering or deduplicating. Supports streaming."""
        return self._project(raw_df, done={})

    def keys(self, raw_df: DataFrame) -> DataFrame:
        """Return the keys of `current` without the cost of deduplication, so keys may repeat."""
        return self.clean(raw_df.filter(self.has_key)).select(*self.key)

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per key across all loads, following append-only staging semantics."""
        return self._one_per_key(self._first_per_spelling(raw_df, []), [])

    def per_load(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per key and load date, as if `current` ran on each load separately."""
        return self._one_per_key(
            self._first_per_spelling(raw_df, ["load_date"]), ["load_date"]
        )

    def over_time(self, raw_df: DataFrame) -> DataFrame:
        """Return the history of `current` over successive loads, with `valid_from` and `valid_to`."""
        if not self.last_spelling_wins:
            return with_validity_columns(self.current(raw_df), "load_date").drop(
                "is_current"
            )
        daily_df = self._one_per_key(
            self._first_per_spelling(raw_df, []), ["load_date"]
        )
        next_load_date = F.lead("load_date").over(
            Window.partitionBy(*self.key).orderBy("load_date")
        )
        return daily_df.withColumns(
            {"valid_from": F.col("load_date"), "valid_to": next_load_date}
        )

    def rebuild(self, warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
        """Overwrite the table with the `current` rows of landed exports and return the stored rows."""
        audit_columns = dict.fromkeys(["created_on", "updated_on"], F.col("load_date"))
        typed_df = self.current(raw_df).withColumns(audit_columns)
        write = partial(
            warehouse.table(self.table).replace, typed_df, bucket_by=self._bucket_by
        )
        return self._store(warehouse, write, raw_df)

    def load(self, warehouse: Warehouse, day: date) -> None:
        """Parse and upsert the keys staged since this table's last completed load.

        Deduplication covers all staged variants of each key. While staging is append-only, the
        existing row represents earlier variants, so they are not read. Other partitions are pruned.
        """
        staging = warehouse.table(staging_table_name(self.export))
        table = warehouse.table(self.table)
        (pending,) = get_pending_changes(table, [staging])
        if table.exists() and not pending.fresh:
            return
        raw_df = pending.rows if pending.fresh else read_staged(warehouse, self.export)
        in_bulk = pending.is_whole and table.is_swept_by(raw_df)
        existing_df = table.read_if_exists(None if in_bulk else self.keys(raw_df))
        progress = table.state().progress
        was_truncated = pending.is_whole and progress.get(staging.name) != 0
        mirrors_staging = existing_df is None or (
            progress.get(_MIRRORS_STAGING) == 1 and not was_truncated
        )
        if existing_df is None or in_bulk or not raw_df.isEmpty():
            keyed_df = self._with_keys(raw_df)
            if pending.is_whole:
                deduped_df = self._winners(self._in_buckets(keyed_df, warehouse), [])
            elif mirrors_staging and set(pending.fresh).isdisjoint(
                staging.state().upserts
            ):
                candidates = union_tables(
                    [
                        self._winners(keyed_df, []),
                        existing_df.drop("created_on", "updated_on"),
                    ]
                )
                deduped_df = self._keep(
                    candidates, self.key, get_arrival_columns(candidates)
                )
            else:
                staged_df = self._with_keys(staging.read())
                deduped_df = self._winners(
                    bloom_semi_join(staged_df, keyed_df, self._key_columns), []
                )
            merged_df = (with_audit_dates if in_bulk else upsert)(
                existing_df, deduped_df, self.key, day
            )
            write = partial(
                table.upsert, merged_df, self.key, bucket_by=self._bucket_by
            )
            self._store(warehouse, write, raw_df)
        table.note(get_watermarks([pending]) | {_MIRRORS_STAGING: int(mirrors_staging)})

    def upsert_loads(self, warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
        """Upsert landed exports in load order, bypassing staging, and return the full table.

        Performs a single write containing only the keys present in the exports.
        """
        table = warehouse.table(self.table)
        existing_df = table.read_if_exists(self.keys(raw_df))
        merged_df = upsert(
            existing_df, self.per_load(raw_df), self.key, F.col("load_date")
        )
        table.upsert(
            merged_df,
            self.key,
            bucket_by=self._bucket_by,
            progress={_MIRRORS_STAGING: 0},
        )
        return table.read()

    def preview(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        """Return a one-row dry-run summary of upserting a raw batch. Reads only key columns."""
        key_dfs = [self.clean(batch_df).select(*self.key, F.lit(True).alias("offered"))]
        if existing_df is not None:
            key_dfs.append(existing_df.select(*self.key, F.lit(False).alias("offered")))
        key_not_null = " AND ".join(
            f"{quote_identifier(column)} IS NOT NULL" for column in self.key
        )
        key_stats = (
            union_tables(key_dfs)
            .groupBy(*self.key)
            .agg(
                F.expr("count_if(offered) AS rows"),
                F.expr("any(NOT offered) AS stored"),
            )
            .selectExpr("rows", "stored", f"rows > 0 AND {key_not_null} AS typed")
        )
        return key_stats.selectExpr(
            f"{sql_literal(self.export.name)} AS table_name",
            "coalesce(sum(rows), 0) AS offered",
            "count_if(typed) AS typed",
            "count_if(typed AND NOT stored) AS would_insert",
            "count_if(typed AND stored) AS would_overwrite",
            "count_if(typed OR stored) AS rows_after",
        )

    def quarantine_keyless(self, warehouse: Warehouse, raw_df: DataFrame) -> None:
        """Quarantine raw rows whose key cannot be parsed."""
        invalid_df = conform_to_staging_schema(raw_df, self.export).filter(
            f"NOT ({self.has_key})"
        )
        quarantine(warehouse, self.table, invalid_df, "unreadable key", LINEAGE_COLUMNS)

    def _first_per_spelling(
        self, raw_df: DataFrame, extra_keys: list[str]
    ) -> DataFrame:
        if not self.last_spelling_wins:
            return raw_df
        return keep_first(
            raw_df, [*self.export.key, *extra_keys], get_arrival_columns(raw_df)
        )

    @property
    def _bucket_by(self) -> tuple[str, ...]:
        return () if self.is_sheet else self.key

    @property
    def _keep(self) -> Callable[..., DataFrame]:
        return keep_last if self.last_spelling_wins else keep_first

    @property
    def _key_columns(self) -> list[str]:
        return [f"_key_{column}" for column in self.key]

    def _with_keys(self, raw_df: DataFrame) -> DataFrame:
        """Filter to raw rows with a valid key and add the normalised key as `_key_columns`."""
        key_exprs = (F.expr(self.expression(column)) for column in self.key)
        return raw_df.filter(self.has_key).withColumns(
            dict(zip(self._key_columns, key_exprs))
        )

    def _in_buckets(self, staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Repartition to match the table's buckets so deduplication and the write share a shuffle.

        Staging already has one row per raw key, so a pre-shuffle sort would remove few duplicates.
        """
        state = warehouse.table(self.table).state()
        num_buckets = (
            state.buckets if state.writes or self.is_sheet else warehouse.buckets
        )
        return (
            staged_df.repartition(num_buckets, *self._key_columns)
            if num_buckets
            else staged_df
        )

    def _one_per_key(self, raw_df: DataFrame, extra_keys: list[str]) -> DataFrame:
        return self._winners(self._with_keys(raw_df), extra_keys)

    def _winners(self, keyed_df: DataFrame, extra_keys: list[str]) -> DataFrame:
        """Deduplicate by key, then parse the other columns to avoid work on discarded rows."""
        deduped_df = self._keep(
            keyed_df, [*self._key_columns, *extra_keys], get_arrival_columns(keyed_df)
        )
        return self._project(deduped_df, done=dict(zip(self.key, self._key_columns)))

    def _project(self, raw_df: DataFrame, done: Mapping[str, str]) -> DataFrame:
        """Select the typed columns. `done` maps output columns to precomputed columns to reuse."""
        typed_exprs = [
            f"{done.get(c) or self.expression(c)} AS {quote_identifier(c)}"
            for c in self.rules
        ]
        return self.finish(
            raw_df.selectExpr(*typed_exprs, *get_arrival_columns(raw_df))
        )

    def _store(
        self, warehouse: Warehouse, write: Callable[[], DataFrame], raw_df: DataFrame
    ) -> DataFrame:
        write_quarantine = partial(self.quarantine_keyless, warehouse, raw_df)
        return run_concurrently(warehouse.spark, [write, write_quarantine])[0]
