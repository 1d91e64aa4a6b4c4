"""Staging layer: raw text deduplicated on the exact natural key, with lineage columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, quote_identifier
from matricula.operators.merge import summarize_batch_by_key
from matricula.plans.quarantine import quarantine
from matricula.scratch import materialize
from matricula.session import run_concurrently
from matricula.sources.exports import Export
from matricula.sources.warehouse import Table, Warehouse

# Arrival order, used to pick the first or last row when deduplicating. Only rows from drop folders
# have the two file columns; their row_id is the record number within the file.
ARRIVAL_COLUMN_TYPES = {
    "load_date": "date",
    "modified_at": "timestamp",
    "file_id": "bigint",
    "row_id": "bigint",
}
# Columns that identify a raw row. Excludes load_date because drop folders are reread every night.
LINEAGE_COLUMNS = ("source_file", "modified_at", "file_id", "row_id")


class StagingMode(StrEnum):
    # Insert new keys only. Updates to existing rows never propagate downstream.
    APPEND = "append"
    # Upsert the latest row per key so that changes propagate to the history.
    LATEST = "latest"
    # Overwrite the table with each batch.
    REPLACE = "replace"


class LoadCounts(NamedTuple):
    """Staging row counts for one load of one export, including the resulting table size."""

    table_name: str
    load_date: date
    offered: int
    rejected: int
    inserted: int
    ignored: int
    rows_after: int


def get_arrival_columns(rows: DataFrame) -> list[str]:
    """Return the `ARRIVAL_COLUMN_TYPES` columns present in `rows`."""
    columns = rows.columns
    return [column for column in ARRIVAL_COLUMN_TYPES if column in columns]


def staging_table_name(export: Export) -> str:
    return f"{export.feed}/stg_{export.entity}"


def conform_to_staging_schema(rows: DataFrame, export: Export) -> DataFrame:
    """Cast to the staging schema, dropping unknown columns and filling missing ones with null."""
    column_types = ARRIVAL_COLUMN_TYPES | dict.fromkeys(
        ["source_file", *export.columns], "string"
    )
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({quote_identifier(column) if column in input_columns else 'NULL'} AS {data_type}) AS {quote_identifier(column)}"
            for column, data_type in column_types.items()
        )
    )


def read_staged(warehouse: Warehouse, export: Export) -> DataFrame:
    """Read the staging table, or return an empty DataFrame if the export has never been loaded."""
    staged_df = warehouse.table(staging_table_name(export)).read_if_exists()
    if staged_df is None:
        return conform_to_staging_schema(
            warehouse.spark.sql("SELECT 1 WHERE false"), export
        )
    return staged_df


def quarantine_keyless(warehouse: Warehouse, export: Export, rows: DataFrame) -> None:
    """Quarantine conformed rows that have a null in any key column."""
    null_key_df = rows.filter(f"NOT {export.has_key}")
    quarantine(
        warehouse, staging_table_name(export), null_key_df, "null key", LINEAGE_COLUMNS
    )


def stage_export(
    warehouse: Warehouse,
    export: Export,
    rows: DataFrame,
    mode: StagingMode = StagingMode.APPEND,
    counted: Sequence[date] = (),
) -> list[LoadCounts]:
    """Merge one or more loads of an export into its staging table in a single idempotent write.

    Return row counts for the load dates in `counted`. The counts are observed in the final stage
    of the write, so they need no extra scan, and tasks recomputed after an executor is lost are
    not double-counted.
    """
    rows = conform_to_staging_schema(rows, export)
    table = warehouse.table(staging_table_name(export))
    is_bucketed = table.state().buckets > 0
    keys_df = rows.filter(export.has_key).select(*export.key) if is_bucketed else None
    existing_df = None if mode == StagingMode.REPLACE else table.read_if_exists(keys_df)
    row_count = _get_row_count(table) if counted and existing_df is not None else 0
    keep_latest = mode == StagingMode.LATEST
    days = sorted(counted)
    count_exprs = [
        F.expr(f"count_if(load_date = DATE '{day}') AS `{day}`") for day in days
    ]
    summary_df = summarize_batch_by_key(
        existing_df,
        rows,
        export.key,
        list(ARRIVAL_COLUMN_TYPES),
        keep_latest,
        count_exprs,
    )
    accept_condition = f"{export.has_key} AND {'is_later' if keep_latest else 'is_new'}"

    def build_metrics_expr(day: date) -> str:
        insert_condition = f"{accept_condition} AND row.load_date = DATE '{day}'"
        return f"""array(sum(`{day}`), sum(if({export.has_key}, 0, `{day}`)),
            count_if({insert_condition}), count_if({insert_condition} AND is_new)) AS `{day}`"""

    observation = Observation()
    summary_df = (
        summary_df.observe(
            observation, *(F.expr(build_metrics_expr(day)) for day in days)
        )
        if days
        else summary_df
    )
    write = {
        StagingMode.APPEND: table.append,
        StagingMode.LATEST: partial(table.upsert, key=export.key),
        StagingMode.REPLACE: table.replace,
    }[mode]
    accepted_df = summary_df.filter(accept_condition).select("row.*")
    if is_bucketed and days:
        # Bucketing adds a shuffle stage, so materialize first to keep the observed stage last.
        accepted_df = materialize(accepted_df, "accepted")
    quarantine_job = partial(quarantine_keyless, warehouse, export, rows)
    run_concurrently(warehouse.spark, [partial(write, accepted_df), quarantine_job])

    counts = []
    for day in days:
        received, rejected, inserted, new_key_count = (
            observation.get.get(str(day)) or [0] * 4
        )
        if received:
            row_count += new_key_count
            ignored = received - rejected - inserted
            counts.append(
                LoadCounts(
                    export.name, day, received, rejected, inserted, ignored, row_count
                )
            )
    if days:
        table.note({"size": row_count, "sized_at": table.state().last_write})
    return counts


def _get_row_count(table: Table) -> int:
    """Return a staging table's row count, scanning only if the last write did not record it."""
    state = table.state()
    is_count_current = state.progress.get("sized_at") == state.last_write
    return state.progress["size"] if is_count_current else table.read().count()


def stage_all(
    warehouse: Warehouse,
    exports: Mapping[Export, DataFrame],
    mode: StagingMode = StagingMode.APPEND,
    counted: Sequence[date] = (),
) -> list[LoadCounts]:
    """Run `stage_export` for several exports concurrently."""
    jobs = (
        partial(stage_export, warehouse, *export_and_df, mode, counted)
        for export_and_df in exports.items()
    )
    return [
        counts
        for export_counts in run_concurrently(warehouse.spark, jobs)
        for counts in export_counts
    ]


def load_counts_to_df(spark: SparkSession, counts: Iterable[LoadCounts]) -> DataFrame:
    """Convert load counts to a DataFrame for display or logging."""
    row_literals = (
        f"({sql_literal(c[0])}, DATE '{c[1]}', {', '.join(map(str, c[2:]))})"
        for c in counts
    )
    column_types = zip(LoadCounts._fields, ["string", "date", *["bigint"] * 5])
    schema = ", ".join(f"{name}: {data_type}" for name, data_type in column_types)
    return spark.sql(
        f"SELECT inline(CAST(array({', '.join(row_literals)}) AS array<struct<{schema}>>))"
    )
