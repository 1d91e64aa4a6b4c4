"""Ingest files from drop folders into the staging tables."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, sql_literal_list, quote_identifier
from matricula.operators.dedup import union_tables
from matricula.operators.joins import lookup_join, anti_join
from matricula.operators.quality import fail_if_any
from matricula.plans.quarantine import quarantine
from matricula.plans.staging import (
    StagingMode,
    read_staged,
    stage_all,
    load_counts_to_df,
)
from matricula.scratch import materialize
from matricula.sources import drop_folder
from matricula.sources.exports import EXPORTS_BY_FEED, MASTER, Export
from matricula.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FILE_VERSION_COLUMNS = ("folder", "file_name", *drop_folder.FILE_ORDER)


@dataclass(frozen=True)
class FetchReport:
    """Fetch results, also appended to the feed's file_log and staging_log except in a dry run."""

    # One row per file read: load status, failure reason, and missing and unknown columns.
    files: DataFrame
    # Input, rejected, inserted and ignored row counts for each export that had records.
    counts: DataFrame


def fetch_folder(
    warehouse: Warehouse,
    feed: str,
    folder: str,
    day: date,
    *,
    run: bool = False,
    strict: bool = False,
    staging: StagingMode = StagingMode.APPEND,
    replay: bool = False,
) -> FetchReport:
    """Stage a feed's drop folder files under the load date `day`. Dry run unless `run` is set.

    Unreadable files are quarantined, or fail the fetch if `strict` is set. Exports in a master
    folder depend on each other, so an unreadable file there also blocks subsequent exports.
    Append-only staging is idempotent, so it skips unchanged files that were already staged.
    With `replay`, files modified after `day` (UTC) are ignored.
    """
    files = drop_folder.read_drops(warehouse.spark, folder, feed)
    if replay:
        files = files.filter(
            f"modified_at < TIMESTAMP '{day + timedelta(1)} 00:00:00Z'"
        )
    files = drop_folder.select_files_to_load(files, feed)
    staged_files = warehouse.table(f"{feed}/staged_files").read_if_exists()
    if staged_files is not None and staging == StagingMode.APPEND:
        files = anti_join(files, staged_files, _FILE_VERSION_COLUMNS)
    decoded = drop_folder.match_headers(drop_folder.decode(files))
    chunks = _with_load_status(
        materialize(decoded, "decoded", partition_by=["entity"]), feed
    )
    reports = drop_folder.build_file_reports(
        chunks, "stopped_by", "loaded", f"DATE '{day}' AS load_date"
    )
    if strict:
        fail_if_any(reports.filter("NOT readable"), "unreadable files")

    target = warehouse if run else warehouse.sandbox()
    reports = target.table(f"{feed}/file_log").append(reports)
    quarantine_unreadable(target, f"{feed}/files", reports)
    exports_to_load = _summarize_file_reports(reports, feed)
    records = {
        export: drop_folder.extract_export_records(chunks.filter("loaded"), export, day)
        for export in EXPORTS_BY_FEED[feed]
        if export.name in exports_to_load
    }
    counts = load_counts_to_df(
        target.spark, stage_all(target, records, staging, counted=[day])
    )
    counts = target.table(f"{feed}/staging_log").append(counts)
    target.table(f"{feed}/staged_files").append(
        reports.filter("loaded").select(*_FILE_VERSION_COLUMNS)
    )
    return FetchReport(reports, counts)


def read_staged_records(warehouse: Warehouse, feed: str) -> DataFrame:
    """Union a feed's staging tables into a common schema: record key, lineage and cell values."""

    def read_flattened(export: Export) -> DataFrame:
        first_key, second_key, *_ = (*map(quote_identifier, export.key), "''")
        return read_staged(warehouse, export).selectExpr(
            f"{sql_literal(export.name)} AS entity",
            f"{first_key} AS row_key",
            f"{second_key} AS row_key2",
            "file_id",
            "row_id AS record_no",
            "source_file",
            "load_date",
            f"array_join(array({', '.join(map(quote_identifier, export.columns))}), '|', '') AS cells",
        )

    return union_tables(map(read_flattened, EXPORTS_BY_FEED[feed]))


def validate_files(
    warehouse: Warehouse, files: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Decode every routed file, store a report on each, and quarantine the unreadable ones."""
    chunks = drop_folder.match_headers(
        drop_folder.decode(drop_folder.filter_routed_files(files))
    )
    reports = warehouse.table("audit/file_reports").replace(
        drop_folder.build_file_reports(chunks)
    )
    quarantine_unreadable(warehouse, "audit/files", reports)
    if strict:
        fail_if_any(reports.filter("NOT readable"), "unreadable files")
    return reports


def quarantine_unreadable(
    warehouse: Warehouse, table_name: str, reports: DataFrame
) -> None:
    unreadable_files = reports.filter("NOT readable").select(
        *drop_folder.FILE_ORDER, "folder", "file_name", "entity", "reason"
    )
    quarantine(
        warehouse, table_name, unreadable_files, F.col("reason"), drop_folder.FILE_ORDER
    )


def _with_load_status(chunks: DataFrame, feed: str) -> DataFrame:
    """Add `loaded` and `stopped_by`, the unreadable file that halted a master folder's load."""
    if feed == MASTER:
        load_order_expr = f"array_position(array({sql_literal_list(e.name for e in EXPORTS_BY_FEED[feed])}), entity)"
        first_failures = (
            chunks.filter("problem IS NOT NULL")
            .groupBy("folder")
            .agg(F.expr(f"min(struct({load_order_expr} AS turn, file_name)) AS stop"))
        )
        stopped_by = F.expr(
            f"CASE WHEN {load_order_expr} >= stop.turn THEN stop.file_name END"
        )
        chunks = (
            lookup_join(chunks, first_failures, ["folder"])
            .withColumn("stopped_by", stopped_by)
            .drop("stop")
        )
    else:
        chunks = chunks.withColumn("stopped_by", F.lit(None).cast("string"))
    return chunks.withColumn("loaded", F.expr("problem IS NULL AND stopped_by IS NULL"))


def _summarize_file_reports(reports: DataFrame, feed: str) -> set[str]:
    """Log file status counts and return the names of the exports that have a file to load."""
    summary = reports.selectExpr(
        "collect_set(if(loaded, entity, NULL)) AS delivered",
        "count_if(loaded) AS loaded",
        "count_if(NOT readable) AS unreadable",
        "count_if(stopped_by = file_name) AS stopped",
        "count_if(missing IS NOT NULL) AS incomplete",
    ).first()
    log.info(
        "%s: %d files to load, %d unreadable, %d folders stopped, %d files lack columns",
        feed,
        *summary[1:],
    )
    return set(summary.delivered)
