"""Incrementally ingest bachelor files from drop folders without reprocessing earlier files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from matricula.operators.dedup import keep_first
from matricula.plans.bachelor.load import BACHELOR_FEED
from matricula.plans.fetch import quarantine_unreadable
from matricula.plans.load import LoadReport, load_warehouse, refuse_if_backdated
from matricula.plans.staging import (
    conform_to_staging_schema,
    quarantine_keyless,
    staging_table_name,
)
from matricula.scratch import materialize
from matricula.session import run_concurrently
from matricula.sources import drop_folder
from matricula.sources.exports import BACHELOR, EXPORTS_BY_FEED
from matricula.sources.warehouse import Warehouse
from matricula.streaming.runner import run_available_batches, merge_batch

_RECORD_ORDER = (*drop_folder.FILE_ORDER, "row_id")


def load_dropped_files(warehouse: Warehouse, folder: str, day: date) -> LoadReport:
    """Stage new files from the drop directories, then load all warehouse layers up to `day`."""
    refuse_if_backdated(warehouse, BACHELOR_FEED, day)
    stage_directories(warehouse, folder, day)
    return load_warehouse(warehouse, BACHELOR_FEED, day, run=True)


def stage_directories(warehouse: Warehouse, folder: str, day: date) -> None:
    """Run `stage_dropped_files` on a directory or directory glob, and also report empty files."""
    stage_dropped_files(
        warehouse, drop_folder.stream_drops(warehouse.spark, folder, BACHELOR), day
    )
    listing = drop_folder.read_drops(warehouse.spark, folder, BACHELOR)
    if (
        "length" in listing.columns
        and not (empty_files := listing.filter("length = 0")).isEmpty()
    ):
        _report_unreadable(warehouse, _decode_files(empty_files))


def stage_dropped_files(warehouse: Warehouse, files: DataFrame, day: date) -> None:
    """Merge a stream of drop folder files into the bachelor staging tables.

    For each key, the record from the oldest file is kept, even if that file arrives last.
    """

    def process_batch(batch: DataFrame) -> None:
        chunks = materialize(_decode_files(batch), "decoded", ["entity"])
        jobs = [partial(_report_unreadable, warehouse, chunks)]
        for export in EXPORTS_BY_FEED[BACHELOR]:
            rows = conform_to_staging_schema(
                drop_folder.extract_export_records(chunks, export, day), export
            )
            table = warehouse.table(staging_table_name(export))
            deduplicate = partial(keep_first, key=export.key, order=_RECORD_ORDER)
            jobs.append(
                partial(
                    merge_batch,
                    table,
                    rows.filter(export.has_key),
                    export.key,
                    deduplicate,
                )
            )
            jobs.append(partial(quarantine_keyless, warehouse, export, rows))
        run_concurrently(warehouse.spark, jobs)

    run_available_batches(warehouse, "folder_staging", files, process_batch)


def _decode_files(files: DataFrame) -> DataFrame:
    selected = drop_folder.select_files_to_load(files, BACHELOR)
    return drop_folder.match_headers(drop_folder.decode(selected))


def _report_unreadable(warehouse: Warehouse, chunks: DataFrame) -> None:
    quarantine_unreadable(
        warehouse, f"{BACHELOR}/files", drop_folder.build_file_reports(chunks)
    )
