"""Cutoff dates for replaying the admission season, and helpers to filter exports by load date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matricula.sources.exports import Export

MID_SEASON = date(2025, 7, 15)
WEEK_BEFORE_END = date(2025, 7, 29)
SEASON_END = date(2025, 8, 5)

ALL_LOADS = "true"
FIRST_HALF = f"load_date <= DATE '{MID_SEASON}'"
SECOND_HALF = f"load_date > DATE '{MID_SEASON}'"

# Load filters by run date: a backfill of most of the season, then two small nightly increments.
LAST_NIGHTS = {
    date(2025, 8, 1): "load_date <= DATE '2025-08-01'",
    date(2025, 8, 4): "load_date BETWEEN DATE '2025-08-02' AND DATE '2025-08-04'",
    SEASON_END: "load_date > DATE '2025-08-04'",
}


def loaded_through_condition(day: date) -> str:
    return f"load_date <= DATE '{day}'"


def read_exports(
    spark: SparkSession,
    data_dir: str,
    exports: Iterable[Export],
    load_filter: str = ALL_LOADS,
) -> dict[Export, DataFrame]:
    """Read each export's raw rows, filtered by the SQL predicate `load_filter`."""
    return {
        export: export.read(spark, data_dir).filter(load_filter) for export in exports
    }


def get_drop_archive_path(data_dir: str) -> str:
    return f"{data_dir}/drop_files.parquet"
