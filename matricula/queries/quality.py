"""Data quality queries: keys, orphans, layer counts, parse failures and quarantined rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matricula.operators.dedup import union_tables
from matricula.plans import audits
from matricula.plans.bachelor import typed as bachelor
from matricula.plans.feeds import FEEDS
from matricula.plans.load import Feed
from matricula.plans.master import typed as master
from matricula.plans.master.typed import TypedFrames
from matricula.queries.loads import loaded_warehouse
from matricula.queries.master import MasterSeason
from matricula.queries.season import read_exports
from matricula.session import run_concurrently
from matricula.sources.exports import EXPORTS
from matricula.sources.warehouse import Warehouse


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate natural keys in all nine raw exports."""
    return audits.audit_keys(
        Warehouse.temporary(spark), read_exports(spark, data_dir, EXPORTS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find typed rows that reference a missing applicant, contract or application."""
    related_tables = {
        table for fk in audits.FOREIGN_KEYS for table in (fk.child, fk.parent)
    }
    typed_dfs = {
        table: table.current(table.export.read(spark, data_dir))
        for table in related_tables
    }
    return audits.audit_foreign_keys(Warehouse.temporary(spark), typed_dfs)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, non-null, distinct and open/closed version counts for the master layers."""
    season = MasterSeason(spark, data_dir).typed_once()
    return audits.build_master_checklist(
        TypedFrames(*map(season.raw, master.TABLES)),
        season.contracts,
        season.applicants,
        season.programs,
        season.contract_history,
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty values that fail to parse in each numeric, flag and date column."""
    tables = (
        *bachelor.RECORD_TABLES,
        master.CONTRACTS,
        master.SCHEDULES,
        master.PAYMENTS,
    )
    return audits.audit_parse_failures(
        {table: table.export.read(spark, data_dir) for table in tables}
    )


def _audit_both_feeds(
    spark: SparkSession, data_dir: str, audit: Callable[[Warehouse, Feed], DataFrame]
) -> DataFrame:
    def load_and_audit(feed: Feed) -> DataFrame:
        return audit(loaded_warehouse(spark, data_dir, feed), feed)

    return union_tables(
        run_concurrently(
            spark, (partial(load_and_audit, feed) for feed in FEEDS.values())
        )
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and report unique and foreign key violations in the warehouse tables."""
    return _audit_both_feeds(spark, data_dir, audits.check_integrity)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and count quarantined rows by table and reason."""
    return _audit_both_feeds(spark, data_dir, audits.summarize_quarantine)
