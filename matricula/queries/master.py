"""Master admissions: typed tables, dimensions, histories, views and the daily report."""

from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.operators.running import collect_distinct_dates
from matricula.plans.master import (
    backfill,
    contract_trends,
    dimensions,
    facts,
    marts,
    reconciliation,
    report,
    typed,
)
from matricula.plans.master.report_export import export_report, read_report_export
from matricula.plans.master.typed import TypedFrames
from matricula.plans.star import Dimension, Fact
from matricula.plans.typed import TypedTable
from matricula.queries.season import (
    ALL_LOADS,
    SEASON_END,
    WEEK_BEFORE_END,
    loaded_through_condition,
)
from matricula.scratch import materialize, create_scratch_folder
from matricula.session import run_concurrently
from matricula.sources.exports import read_outline
from matricula.sources.warehouse import Warehouse

_PROGRAM_SOURCE_TABLES = (typed.CONTRACTS, typed.CRITERIA, typed.PLAN)
_DIMENSION_SOURCE_COLUMNS = (
    *("code", "contract_date", "applicant_code", "applicant_name", "email"),
    *("specialization", "program_name", "faculty"),
)


class MasterSeason:
    """The master exports in a data directory, and the tables lazily derived from them.

    Typed tables and dimensions reflect append-only staging. Histories track changes in every load.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loads: str = ALL_LOADS):
        self._spark = spark
        self._data_dir = data_dir
        self._loads = loads

    def raw(self, table: TypedTable) -> DataFrame:
        return table.export.read(self._spark, self._data_dir).filter(self._loads)

    def current(self, table: TypedTable) -> DataFrame:
        return table.current(self.raw(table))

    def per_load(self, table: TypedTable) -> DataFrame:
        return table.per_load(self.raw(table))

    def typed_once(self) -> Self:
        """Materialize the typed contract columns the dimensions need, to avoid recomputing them."""
        self.contracts = materialize(
            self.contracts.select(*_DIMENSION_SOURCE_COLUMNS), "typed"
        )
        return self

    @cached_property
    def contracts(self) -> DataFrame:
        return self.current(typed.CONTRACTS)

    @cached_property
    def applicants(self) -> DataFrame:
        return dimensions.APPLICANTS.numbered(dimensions.applicants(self.contracts))

    @cached_property
    def programs(self) -> DataFrame:
        criteria_and_plan = self.current(typed.CRITERIA), self.current(typed.PLAN)
        return dimensions.PROGRAMS.numbered(
            dimensions.programs(self.contracts, *criteria_and_plan)
        )

    @cached_property
    def contract_offers(self) -> DataFrame:
        return facts.contract_offers(self.per_load(typed.CONTRACTS))

    @cached_property
    def contract_history(self) -> DataFrame:
        return facts.CONTRACTS.history(self.contract_offers)

    def history(self, fact: Fact, table: TypedTable) -> DataFrame:
        """Return the SCD2 history of the schedule or payment fact."""
        return fact.history(
            facts.get_applicant_fact_rows(fact, self.per_load(table), self.applicants)
        )


def _build_typed_table(
    spark: SparkSession, data_dir: str, table: TypedTable, *audit_columns: str
) -> DataFrame:
    stored_df = table.rebuild(
        Warehouse.temporary(spark), table.export.read(spark, data_dir)
    )
    return stored_df.select(*table.columns, *audit_columns)


def _build_dimension(dimension: Dimension, members: DataFrame) -> DataFrame:
    stored_df = dimension.load(
        Warehouse.temporary(members.sparkSession), members, SEASON_END
    )
    return stored_df.drop("created_on", "updated_on")


def _build_applicant_fact_history(
    spark: SparkSession, data_dir: str, fact: Fact, table: TypedTable
) -> DataFrame:
    season = MasterSeason(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    members = dimensions.applicants(season.contracts)
    applicants = dimensions.APPLICANTS.load(warehouse, members, SEASON_END)
    typed_df = season.per_load(table)
    history, _ = run_concurrently(
        spark,
        [
            lambda: fact.rebuild(
                warehouse, facts.get_applicant_fact_rows(fact, typed_df, applicants)
            ),
            lambda: facts.quarantine_orphans(
                warehouse, fact, typed_df, applicants, SEASON_END
            ),
        ],
    )
    return history


def typed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned contracts with their application number extracted, one per code."""
    return _build_typed_table(spark, data_dir, typed.CONTRACTS, "load_date")


def typed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payment schedules, one per schedule code."""
    return _build_typed_table(spark, data_dir, typed.SCHEDULES, "load_date")


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned receipts, one per payment number."""
    return _build_typed_table(spark, data_dir, typed.PAYMENTS, "load_date")


def typed_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of program and required points."""
    return _build_typed_table(spark, data_dir, typed.CRITERIA)


def typed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned admission plan, one row of seat counts per program name."""
    return _build_typed_table(spark, data_dir, typed.PLAN)


def typed_contract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier contract loads, upsert the latest one and return the typed contracts."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    raw_df = typed.CONTRACTS.export.read(spark, data_dir)
    latest_load_date = raw_df.agg(F.max("load_date")).first()[0]
    typed.CONTRACTS.upsert_loads(
        warehouse, raw_df.filter(F.col("load_date") < latest_load_date)
    )
    return typed.CONTRACTS.upsert_loads(
        warehouse, raw_df.filter(F.col("load_date") == latest_load_date)
    ).select(
        "code",
        "applicant_code",
        "specialization",
        "is_active",
        "payment_status",
        "payment_method",
        "has_files",
        "has_errors",
        "contract_date",
        "discount_percent",
        "semester_cost",
        "total_sum",
        "email",
        "created_on",
        "updated_on",
    )


def program_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source program name with its short name, match key and total-row flag."""
    return dimensions.get_program_name_variants(
        *map(MasterSeason(spark, data_dir).current, _PROGRAM_SOURCE_TABLES)
    )


def dim_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the applicant dimension from contracts, one record per applicant."""
    contracts = MasterSeason(spark, data_dir).contracts
    return _build_dimension(dimensions.APPLICANTS, dimensions.applicants(contracts))


def dim_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the program dimension from the contracts, criteria and plan tables."""
    tables = map(MasterSeason(spark, data_dir).current, _PROGRAM_SOURCE_TABLES)
    return _build_dimension(dimensions.PROGRAMS, dimensions.programs(*tables))


def dim_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required points by short program name, excluding total rows."""
    criteria = MasterSeason(spark, data_dir).current(typed.CRITERIA)
    return _build_dimension(dimensions.CRITERIA, dimensions.criteria(criteria))


def dim_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned seats by short program name, excluding total rows."""
    plan = MasterSeason(spark, data_dir).current(typed.PLAN)
    return _build_dimension(dimensions.PLANS, dimensions.build_plans(plan))


def contract_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 contract history, tracking payment status, discount and semester cost."""
    source_df = MasterSeason(spark, data_dir).contract_offers
    return facts.CONTRACTS.rebuild(Warehouse.temporary(spark), source_df)


def schedule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 payment schedule history for known applicants."""
    return _build_applicant_fact_history(
        spark, data_dir, facts.SCHEDULES, typed.SCHEDULES
    )


def payment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 payment history for known applicants, tracking amount corrections."""
    return _build_applicant_fact_history(
        spark, data_dir, facts.PAYMENTS, typed.PAYMENTS
    )


def contract_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current contracts joined to their applicant and program."""
    season = MasterSeason(spark, data_dir).typed_once()
    return marts.contract_view(
        season.contract_history, season.applicants, season.programs
    )


def payment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current payments joined to their applicant and current contract version."""
    season = MasterSeason(spark, data_dir).typed_once()
    payments = season.history(facts.PAYMENTS, typed.PAYMENTS)
    return marts.payment_view(
        payments, season.contract_history, season.applicants, season.programs
    )


def admission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicants, contracts and revenue by program and status, with planned seats."""
    season = MasterSeason(spark, data_dir)
    plans = dimensions.build_plans(season.current(typed.PLAN))
    return marts.admission_stats(season.contract_history, season.programs, plans)


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contract version with its version number, applicant and program."""
    season = MasterSeason(spark, data_dir).typed_once()
    return marts.contract_history(
        season.contract_history, season.applicants, season.programs
    )


def schedule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current schedule with its applicant's payment count, sum and latest date."""
    season = MasterSeason(spark, data_dir).typed_once()
    schedules = season.history(facts.SCHEDULES, typed.SCHEDULES)
    payments = season.history(facts.PAYMENTS, typed.PAYMENTS)
    return marts.schedule_summary(schedules, payments, season.applicants)


def applicant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's contract versions, programs and payments."""
    season = MasterSeason(spark, data_dir).typed_once()
    payments = season.history(facts.PAYMENTS, typed.PAYMENTS)
    return marts.applicant_summary(season.applicants, season.contract_history, payments)


def contract_book_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract totals as of each load date, by program and payment status."""
    season = MasterSeason(spark, data_dir)
    load_dates = collect_distinct_dates(season.raw(typed.CONTRACTS), "load_date")
    return contract_trends.contract_totals_as_of(season.contract_history, load_dates)


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment status transitions and the days spent in the previous status."""
    return contract_trends.status_transitions(
        MasterSeason(spark, data_dir).contract_history
    )


def contract_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with contracts to find debts, overpayments and unmatched payments."""
    season = MasterSeason(spark, data_dir)
    return reconciliation.payment_balances(
        season.contracts, season.current(typed.PAYMENTS)
    )


def staging_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose latest export differs from the row kept by append-only staging."""
    return reconciliation.find_missed_updates(
        typed.CONTRACTS.export.read(spark, data_dir)
    )


def revenue_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported revenue with revenue that counts each non-deleted payment once."""
    season = MasterSeason(spark, data_dir)
    return reconciliation.compute_revenue_overcount(
        season.contracts, season.current(typed.PAYMENTS)
    )


def program_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report's six contract metrics for each program."""
    tables = (typed.CONTRACTS, typed.SCHEDULES, typed.PAYMENTS)
    return report.program_metrics(*map(MasterSeason(spark, data_dir).current, tables))


def report_outline_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report outline into a hierarchy of study forms, directions and programs."""
    return report.parse_outline(read_outline(spark, data_dir))


def report_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that the daily report omits or counts more than once."""
    contracts = MasterSeason(spark, data_dir).contracts
    return reconciliation.find_coverage_gaps(
        contracts, report_outline_sections(spark, data_dir)
    )


def _build_report(lines: DataFrame, data_dir: str, day: date, loads: str) -> DataFrame:
    tables = TypedFrames(
        *map(MasterSeason(lines.sparkSession, data_dir, loads).current, typed.TABLES)
    )
    return report.build_report_snapshot(tables, lines, day)


def _write_last_two_reports(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build both reports concurrently from one parsed outline, then store them sequentially."""
    warehouse = Warehouse.temporary(spark)
    lines = report_outline_sections(spark, data_dir)
    load_filters = {
        WEEK_BEFORE_END: loaded_through_condition(WEEK_BEFORE_END),
        SEASON_END: ALL_LOADS,
    }
    tasks = (
        partial(_build_report, lines, data_dir, day, loads)
        for day, loads in load_filters.items()
    )
    for day, snapshot in zip(load_filters, run_concurrently(spark, tasks)):
        report.store_daily_report(warehouse, snapshot, day)
    return warehouse


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-season report with the week-over-week change."""
    return report.read_snapshot(_write_last_two_reports(spark, data_dir), SEASON_END)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `daily_report` as a delimited file with a row class column, and read it back."""
    warehouse = _write_last_two_reports(spark, data_dir)
    folder = create_scratch_folder(spark, "export")
    return read_report_export(
        spark, export_report(warehouse, SEASON_END, folder) or folder
    )


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for all load dates, rerun the earliest and return the stored reports."""
    warehouse = Warehouse.temporary(spark)
    raw_tables = TypedFrames(*map(MasterSeason(spark, data_dir).raw, typed.TABLES))
    load_dates = collect_distinct_dates(raw_tables.contracts, "load_date")
    backfill.backfill_reports(
        warehouse, raw_tables, read_outline(spark, data_dir), load_dates
    )
    if load_dates:
        lines = report_outline_sections(spark, data_dir)
        first_date = load_dates[0]
        rerun_snapshot = _build_report(
            lines, data_dir, first_date, loaded_through_condition(first_date)
        )
        report.store_daily_report(warehouse, rerun_snapshot, first_date)
    return warehouse.read(report.REPORT_TABLE)
