"""Bachelor admissions queries: typed tables, spelling maps, dimensions, fact histories and marts."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.operators.dedup import union_tables
from matricula.operators.fuzzy import apply_spelling_map
from matricula.operators.history import (
    VALIDITY_COLUMNS,
    build_history,
    classify_changes,
    with_validity_columns,
)
from matricula.operators.joins import lookup_join
from matricula.plans.bachelor import (
    dimensions,
    estimates,
    facts,
    identity,
    marts,
    offers,
    spelling,
    typed,
)
from matricula.plans.bachelor.load import load_criteria
from matricula.plans.bachelor.typed import Records
from matricula.plans.star import Fact
from matricula.plans.typed import TypedTable
from matricula.queries.season import (
    ALL_LOADS,
    FIRST_HALF,
    MID_SEASON,
    SEASON_END,
    SECOND_HALF,
)
from matricula.scratch import materialize
from matricula.session import run_concurrently
from matricula.sources.warehouse import Warehouse


class _BachelorSeason:
    """A data directory's bachelor exports, loaded in one batch with append-only staging semantics."""

    def __init__(
        self, spark: SparkSession, data_dir: str, load_filter: str = ALL_LOADS
    ):
        self.warehouse = Warehouse.temporary(spark)
        raw_dfs = (
            table.export.read(spark, data_dir).filter(load_filter)
            for table in typed.RECORD_TABLES
        )
        self.records = Records(*map(TypedTable.current, typed.RECORD_TABLES, raw_dfs))

    def typed_once(self, *columns: str) -> Self:
        """Materialize the typed rows, optionally pruned to `columns`, join keys and `load_date`.

        This avoids recomputation in queries that read them more than once.
        """
        if columns:
            required_columns = {
                "code_applicant",
                *dimensions.PROGRAM_KEY,
                "load_date",
                *columns,
            }
            self.records = self.records.map(
                lambda df: df.drop(*set(df.columns) - required_columns)
            )
        self.records = _materialize_records(self.records)
        return self

    @cached_property
    def program_uses(self) -> DataFrame:
        return dimensions.program_uses(self.records)

    @cached_property
    def spellings(self) -> DataFrame:
        return spelling.rebuild_spellings(self.warehouse, self.program_uses)

    @cached_property
    def respelled(self) -> Records:
        return self.records.map(lambda df: spelling.respelled(df, self.spellings))

    @cached_property
    def applicants(self) -> DataFrame:
        return dimensions.applicants(self.records)

    @cached_property
    def programs(self) -> DataFrame:
        return dimensions.programs(self.program_uses, self.spellings)

    @cached_property
    def current(self) -> Records:
        """Current fact rows. Staging ignores updates, so each key has a single, current version."""
        return self.respelled.map(
            lambda df: with_validity_columns(facts.offers(df), "load_date")
        )

    def store_applicants(self) -> DataFrame:
        return dimensions.APPLICANTS.load(self.warehouse, self.applicants, SEASON_END)

    def store_programs(self) -> DataFrame:
        return dimensions.PROGRAMS.load(self.warehouse, self.programs, SEASON_END)

    def facts_and_applicants(self) -> tuple[Records, DataFrame]:
        """Return facts and applicants, writing the applicants while the spelling map is built."""
        jobs = [lambda: self.current, self.store_applicants]
        return tuple(run_concurrently(self.warehouse.spark, jobs))


def _materialize_records(records: Records) -> Records:
    writes = (partial(materialize, df, "records") for df in records)
    return Records(*run_concurrently(records.contracts.sparkSession, writes))


def _build_typed_table(
    spark: SparkSession, data_dir: str, table: TypedTable
) -> DataFrame:
    stored_df = table.rebuild(
        Warehouse.temporary(spark), table.export.read(spark, data_dir)
    )
    return stored_df.drop("created_on", "updated_on")


def _build_fact_history(
    spark: SparkSession, data_dir: str, table: TypedTable, fact: Fact
) -> DataFrame:
    incoming_df = facts.offers(table.per_load(table.export.read(spark, data_dir)))
    return fact.rebuild(Warehouse.temporary(spark), incoming_df)


def typed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned applications, one per normalised application number."""
    return _build_typed_table(spark, data_dir, typed.APPLICATIONS)


def typed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned exam results, one per result number, with thirteen numeric rank columns."""
    return _build_typed_table(spark, data_dir, typed.SCORES)


def typed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned contracts, with misspelled statuses corrected and missing dates filled in."""
    return _build_typed_table(spark, data_dir, typed.CONTRACTS)


def typed_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned admission criteria, one per truncated key."""
    return _build_typed_table(spark, data_dir, typed.CRITERIA)


def payment_status_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each raw payment status to the closest known status."""
    return typed.audit_status_spellings(typed.CONTRACTS.export.read(spark, data_dir))


def program_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each program and specialization name to its canonical spelling."""
    return _BachelorSeason(spark, data_dir).spellings


def program_spelling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained spelling corrections to their final values."""
    return spelling.resolve_spelling_chains(_BachelorSeason(spark, data_dir).spellings)


def dim_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per applicant from the highest-priority source available."""
    return (
        _BachelorSeason(spark, data_dir)
        .store_applicants()
        .drop("created_on", "updated_on")
    )


def dim_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical combination of program, specialization and campus."""
    return (
        _BachelorSeason(spark, data_dir)
        .store_programs()
        .drop("created_on", "updated_on")
    )


def dim_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join criteria to programs by name and flag ambiguous matches."""
    season = _BachelorSeason(spark, data_dir)
    criteria = typed.CRITERIA.current(typed.CRITERIA.export.read(spark, data_dir))
    stored_df = load_criteria(
        season.warehouse, criteria, season.store_programs(), SEASON_END
    )
    return stored_df.drop("created_on", "updated_on")


def applicant_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant dimension after mid-season and final runs, with the first run's IDs."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    first_run_df, merged_df = (
        dimensions.APPLICANTS.load(
            warehouse, _BachelorSeason(spark, data_dir, load_filter).applicants, day
        )
        for load_filter, day in ((FIRST_HALF, MID_SEASON), (SECOND_HALF, SEASON_END))
    )
    first_run_ids = first_run_df.selectExpr(
        "code_applicant", "applicant_id AS first_run_id"
    )
    joined_df = lookup_join(merged_df, first_run_ids, ["code_applicant"])
    return joined_df.select(
        "applicant_id", "first_run_id", *merged_df.drop("applicant_id").columns
    )


def fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all three fact tables with their dimension foreign keys."""
    season = _BachelorSeason(spark, data_dir).typed_once()
    warehouse = season.warehouse
    applicants, programs = run_concurrently(
        spark, [season.store_applicants, season.store_programs]
    )
    facts.initialize_facts(
        warehouse, season.respelled, applicants, programs, SEASON_END
    )
    return union_tables(
        warehouse.read(fact.table).select(
            F.lit(table.export.entity).alias("entity"),
            F.col(fact.key).alias("row_key"),
            *fact.links,
            "code_applicant",
            *dimensions.PROGRAM_KEY,
            "priority",
            *VALIDITY_COLUMNS,
        )
        for table, fact in zip(typed.RECORD_TABLES, facts.FACTS)
    )


def application_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of applications, tracking status and priority across loads."""
    history = _build_fact_history(
        spark, data_dir, typed.APPLICATIONS, facts.APPLICATIONS
    )
    return history.drop("specialization", "city")


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of exam results, tracking score changes from appeals."""
    return _build_fact_history(spark, data_dir, typed.SCORES, facts.SCORES).drop(
        "specialization", "city"
    )


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each contract's status and total, with its applicant and program."""
    season = _BachelorSeason(spark, data_dir)
    build_versions = partial(
        _build_fact_history, spark, data_dir, typed.CONTRACTS, facts.CONTRACTS
    )
    history, spellings, applicants = run_concurrently(
        spark, [build_versions, lambda: season.spellings, season.store_applicants]
    )
    return marts.contract_history(
        apply_spelling_map(history, spellings, "program"), applicants
    )


def version_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes in the second half's exam results against the mid-season versions."""
    fact = facts.SCORES
    raw_df = typed.SCORES.export.read(spark, data_dir)
    columns = (fact.key, *fact.tracked, "load_date")
    first_half_df = facts.offers(
        typed.SCORES.per_load(raw_df.filter(FIRST_HALF))
    ).select(*columns)
    batch_df = facts.offers(typed.SCORES.current(raw_df.filter(SECOND_HALF))).select(
        *columns
    )
    history = build_history(first_half_df, fact.key, fact.tracked)
    return classify_changes(history, batch_df, fact.key, fact.tracked).drop(
        "stored", "offered"
    )


def application_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current applications with their applicant and canonical program name."""
    current_facts, applicants = _BachelorSeason(spark, data_dir).facts_and_applicants()
    return marts.application_view(current_facts.applications, applicants)


def contract_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current contracts with their applicant, canonical program name, status and total."""
    current_facts, applicants = _BachelorSeason(spark, data_dir).facts_and_applicants()
    return marts.contract_view(current_facts.contracts, applicants)


def score_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current exam results with their applicant and canonical program name."""
    current_facts, applicants = _BachelorSeason(spark, data_dir).facts_and_applicants()
    return marts.score_view(current_facts.scores, applicants)


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract totals by program, campus and payment status."""
    return marts.payment_summary(_BachelorSeason(spark, data_dir).current.contracts)


def admission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicant counts, contract counts and score ranges by program and campus."""
    season = _BachelorSeason(spark, data_dir).typed_once("rank2", "dogovor")
    return marts.admission_stats(*season.current, season.programs)


def admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each program's applicants by funnel stage: passed, signed and paid."""
    season = _BachelorSeason(spark, data_dir).typed_once(
        "all_vi_passed", "payment_status"
    )
    return marts.admission_funnel(season.current)


def ranked_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each person's top twenty choices into columns, with scores and payment status."""
    season = _BachelorSeason(spark, data_dir).typed_once(
        "priority", "uniq_code", "rank2", "payment_status"
    )
    return marts.ranked_choices(season.current)


def enriched_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student mart by joining each contract to its applicant's twenty ranked choices."""
    current_facts, applicants = (
        _BachelorSeason(spark, data_dir).typed_once().facts_and_applicants()
    )
    unused_columns = {
        *typed.RANK_COLUMNS,
        "full_name",
        "uniq_code",
        "reg_number",
        "sspvo_status",
    } - {"rank2"}
    materialized_facts = _materialize_records(
        current_facts.map(lambda df: df.drop(*unused_columns))
    )
    return marts.enriched_students(materialized_facts, applicants)


def offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's top choice that their score qualifies for, and their rank in it."""
    current_facts, applicants = (
        _BachelorSeason(spark, data_dir).typed_once().facts_and_applicants()
    )
    criteria = typed.CRITERIA.current(typed.CRITERIA.export.read(spark, data_dir))
    return offers.build_offer_list(current_facts, applicants, criteria)


def applicant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant codes grouped by the national person numbers that they share."""
    records = _BachelorSeason(spark, data_dir).records
    return identity.resolve_identity_groups(records.applications, records.contracts)


def similar_applicant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of applicants with similar names that may be duplicates."""
    return identity.find_similar_names(_BachelorSeason(spark, data_dir).applicants)


def approx_applicant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct applicant count per program as of each load."""
    warehouse = Warehouse.temporary(spark)
    estimates.update_applicant_sketches(
        warehouse, typed.APPLICATIONS.export.read(spark, data_dir)
    )
    return estimates.applicants_so_far(warehouse)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of total score for each program."""
    return estimates.score_quantiles(_BachelorSeason(spark, data_dir).current.scores)
