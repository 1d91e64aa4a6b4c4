"""Pipeline steps that load the bachelor dimensions, facts and marts from the typed tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from matricula.operators.dedup import union_tables
from matricula.plans.bachelor import dimensions, facts, marts, programs, typed
from matricula.plans.bachelor.spelling import SPELLING_TABLE, respelled
from matricula.plans.bachelor.typed import Records
from matricula.plans.changes import get_pending_changes, get_watermarks
from matricula.plans.load import Feed
from matricula.plans.runs import Step
from matricula.plans.star import Progress
from matricula.session import run_concurrently
from matricula.sources.exports import BACHELOR
from matricula.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STUDENT_MART = "bak/enriched_students"


def _read_typed_records(warehouse: Warehouse) -> Records:
    return Records(*(warehouse.read(table.table) for table in typed.RECORD_TABLES))


def read_facts(warehouse: Warehouse) -> Records:
    return Records(*(warehouse.read(fact.table) for fact in facts.FACTS))


def load_criteria(
    warehouse: Warehouse,
    typed_criteria: DataFrame,
    dim_programs: DataFrame,
    day: date,
    progress: Progress = None,
) -> DataFrame:
    """Merge and return the criteria dimension, logging a warning for ambiguous program names."""
    members = dimensions.criteria(typed_criteria, dim_programs)
    dim_criteria = dimensions.CRITERIA.refresh(warehouse, members, day, progress)
    if ambiguous_count := dim_criteria.filter("ambiguous").count():
        log.warning(
            "%d criteria name several programs; see the column 'ambiguous'",
            ambiguous_count,
        )
    return dim_criteria


def _load_dimensions(warehouse: Warehouse, day: date) -> None:
    def load_programs_and_criteria() -> None:
        programs.load_programs(warehouse, day)
        sources = [
            warehouse.table(spec.table)
            for spec in (typed.CRITERIA, dimensions.PROGRAMS)
        ]
        changes = get_pending_changes(
            warehouse.table(dimensions.CRITERIA.table), sources
        )
        if any(change_set.fresh for change_set in changes):
            load_criteria(
                warehouse,
                *(source.read() for source in sources),
                day,
                get_watermarks(changes),
            )

    load_applicants = partial(dimensions.APPLICANT_LOADER.load, warehouse, day)
    run_concurrently(warehouse.spark, [load_applicants, load_programs_and_criteria])


def _load_facts(warehouse: Warehouse, day: date) -> None:
    """Load only the changed typed rows, since unchanged rows cannot create a new fact version."""
    tables = [warehouse.table(fact.table) for fact in facts.FACTS]
    sources = (warehouse.table(source.table) for source in typed.RECORD_TABLES)
    changes = [
        get_pending_changes(table, [source])[0]
        for table, source in zip(tables, sources)
    ]
    if not any(change_set.fresh for change_set in changes):
        return
    # A row is processed once, so its ids must resolve even if it arrived after the dimension step.
    _load_dimensions(warehouse, day)
    records = Records(*(change_set.rows for change_set in changes))
    applicant_table = warehouse.table(dimensions.APPLICANTS.table)
    needs_full_scan = all(change_set.is_whole for change_set in changes) or any(
        map(applicant_table.is_swept_by, records)
    )
    applicant_keys = (
        None if needs_full_scan else union_tables(records).select("code_applicant")
    )
    applicants = applicant_table.read(applicant_keys)
    spelling_map, dim_programs = map(
        warehouse.read, (SPELLING_TABLE, dimensions.PROGRAMS.table)
    )
    normalized_records = records.map(lambda df: respelled(df, spelling_map))
    if applicant_keys is None and (applicants.isEmpty() or dim_programs.isEmpty()):
        # No ids will resolve, but the fact tables must still exist for the marts to be built.
        log.warning(
            "Skipping the facts: the applicant or the program dimension is empty"
        )
    bucketed_records = records if warehouse.buckets else None
    facts.load_facts(
        warehouse, normalized_records, applicants, dim_programs, day, bucketed_records
    )
    for table, change_set in zip(tables, changes):
        table.note(get_watermarks([change_set]))


def _build_student_mart(warehouse: Warehouse, _: date) -> DataFrame:
    applicants = warehouse.read(dimensions.APPLICANTS.table)
    return marts.enriched_students(read_facts(warehouse), applicants)


def _load_mart(warehouse: Warehouse, day: date) -> None:
    def write_mart() -> None:
        table = warehouse.table(STUDENT_MART)
        sources = (
            warehouse.table(spec.table)
            for spec in (*facts.FACTS, dimensions.APPLICANTS)
        )
        changes = get_pending_changes(table, sources)
        if any(change_set.fresh for change_set in changes):
            mart_df = table.replace(
                _build_student_mart(warehouse, day), progress=get_watermarks(changes)
            )
            log.info("%s: %d rows", STUDENT_MART, mart_df.count())

    run_concurrently(
        warehouse.spark, [write_mart, partial(BACHELOR_FEED.publish_views, warehouse)]
    )


def _get_source_rows(warehouse: Warehouse) -> dict[str, DataFrame]:
    records = _read_typed_records(warehouse)
    spelling_map = warehouse.read(SPELLING_TABLE)
    criteria, dim_programs = map(
        warehouse.read, (typed.CRITERIA.table, dimensions.PROGRAMS.table)
    )
    usage_counts = warehouse.read(programs.USAGE_COUNTS_TABLE).filter("uses > 0")
    return {
        dimensions.APPLICANTS.table: warehouse.read(
            dimensions.APPLICANT_LOADER.winners_table
        ),
        dimensions.PROGRAMS.table: dimensions.programs(usage_counts, spelling_map),
        dimensions.CRITERIA.table: dimensions.criteria(criteria, dim_programs),
        **{fact.table: facts.offers(df) for fact, df in zip(facts.FACTS, records)},
    }


BACHELOR_FEED = Feed(
    BACHELOR,
    typed_tables=(*typed.RECORD_TABLES, typed.CRITERIA),
    dimensions=(dimensions.APPLICANTS, dimensions.PROGRAMS, dimensions.CRITERIA),
    facts=facts.FACTS,
    foreign_keys={
        "applicant_id": dimensions.APPLICANTS,
        "program_id": dimensions.PROGRAMS,
    },
    mart_table=STUDENT_MART,
    later_steps=lambda _: [
        Step("dimensions", "dds", _load_dimensions),
        Step("facts", "dds", _load_facts),
        Step("mart", "mart", _load_mart),
    ],
    offers=_get_source_rows,
    mart=_build_student_mart,
    reporting_views=marts.VIEWS,
    working_tables=(
        dimensions.APPLICANT_LOADER.winners_table,
        programs.USAGE_COUNTS_TABLE,
        SPELLING_TABLE,
    ),
)
