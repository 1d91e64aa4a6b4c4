"""Load steps for the master feed, from the typed tables to the views and daily report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from matricula.operators.joins import split_by_key
from matricula.operators.merge import replace_by_key
from matricula.operators.quality import orphans
from matricula.plans.changes import Changes, get_pending_changes, get_watermarks
from matricula.plans.load import Feed
from matricula.plans.master import dimensions, facts, marts, report, typed
from matricula.plans.master.report_export import export_report
from matricula.plans.master.typed import TypedFrames
from matricula.plans.runs import Step
from matricula.plans.star import Fact, OrphanError
from matricula.session import run_concurrently
from matricula.sources.exports import MASTER
from matricula.sources.warehouse import Table, Warehouse

# Facts that require a known applicant, mapped to their source tables, in load order.
APPLICANT_FACTS = {facts.SCHEDULES: typed.SCHEDULES, facts.PAYMENTS: typed.PAYMENTS}


def store_outline(warehouse: Warehouse, raw_outline: DataFrame) -> None:
    """Overwrite the (row_id, row_num, label) outline used to lay out subsequent daily reports."""
    warehouse.table(report.OUTLINE_TABLE).replace(raw_outline)


def typed_tables(warehouse: Warehouse) -> TypedFrames:
    return TypedFrames(*(warehouse.read(table.table) for table in typed.TABLES))


def _load_dimensions(warehouse: Warehouse, day: date) -> None:
    run_concurrently(
        warehouse.spark,
        (
            partial(loader.load, warehouse, day)
            for loader in dimensions.DIMENSION_LOADERS
        ),
    )


def _load_contract_fact(warehouse: Warehouse, day: date) -> None:
    """Load the contract fact incrementally, since only changed contracts can open a new version."""
    table = warehouse.table(facts.CONTRACTS.table)
    (changes,) = get_pending_changes(table, [warehouse.table(typed.CONTRACTS.table)])
    if changes.fresh:
        source_df = facts.contract_offers(changes.rows)
        load = partial(
            facts.CONTRACTS.load_from, warehouse, changes.rows, source_df, day
        )
        quarantine = partial(facts.quarantine_incomplete, warehouse, changes.rows, day)
        run_concurrently(warehouse.spark, [load, quarantine])
        table.note(get_watermarks([changes]))


def get_pending_orphans_table(warehouse: Warehouse, fact: Fact) -> Table:
    """Return the table of typed rows awaiting a late-arriving applicant; see `APPLICANT_FACTS`."""
    return warehouse.table(f"{fact.table}_waiting")


def _get_pending_rows(
    warehouse: Warehouse, fact: Fact
) -> tuple[list[Changes], DataFrame, DataFrame]:
    """Return (unprocessed changes, changed rows plus pending orphans, known applicants)."""
    source_table, applicants_table = map(
        warehouse.table, (APPLICANT_FACTS[fact].table, dimensions.APPLICANTS.table)
    )
    changes = source_changes, _ = get_pending_changes(
        warehouse.table(fact.table), [source_table, applicants_table]
    )
    if source_changes.is_whole:
        return changes, source_changes.rows, applicants_table.read()
    pending_df = replace_by_key(
        get_pending_orphans_table(warehouse, fact).read(),
        source_changes.rows,
        [fact.key],
    )
    lookup_keys = (
        None
        if applicants_table.is_swept_by(source_changes.rows)
        else pending_df.select("applicant_code")
    )
    return changes, pending_df, applicants_table.read(lookup_keys)


def _load_payment_facts(warehouse: Warehouse, day: date, on_orphan: str) -> None:
    """Load the schedule and payment facts.

    If a fact fails the orphan check, it and any subsequent fact are left unchanged.
    """

    def load_fact(fact: Fact) -> None:
        changes, pending_df, applicants = _get_pending_rows(warehouse, fact)
        if any(table_changes.fresh for table_changes in changes):
            matched_df, unmatched_df = split_by_key(
                pending_df, applicants, ["applicant_code"]
            )
            source_df = facts.prepare_fact_rows(fact, matched_df)
            load = partial(fact.load_from, warehouse, changes[0].rows, source_df, day)
            quarantine = partial(
                facts.write_orphans_to_quarantine, warehouse, fact, unmatched_df, day
            )
            run_concurrently(warehouse.spark, [load, quarantine])
            # Remove rows from the pending table only after they have been written to the fact.
            retry_df = unmatched_df.filter("applicant_code IS NOT NULL")
            get_pending_orphans_table(warehouse, fact).replace(retry_df)
            warehouse.table(fact.table).note(get_watermarks(changes))

    tasks, error = [], None
    for fact in APPLICANT_FACTS:
        if on_orphan == "fail" and (
            orphan_count := find_stored_orphans(warehouse, fact).count()
        ):
            error = OrphanError(fact.table, orphan_count)
            break
        tasks.append(partial(load_fact, fact))
    run_concurrently(warehouse.spark, tasks)
    if error:
        raise error


def find_stored_orphans(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """The typed rows behind one of `APPLICANT_FACTS` that name an unknown applicant."""
    _, pending_df, applicants = _get_pending_rows(warehouse, fact)
    return orphans(pending_df, "applicant_code", applicants, "applicant_code")


def _build_daily_report(warehouse: Warehouse, day: date) -> DataFrame:
    outline = report.parse_outline(warehouse.read(report.OUTLINE_TABLE))
    return report.build_report_snapshot(typed_tables(warehouse), outline, day)


def _load_mart(warehouse: Warehouse, day: date, outbox: str | None) -> None:
    raw_outline = warehouse.read(report.OUTLINE_TABLE)
    write = partial(
        report.write_daily_report, warehouse, typed_tables(warehouse), raw_outline, day
    )
    run_concurrently(
        warehouse.spark, [write, partial(MASTER_FEED.publish_views, warehouse)]
    )
    if outbox:
        export_report(warehouse, day, outbox)


def _get_source_rows(warehouse: Warehouse) -> dict[str, DataFrame]:
    source_dfs = {
        loader.dimension.table: warehouse.read(loader.winners_table)
        for loader in dimensions.DIMENSION_LOADERS
    }
    source_dfs[facts.CONTRACTS.table] = facts.contract_offers(
        warehouse.read(typed.CONTRACTS.table)
    )
    applicants = warehouse.read(dimensions.APPLICANTS.table)
    for fact, table in APPLICANT_FACTS.items():
        source_dfs[fact.table] = facts.get_applicant_fact_rows(
            fact, warehouse.read(table.table), applicants
        )
    return source_dfs


MASTER_FEED = Feed(
    MASTER,
    typed_tables=typed.TABLES,
    dimensions=(
        dimensions.APPLICANTS,
        dimensions.PROGRAMS,
        dimensions.CRITERIA,
        dimensions.PLANS,
    ),
    facts=facts.FACTS,
    foreign_keys={
        "applicant_code": dimensions.APPLICANTS,
        "program_name": dimensions.PROGRAMS,
    },
    mart_table=report.REPORT_TABLE,
    later_steps=lambda options: [
        Step("dimensions", "dds", _load_dimensions),
        Step("contract_fact", "dds", _load_contract_fact),
        Step(
            "payment_facts",
            "dds",
            partial(_load_payment_facts, on_orphan=options.on_orphan),
        ),
        Step("mart", "mart", partial(_load_mart, outbox=options.outbox)),
    ],
    offers=_get_source_rows,
    mart=_build_daily_report,
    reporting_views=marts.VIEWS,
    working_tables=tuple(
        loader.winners_table for loader in dimensions.DIMENSION_LOADERS
    ),
)
