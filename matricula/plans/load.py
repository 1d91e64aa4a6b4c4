"""Load a feed through the warehouse layers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, quote_identifier
from matricula.operators.dedup import union_tables
from matricula.operators.quality import row_counts
from matricula.plans.change_log import log_changes
from matricula.plans.changes import Changes, compact
from matricula.plans.runs import PipelineRun, Step, StepResult, raise_first_error
from matricula.plans.sql_views import View, build_view_ddl
from matricula.plans.staging import (
    StagingMode,
    read_staged,
    stage_all,
    staging_table_name,
)
from matricula.plans.star import Dimension, Fact
from matricula.plans.typed import TypedTable
from matricula.session import run_concurrently
from matricula.sources.exports import Export
from matricula.sources.warehouse import Warehouse

LAYERS = ("ods", "dds", "mart", "all")
ORPHAN_POLICIES = ("quarantine", "fail")


@dataclass(frozen=True)
class LoadOptions:
    """Orphan handling and optional outputs for a load."""

    # How to handle a master schedule or payment with an unknown applicant; see `ORPHAN_POLICIES`.
    on_orphan: str = "quarantine"
    # Directory where the mart step exports the daily master report.
    outbox: str | None = None
    # Session catalog database where the views are published for SQL clients.
    database: str | None = None
    # Whether to record each changed dimension and fact row in the feed's change log.
    change_log: bool = False

    def __post_init__(self):
        if self.on_orphan not in ORPHAN_POLICIES:
            raise ValueError(f"For orphans, choose from {', '.join(ORPHAN_POLICIES)}")

    def for_rehearsal(self) -> "LoadOptions":
        """Return a copy with external outputs disabled, for a dry run."""
        return replace(self, outbox=None, database=None)


@dataclass(frozen=True)
class Feed:
    """The tables, views and load steps for bachelor or master admissions."""

    name: str
    typed_tables: tuple[TypedTable, ...]
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]
    # Maps each foreign key column in the facts to the dimension it references.
    foreign_keys: Mapping[str, Dimension]
    mart_table: str
    # Builds the steps that run after the typed layer.
    later_steps: Callable[[LoadOptions], list[Step]]
    # Returns each dimension's and fact's source rows from the full typed tables, as of the last run.
    offers: Callable[[Warehouse], dict[str, DataFrame]]
    # Builds the mart rows for a given date.
    mart: Callable[[Warehouse, date], DataFrame]
    reporting_views: tuple[View, ...]
    # Keyed tables that hold state between incremental loads.
    working_tables: tuple[str, ...]

    def steps(self, options: LoadOptions = LoadOptions()) -> list[Step]:
        steps = [
            Step("typed", "ods", self._load_typed_tables),
            *self.later_steps(options),
        ]
        if options.change_log:
            write_log = partial(
                log_changes, feed=self.name, tables=(*self.dimensions, *self.facts)
            )
            steps.append(Step("change_log", "dds", write_log))
        if options.database:
            steps.append(
                Step("views", "mart", partial(self._declare_views, options.database))
            )
        return sorted(steps, key=lambda step: LAYERS.index(step.layer))

    @property
    def tables(self) -> list[str]:
        staged = [staging_table_name(typed.export) for typed in self.typed_tables]
        derived = [
            spec.table for spec in (*self.typed_tables, *self.dimensions, *self.facts)
        ]
        return [*staged, *derived, self.mart_table]

    def row_counts(self, warehouse: Warehouse) -> DataFrame:
        """Return (table_name, row_count) for every table in the feed, with 0 for missing tables."""
        table_dfs = {
            (table.removeprefix(f"{self.name}/"),): warehouse.table(
                table
            ).read_if_exists()
            for table in self.tables
        }
        return row_counts(warehouse.spark, table_dfs).toDF("table_name", "row_count")

    def views(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Return the feed's six views over the current dimensional layer, keyed by name."""
        read = cache(warehouse.read)
        return {
            view.name: view(*(read(spec.table) for spec in view.tables.values()))
            for view in self.reporting_views
        }

    def publish_script(self, warehouse: Warehouse) -> str:
        """Write the view DDL script next to the tables if it is missing, and return its path."""
        path = f"{warehouse.root}/{self.name}/views.sql"
        if not warehouse.files.exists(path):
            statements = build_view_ddl(warehouse, self.reporting_views)
            warehouse.files.write_text(
                path, "".join(f"{ddl};\n\n" for ddl in statements)
            )
        return path

    def publish_views(self, warehouse: Warehouse) -> None:
        """Register the views in this session and write the DDL script for other sessions."""
        if not warehouse.base:
            warehouse.publish(self.views(warehouse))
            self.publish_script(warehouse)

    def compact(self, warehouse: Warehouse) -> None:
        """Rewrite the feed's keyed tables without their superseded rows. Run it between loads."""
        names = [
            spec.table for spec in (*self.typed_tables, *self.dimensions, *self.facts)
        ]
        tables = map(warehouse.table, [*names, *self.working_tables])
        run_concurrently(warehouse.spark, (partial(compact, table) for table in tables))

    def _load_typed_tables(self, warehouse: Warehouse, day: date) -> None:
        run_concurrently(
            warehouse.spark,
            (partial(t.load, warehouse, day) for t in self.typed_tables),
        )

    def _declare_views(self, database: str, warehouse: Warehouse, _: date) -> None:
        location = sql_literal(warehouse.files.qualified(f"{warehouse.root}/catalog"))
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
        )
        for statement in build_view_ddl(warehouse, self.reporting_views, database):
            warehouse.spark.sql(statement)


@dataclass(frozen=True)
class LoadReport:
    """The step results of a real run, or the projected changes of a dry run."""

    steps: list[StepResult] = field(default_factory=list)
    # Dry-run results for the typed layer; see `TypedTable.preview`.
    preview: DataFrame | None = None
    # Dry-run results for the dimensional and mart layers; see `simulate_load`.
    impact: DataFrame | None = None

    def raise_on_failure(self) -> None:
        raise_first_error(self.steps)


def load_warehouse(
    warehouse: Warehouse,
    feed: Feed,
    day: date,
    *,
    exports: Mapping[Export, DataFrame] | None = None,
    layer: str = "all",
    run: bool = False,
    staging: StagingMode = StagingMode.APPEND,
    run_id: str | None = None,
    stop_after: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load one or all layers of a feed as of `day`. This is a dry run unless `run` is set.

    `exports` are landed rows to stage before the typed layer; without them the load uses the data
    already in staging. The load stops at the first failed step and reports the failure. Use
    `stop_after` to stop after a named step, and rerun with the same `run_id` to resume.
    """
    staging_step = Step(
        "staging", "ods", lambda target, _: stage_all(target, exports, staging)
    )
    steps = [staging_step, *feed.steps(options)] if exports else feed.steps(options)
    steps = _select_steps(steps, layer, stop_after)
    if not run:
        layers = {step.layer for step in steps}
        impact = (
            _run_in_sandbox(warehouse, feed, day, steps) if layers - {"ods"} else None
        )
        preview = (
            _preview_typed_tables(warehouse, feed, exports) if "ods" in layers else None
        )
        return LoadReport(preview=preview, impact=impact)
    if layer != "mart":
        refuse_if_backdated(warehouse, feed, day)
    return LoadReport(
        PipelineRun(warehouse, feed.name, day, run_id or uuid4().hex).execute(steps)
    )


def _select_steps(steps: list[Step], layer: str, stop_after: str | None) -> list[Step]:
    names = [step.name for step in steps]
    if layer not in LAYERS:
        raise ValueError(f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    if stop_after not in (None, *names):
        raise ValueError(f"Unknown step {stop_after!r}; choose from {', '.join(names)}")
    candidate_steps = steps[: names.index(stop_after) + 1] if stop_after else steps
    return [step for step in candidate_steps if layer in (step.layer, "all")]


def refuse_if_backdated(warehouse: Warehouse, feed: Feed, day: date) -> None:
    """Raise `BackdatedRunError` before any writes if a fact has data newer than `day`."""
    checks = (partial(fact.refuse_if_backdated, warehouse, day) for fact in feed.facts)
    run_concurrently(warehouse.spark, checks)


def simulate_load(
    warehouse: Warehouse,
    feed: Feed,
    day: date,
    options: LoadOptions = LoadOptions(),
    **kwargs,
) -> DataFrame:
    """Dry-run `load_warehouse` and report its impact on each dimension, fact and mart.

    Returns (table_name, offered, would_insert, would_replace, rows_after). For a dimension,
    `would_replace` counts incoming members that already exist, changed or not. For a fact, it
    counts closed versions. A mart inserts all incoming rows and counts overwritten rows as replaced.
    """
    return load_warehouse(warehouse, feed, day, options=options, **kwargs).impact


def _run_in_sandbox(
    warehouse: Warehouse, feed: Feed, day: date, steps: list[Step]
) -> DataFrame:
    """Run the steps in a sandbox and return the row count impact on each table.

    Mart rows are only counted, and nothing is exported or published. Quarantining is skipped
    because no count depends on the rejected rows.
    """
    sandbox = warehouse.sandbox(quarantines=False)
    layers = {step.layer for step in steps}
    if layers != {"mart"}:
        refuse_if_backdated(warehouse, feed, day)
    for step in (step for step in steps if step.layer != "mart"):
        step.action(sandbox, day)

    to_count = {}
    fact_tables = {fact.table for fact in feed.facts}
    for table, source_df in (feed.offers(sandbox) if "dds" in layers else {}).items():
        labels = (table.removeprefix(f"{feed.name}/"), "dds")
        base_table = warehouse.table(table)
        sandbox_table = sandbox.table(table)
        to_count[*labels, "offered"] = source_df
        to_count[*labels, "before"] = base_table.read_if_exists()
        if table in fact_tables and sandbox_table.exists():
            # A load writes only opened and closed versions, and each opened version is a new row.
            changed_df = Changes.since(
                sandbox_table, base_table.state().last_write
            ).rows
            to_count[*labels, "opened"] = changed_df.filter("is_current")
            to_count[*labels, "closed"] = changed_df.filter("NOT is_current")
        else:
            to_count[*labels, "after"] = sandbox_table.read_if_exists()
    if "mart" in layers:
        labels = (feed.mart_table.removeprefix(f"{feed.name}/"), "mart")
        mart_df = to_count[*labels, "before"] = warehouse.table(
            feed.mart_table
        ).read_if_exists()
        has_report_date = mart_df is not None and "report_date" in mart_df.columns
        to_count[*labels, "offered"] = feed.mart(sandbox, day)
        to_count[*labels, "kept"] = (
            mart_df.filter(F.col("report_date") != day) if has_report_date else None
        )

    metrics = ("offered", "before", "after", "kept", "opened", "closed")
    counts_df = row_counts(warehouse.spark, to_count).toDF(
        "table_name", "layer", "figure", "n"
    )
    pivoted_df = counts_df.groupBy("table_name", "layer").agg(
        *(
            F.expr(f"max(if(figure = '{metric}', n, NULL)) AS {metric}")
            for metric in metrics
        )
    )
    rows_after = F.expr("coalesce(after, before + opened, kept + offered)")
    return pivoted_df.withColumn("after", rows_after).selectExpr(
        "table_name",
        "offered",
        "if(layer = 'mart', offered, after - before - zeroifnull(closed)) AS would_insert",
        "coalesce(closed, offered + before - after) AS would_replace",
        "after AS rows_after",
    )


def _preview_typed_tables(
    warehouse: Warehouse, feed: Feed, exports: Mapping[Export, DataFrame] | None
) -> DataFrame:
    """Preview each typed table's load from its new export, falling back to staged data."""

    def get_batch(export: Export) -> DataFrame:
        return (
            exports[export]
            if export in (exports or {})
            else read_staged(warehouse, export)
        )

    return union_tables(
        typed.preview(
            warehouse.table(typed.table).read_if_exists(), get_batch(typed.export)
        )
        for typed in feed.typed_tables
    )
