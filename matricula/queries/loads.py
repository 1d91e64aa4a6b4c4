"""End-to-end warehouse loads: full, incremental with a restart, nightly and dry run."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal
from matricula.operators.dedup import union_tables
from matricula.operators.history import VALIDITY_COLUMNS
from matricula.operators.quality import row_counts
from matricula.operators.running import collect_distinct_dates
from matricula.plans.bachelor.dimensions import PROGRAM_KEY
from matricula.plans.bachelor.load import BACHELOR_FEED
from matricula.plans.bachelor.typed import RECORD_TABLES
from matricula.plans.change_log import change_log
from matricula.plans.feeds import FEEDS
from matricula.plans.load import Feed, LoadOptions, LoadReport, load_warehouse
from matricula.plans.master.load import (
    APPLICANT_FACTS,
    MASTER_FEED,
    store_outline,
    find_stored_orphans,
)
from matricula.plans.master.report_export import find_latest_export, read_report_export
from matricula.plans.nightly import run_nightly_load
from matricula.plans.runs import raise_first_error
from matricula.plans.staging import StagingMode, stage_all, load_counts_to_df
from matricula.plans.star import OrphanError
from matricula.plans.views import export_rows, register_views
from matricula.queries.season import (
    FIRST_HALF,
    LAST_NIGHTS,
    MID_SEASON,
    SEASON_END,
    SECOND_HALF,
    WEEK_BEFORE_END,
    get_drop_archive_path,
    read_exports,
)
from matricula.scratch import create_scratch_folder
from matricula.session import run_concurrently
from matricula.sources.exports import (
    EXPORTS,
    EXPORTS_BY_FEED,
    MASTER,
    Export,
    read_outline,
)
from matricula.sources.warehouse import Warehouse

# Maps each view to its output name, summary grouping column and monetary amount expression.
_VIEWS = {
    "v_bak_applications": ("bak_application_view", "program", "NULL"),
    "v_bak_contracts": ("bak_contract_view", "program", "total"),
    "v_bak_scores": ("bak_score_view", "program", "NULL"),
    "v_bak_payment_summary": ("bak_payment_summary", "program", "total_sum"),
    "v_bak_admission_stats": ("bak_admission_stats", "program", "NULL"),
    "v_bak_contract_history": ("bak_contract_history", "program", "total"),
    "v_mag_contracts": ("mag_contract_view", "program_name", "total_sum"),
    "v_mag_payments": ("mag_payment_view", "program_name", "payment_amount"),
    "v_mag_admission_stats": ("mag_admission_stats", "program_name", "total_revenue"),
    "v_mag_contract_history": ("mag_contract_history", "program_name", "semester_cost"),
    "v_mag_schedule_summary": ("mag_schedule_summary", "payment_status", "total_paid"),
    "v_mag_applicant_summary": ("mag_applicant_summary", "programs", "total_paid"),
}


def loaded_warehouse(spark: SparkSession, data_dir: str, feed: Feed) -> Warehouse:
    """Return a temporary warehouse with a feed's full season loaded in a single run."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    if feed is MASTER_FEED:
        store_outline(warehouse, read_outline(spark, data_dir))
    exports = read_exports(spark, data_dir, EXPORTS_BY_FEED[feed.name])
    load_warehouse(
        warehouse, feed, SEASON_END, exports=exports, run=True
    ).raise_on_failure()
    return warehouse


def bachelor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bachelor table's row count after a load from raw exports to the mart."""
    return BACHELOR_FEED.row_counts(loaded_warehouse(spark, data_dir, BACHELOR_FEED))


def master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master table's row count after a load from raw exports to the daily report."""
    return MASTER_FEED.row_counts(loaded_warehouse(spark, data_dir, MASTER_FEED))


def master_load_with_orphan_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master table states and counts after failing on orphans, then quarantining them."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    store_outline(warehouse, read_outline(spark, data_dir))
    exports = read_exports(spark, data_dir, EXPORTS_BY_FEED[MASTER])
    load = partial(
        load_warehouse, warehouse, MASTER_FEED, SEASON_END, exports=exports, run=True
    )

    def run_attempt(attempt_number: int, on_orphan: str) -> DataFrame:
        error = load(options=LoadOptions(on_orphan)).steps[-1].error
        if error and not isinstance(error, OrphanError):
            raise error
        orphans = {
            fact.table: find_stored_orphans(warehouse, fact) for fact in APPLICANT_FACTS
        }
        tables, dfs_to_count = MASTER_FEED.tables, {}
        failed_index = tables.index(error.table) if error else len(tables)
        for index, table in enumerate(tables):
            state = (
                "loaded"
                if index < failed_index
                else "failed" if index == failed_index else "skipped"
            )
            labels = (table.removeprefix(f"{MASTER}/"), state)
            dfs_to_count[*labels, "row_count"] = warehouse.table(table).read_if_exists()
            dfs_to_count[*labels, "orphans"] = (
                orphans.get(table) if index <= failed_index else None
            )
        counts_df = row_counts(spark, dfs_to_count).toDF(
            "table_name", "state", "figure", "n"
        )
        by_table = counts_df.groupBy(
            F.lit(attempt_number).alias("attempt"), "table_name", "state"
        )
        return by_table.pivot("figure", ["row_count", "orphans"]).sum("n")

    return union_tables([run_attempt(1, "fail"), run_attempt(2, "quarantine")])


def _get_last_fact_step(feed: Feed) -> str:
    return [step.name for step in feed.steps() if step.layer == "dds"][-1]


def _load_half_season(
    warehouse: Warehouse, data_dir: str, feed: Feed, day: date, **how
) -> LoadReport:
    """Load or preview the half season ending on `day` for a feed, in replace staging mode."""
    load_filter = FIRST_HALF if day == MID_SEASON else SECOND_HALF
    exports = read_exports(
        warehouse.spark, data_dir, EXPORTS_BY_FEED[feed.name], load_filter
    )
    return load_warehouse(
        warehouse, feed, day, exports=exports, staging=StagingMode.REPLACE, **how
    )


def impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the season's second half would change each stored dimension, fact and mart."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    store_outline(warehouse, read_outline(spark, data_dir))

    def preview_feed(feed: Feed) -> DataFrame:
        _load_half_season(
            warehouse, data_dir, feed, MID_SEASON, run=True
        ).raise_on_failure()
        impact_df = _load_half_season(warehouse, data_dir, feed, SEASON_END).impact
        return impact_df.select(F.lit(feed.name).alias("feed"), "*")

    return union_tables(
        run_concurrently(
            spark, (partial(preview_feed, feed) for feed in FEEDS.values())
        )
    )


def _load_both_feeds(warehouse: Warehouse, data_dir: str, day: date) -> None:
    def load_feed(feed: Feed) -> None:
        load_kwargs = {"run": True, "stop_after": _get_last_fact_step(feed)}
        _load_half_season(
            warehouse, data_dir, feed, day, **load_kwargs
        ).raise_on_failure()

    run_concurrently(
        warehouse.spark, (partial(load_feed, feed) for feed in FEEDS.values())
    )


def _create_client_session(spark: SparkSession) -> SparkSession:
    client_session = spark.newSession()
    client_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return client_session


def client_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's row counts and amounts per program, queried after each of two runs.

    The client uses a separate session and only issues SQL. It runs the published scripts once.
    """
    warehouse = Warehouse.temporary(spark, bucketed=True)
    client_session = _create_client_session(spark)
    summary_sql = " UNION ALL ".join(
        f"""SELECT {sql_literal(output_name)} AS view_name, {group_column} AS group_value, count(*) AS row_count,
            sum(CAST({amount_expr} AS DECIMAL(38, 4))) AS amount FROM {view} GROUP BY {group_column}"""
        for view, (output_name, group_column, amount_expr) in _VIEWS.items()
    )

    def snapshot_report(day: date) -> DataFrame:
        summary_df = client_session.sql(summary_sql)
        folder = f"{create_scratch_folder(spark, 'report')}/rows"
        summary_df.write.parquet(folder)
        snapshot_df = spark.read.schema(summary_df.schema).parquet(folder)
        return snapshot_df.select(F.lit(day).alias("run_date"), "*")

    _load_both_feeds(warehouse, data_dir, MID_SEASON)
    for feed in FEEDS.values():
        script = warehouse.files.read_text(feed.publish_script(warehouse))
        for statement in script.split(";\n")[:-1]:
            client_session.sql(statement)
    mid_season_df = snapshot_report(MID_SEASON)
    _load_both_feeds(warehouse, data_dir, SEASON_END)
    return union_tables([mid_season_df, snapshot_report(SEASON_END)])


def exported_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all twelve views, exported by a new session after two runs of each feed.

    `cells` holds each row as text, excluding surrogate keys, imputed dates and floating-point means.
    """
    warehouse = Warehouse.temporary(spark, bucketed=True)
    for day in (MID_SEASON, SEASON_END):
        _load_both_feeds(warehouse, data_dir, day)
    client_session = _create_client_session(spark)
    register_views(Warehouse(client_session, warehouse.root))
    outbox = create_scratch_folder(spark, "views")

    def export_view(view: str) -> DataFrame:
        view_df = client_session.table(view)
        folder = f"{outbox}/{view}"
        export_rows(view_df, folder)
        string_columns = [
            F.col(column).cast("string")
            for column, dtype in view_df.dtypes
            if dtype != "double" and column != "contract_date"
            if not (dtype == "bigint" and column.endswith("_id"))
        ]
        serialized_row = F.array_join(F.array(*string_columns), "|", "").alias("cells")
        exported_df = spark.read.schema(view_df.schema).parquet(folder)
        return exported_df.select(
            F.lit(_VIEWS[view][0]).alias("view_name"), serialized_row
        )

    return union_tables(
        run_concurrently(spark, (partial(export_view, view) for view in _VIEWS))
    )


def _load_with_restart(
    spark: SparkSession, data_dir: str, feed: Feed, stop_after: str, *columns: str
) -> DataFrame:
    """Return all fact versions after one run per half season, stopping and resuming the second."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    export_fact_pairs = list(
        zip((table.export for table in feed.typed_tables), feed.facts)
    )

    def run_load(load_filter: str, day: date, last_step: str) -> None:
        load_warehouse(
            warehouse,
            feed,
            day,
            exports=read_exports(
                spark,
                data_dir,
                (export for export, _ in export_fact_pairs),
                load_filter,
            ),
            run=True,
            staging=StagingMode.REPLACE,
            run_id=str(day),
            stop_after=last_step,
        ).raise_on_failure()

    run_load(FIRST_HALF, MID_SEASON, _get_last_fact_step(feed))
    run_load(SECOND_HALF, SEASON_END, stop_after)
    run_load(SECOND_HALF, SEASON_END, _get_last_fact_step(feed))
    return union_tables(
        warehouse.read(fact.table).select(
            F.lit(export.entity).alias("entity"),
            F.col(fact.key).alias("row_key"),
            *columns,
            *VALIDITY_COLUMNS,
        )
        for export, fact in export_fact_pairs
    )


def bachelor_load_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bachelor fact versions from two runs, resuming the second after its dimensions."""
    columns = ("code_applicant", *PROGRAM_KEY)
    return _load_with_restart(spark, data_dir, BACHELOR_FEED, "dimensions", *columns)


def master_load_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master fact versions from two runs, resuming the second after the contract fact."""
    return _load_with_restart(
        spark, data_dir, MASTER_FEED, "contract_fact", "applicant_code"
    )


def _run_nightly_loads(
    spark: SparkSession, data_dir: str, feed: Feed, delivered: Iterable[Export]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, bucketed=True)
    options = LoadOptions(change_log=True)
    load_kwargs = {
        "run": True,
        "staging": StagingMode.REPLACE,
        "stop_after": "change_log",
    }
    for day, load_filter in LAST_NIGHTS.items():
        exports = read_exports(spark, data_dir, delivered, load_filter)
        report = load_warehouse(
            warehouse, feed, day, exports=exports, options=options, **load_kwargs
        )
        report.raise_on_failure()
    return change_log(warehouse, feed.name).read()


def bachelor_nightly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant, program and fact changes from each of the last two nightly loads."""
    return _run_nightly_loads(
        spark, data_dir, BACHELOR_FEED, [t.export for t in RECORD_TABLES]
    )


def master_nightly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two nightly loads' dimension and fact changes, including resolved orphans."""
    return _run_nightly_loads(spark, data_dir, MASTER_FEED, EXPORTS_BY_FEED[MASTER])


def night_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after one nightly load of both feeds from drop folders to marts."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    store_outline(warehouse, read_outline(spark, data_dir))
    folders = dict.fromkeys(FEEDS, get_drop_archive_path(data_dir))
    for results in run_nightly_load(
        warehouse, folders, SEASON_END, retry_delay=0
    ).values():
        raise_first_error(results)
    return union_tables(
        feed.row_counts(warehouse).select(F.lit(name).alias("feed"), "*")
        for name, feed in FEEDS.items()
    )


def delivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports exported by two nightly loads of the master drop folders, a week apart."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    outbox = create_scratch_folder(spark, "outbox")
    store_outline(warehouse, read_outline(spark, data_dir))
    folders = {MASTER: get_drop_archive_path(data_dir)}
    options = LoadOptions(outbox=outbox)

    def load_and_read_report(day: date) -> DataFrame:
        load_kwargs = {"retry_delay": 0, "options": options, "replay": day < SEASON_END}
        raise_first_error(
            run_nightly_load(warehouse, folders, day, **load_kwargs)[MASTER]
        )
        export_path = find_latest_export(spark, outbox, day) or create_scratch_folder(
            spark, "none"
        )
        return read_report_export(spark, export_path).select(
            F.lit(day).alias("report_date"), "*"
        )

    return union_tables(
        [load_and_read_report(WEEK_BEFORE_END), load_and_read_report(SEASON_END)]
    )


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the season's second half would change the first half's typed tables.

    This is the `preview` that `load_warehouse` returns by default. Nothing is written, so the
    keys of the first half are derived from the exports instead of being read from a warehouse.
    """
    previews = []
    for table in (*BACHELOR_FEED.typed_tables, *MASTER_FEED.typed_tables):
        raw_df = table.export.read(spark, data_dir)
        previews.append(
            table.preview(
                table.keys(raw_df.filter(FIRST_HALF)), raw_df.filter(SECOND_HALF)
            )
        )
    return union_tables(previews)


def staging_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all exports and count input, rejected, inserted and ignored rows per export and load."""
    warehouse = Warehouse.temporary(spark, bucketed=True)
    exports = read_exports(spark, data_dir, EXPORTS)
    load_dates = collect_distinct_dates(
        union_tables(df.select("load_date") for df in exports.values()), "load_date"
    )
    return load_counts_to_df(spark, stage_all(warehouse, exports, counted=load_dates))
