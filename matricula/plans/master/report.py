"""Daily master report: a manually maintained outline populated with plan, measures and subtotals."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.program_names import match_key
from matricula.functions.text import (
    contains_ignore_case,
    extract_full_match,
    sql_literal,
    sql_literal_list,
)
from matricula.operators import outline
from matricula.operators.dedup import union_tables
from matricula.operators.joins import lookup_join
from matricula.operators.running import date_array_sql
from matricula.plans.master.measures import (
    CONTRACT_FLAGS,
    select_contract_flags,
    money_or_zero,
    sum_amount,
)
from matricula.plans.master.typed import TypedFrames
from matricula.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTLINE_TABLE = "mag/report_outline"
REPORT_TABLE = "mag/daily_report"

# Label text that determines an outline line's level: total, form of study or direction.
TOTAL_LABEL = "ИТОГО"
STUDY_FORMS = ("Очное обучение", "Очно-заочное обучение")
DIRECTION_PREFIX = "Направление подготовки"

MEASURES = (
    "signed",
    "paid",
    "revenue",
    "with_loan",
    "with_maternity_capital",
    "with_discount",
)


def parse_outline(raw_outline: DataFrame) -> DataFrame:
    """Return the numbered outline lines with their level, sections and printed row number."""
    numbered_df = raw_outline.selectExpr(
        "row_id",
        f"try_cast({extract_full_match('trim(row_num)', '[0-9]+')} AS BIGINT) AS row_num",
        "coalesce(label, '') AS label",
    ).filter("row_num IS NOT NULL")
    level_expr = f"""CASE
        WHEN {contains_ignore_case("label", TOTAL_LABEL)} THEN {outline.TOTAL}
        WHEN label IN ({sql_literal_list(STUDY_FORMS)}) THEN {outline.FORM}
        WHEN startswith(label, {sql_literal(DIRECTION_PREFIX)}) THEN {outline.DIRECTION}
        ELSE {outline.DETAIL} END AS level"""
    return outline.with_sections(numbered_df.selectExpr("*", level_expr))


def get_discount_holders(schedules: DataFrame, *columns: str) -> DataFrame:
    """Return one row per discounted schedule, using `reg_number` as the applicant code."""
    discounted_df = schedules.filter("discount_percent > 0 AND reg_number IS NOT NULL")
    return discounted_df.selectExpr("reg_number AS applicant_code", *columns)


def program_metrics(
    contracts: DataFrame, schedules: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate the six contract measures from the typed tables by program match key.

    `revenue` attributes all of an applicant's payments, even deleted ones, to each signed contract.
    """
    activity_df = union_tables(
        [
            payments.filter("applicant_code IS NOT NULL").select(
                "applicant_code", "payment_amount"
            ),
            get_discount_holders(schedules, "1 AS discounted"),
        ]
    )
    applicant_totals_df = activity_df.groupBy("applicant_code").agg(
        sum_amount("payment_amount").alias("received"),
        F.max("discounted").alias("discounted"),
    )
    return (
        lookup_join(
            select_contract_flags(contracts, "applicant_code"),
            applicant_totals_df,
            ["applicant_code"],
        )
        .groupBy("match_key")
        .agg(
            *(F.sum(flag).alias(flag) for flag in CONTRACT_FLAGS),
            sum_amount("received * signed").alias("revenue"),
            F.expr("count_if(discounted * signed = 1) AS with_discount"),
        )
        .select("match_key", *MEASURES)
    )


def fill_outline(
    outline_df: DataFrame,
    days: Sequence[date],
    metrics: DataFrame,
    criteria: DataFrame,
    plan: DataFrame,
) -> DataFrame:
    """Build the printed report lines for `days` from metrics, criteria and plan by `report_date`.

    Lines that share a match key each show its full values and each contribute to the subtotals.
    """
    key_exprs = ("report_date", f"{match_key('program_name')} AS match_key")
    combined_df = union_tables(
        [
            metrics,
            plan.selectExpr(*key_exprs, "contract_seats AS plan_seats"),
            criteria.selectExpr(*key_exprs, "criteria_id AS criterion"),
        ]
    )
    subtotal_columns = ("plan_seats", *MEASURES)
    per_program_df = combined_df.groupBy("report_date", "match_key").agg(
        *(F.max(column).alias(column) for column in (*subtotal_columns, "criterion"))
    )
    daily_outline_df = outline_df.selectExpr(
        "*",
        f"{match_key('label')} AS match_key",
        f"explode({date_array_sql(days)}) AS report_date",
    )
    joined_df = lookup_join(
        daily_outline_df, per_program_df, ["report_date", "match_key"]
    )
    return (
        outline.with_subtotals(joined_df, subtotal_columns, report="report_date")
        .filter("row_no IS NOT NULL")
        .withColumn(
            "criterion", F.expr(f"if(level = {outline.DETAIL}, criterion, NULL)")
        )
    )


def with_daily_change(snapshots: DataFrame) -> DataFrame:
    """Add each line's change in signed count since the prior snapshot and select the final columns.

    Lines are matched by label. For duplicate labels, the last line supplies the previous value.
    """
    prior_days_window = (
        Window.partitionBy("label")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_signed = F.max_by("signed", F.struct("report_date", "row_no")).over(
        prior_days_window
    )
    return snapshots.withColumn(
        "signed_prev", F.coalesce(previous_signed, F.lit(0))
    ).selectExpr(
        "report_date",
        "row_no",
        "label",
        "plan_seats",
        "criterion",
        "signed",
        "signed_prev",
        "signed - signed_prev AS signed_delta",
        "paid",
        f"{money_or_zero('revenue')} AS revenue",
        "with_loan",
        "with_maternity_capital",
        "with_discount",
    )


def store_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Overwrite only the report partitions for `days` and return the new rows."""
    overwrite_dates_df = warehouse.spark.sql(
        f"SELECT explode({date_array_sql(days)}) AS report_date"
    )
    return warehouse.table(REPORT_TABLE).upsert(
        snapshots,
        ["report_date"],
        clearing=overwrite_dates_df,
        partition_by=["report_date"],
    )


def read_snapshot(warehouse: Warehouse, day: date) -> DataFrame:
    return (
        warehouse.read(REPORT_TABLE)
        .filter(F.col("report_date") == day)
        .drop("report_date")
    )


def build_report_snapshot(
    tables: TypedFrames, outline_df: DataFrame, day: date
) -> DataFrame:
    """Populate the output of `parse_outline` for `day` without reading any stored report."""
    metrics = program_metrics(tables.contracts, tables.schedules, tables.payments)
    input_dfs = (metrics, tables.criteria, tables.plan)
    dated_dfs = [df.withColumn("report_date", F.lit(day)) for df in input_dfs]
    return fill_outline(outline_df, [day], *dated_dfs)


def write_daily_report(
    warehouse: Warehouse, tables: TypedFrames, raw_outline: DataFrame, day: date
) -> int:
    """Build the report from the typed tables and write it with `store_daily_report`."""
    snapshot = build_report_snapshot(tables, parse_outline(raw_outline), day)
    return store_daily_report(warehouse, snapshot, day)


def store_daily_report(warehouse: Warehouse, snapshot: DataFrame, day: date) -> int:
    """Store the report for `day` with deltas from the latest prior report. Return its row count."""
    snapshots = [snapshot]
    existing_df = warehouse.table(REPORT_TABLE).read_if_exists()
    if existing_df is not None:
        previous_date = (
            existing_df.filter(F.col("report_date") < day)
            .agg(F.max("report_date"))
            .first()[0]
        )
        snapshots.append(existing_df.filter(F.col("report_date") == previous_date))

    report_df = with_daily_change(union_tables(snapshots)).filter(
        F.col("report_date") == day
    )
    row_count = store_snapshots(warehouse, report_df, [day]).count()
    log.info("%s: %d rows for %s", REPORT_TABLE, row_count, day)
    return row_count
