"""Backfill daily reports for multiple dates in a single pass over the exports.

Each typed row produces a positive delta on the day it becomes valid and a negative delta on the
day it is superseded. Only these deltas are joined and summed, so the work does not grow with the
number of report dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.dedup import union_tables
from matricula.operators.joins import lookup_join
from matricula.operators.running import (
    explode_as_of_dates,
    intervals_to_deltas,
    totals_as_of,
)
from matricula.plans.master import report, typed
from matricula.plans.master.measures import (
    CONTRACT_FLAGS,
    select_contract_flags,
    money_or_zero,
    sum_amount,
)
from matricula.plans.master.typed import TypedFrames
from matricula.sources.warehouse import Warehouse


def backfill_reports(
    warehouse: Warehouse, raw: TypedFrames, raw_outline: DataFrame, days: Sequence[date]
) -> None:
    """Write a report snapshot for each date in `days`, using the raw rows loaded by that date."""
    versions = TypedFrames(
        *(table.over_time(df) for table, df in zip(typed.TABLES, raw))
    )
    as_of_dfs = (
        totals_as_of(
            _compute_metric_deltas(versions), ["match_key"], report.MEASURES, days
        ),
        explode_as_of_dates(versions.criteria, days),
        explode_as_of_dates(versions.plan, days),
    )
    report_inputs = [df.withColumnRenamed("as_of", "report_date") for df in as_of_dfs]
    snapshots = report.fill_outline(
        report.parse_outline(raw_outline), days, *report_inputs
    )
    report.store_snapshots(warehouse, report.with_daily_change(snapshots), days)


def _compute_metric_deltas(versions: TypedFrames) -> DataFrame:
    """Return the deltas to each program's measures, with `day` as the effective date."""
    contract_deltas = intervals_to_deltas(
        select_contract_flags(
            versions.contracts, "applicant_code", "valid_from", "valid_to"
        )
    )
    count_deltas = contract_deltas.selectExpr(
        "match_key", "day", *(f"{flag} * sign AS {flag}" for flag in CONTRACT_FLAGS)
    )

    # `revenue` and `with_discount` multiply an applicant's signed contracts by their account values,
    # so each contract delta joins every account delta, effective from the later of the two dates.
    # Pre-aggregation limits an account to two rows per day, regardless of its payment count.
    signed_deltas = (
        contract_deltas.filter("signed = 1")
        .groupBy("applicant_code", "match_key", "day")
        .agg(F.sum("sign").alias("signings"))
    )
    payment_deltas = (
        intervals_to_deltas(versions.payments.filter("applicant_code IS NOT NULL"))
        .groupBy("applicant_code", F.col("day").alias("since"))
        .agg(sum_amount("payment_amount * sign").alias("received"))
    )
    discount_deltas = (
        report.get_discount_holders(versions.schedules, "valid_from")
        .groupBy("applicant_code")
        .agg(F.min("valid_from").alias("since"), F.lit(1).alias("discounted"))
    )
    account_deltas = union_tables([payment_deltas, discount_deltas])
    joined_deltas = lookup_join(
        signed_deltas, account_deltas, ["applicant_code"], "inner"
    ).selectExpr(
        "match_key",
        "greatest(day, since) AS day",
        f"{money_or_zero('received * signings')} AS revenue",
        "discounted * signings AS with_discount",
    )
    return union_tables([count_deltas, joined_deltas])
