"""Admission season trends derived from the contract history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.history import build_history
from matricula.operators.running import intervals_to_deltas, totals_as_of
from matricula.plans.master.measures import sum_amount


def contract_totals_as_of(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return contract, applicant and amount totals per program and status as of each of `days`.

    Uses running totals to avoid exploding versions by date. Each version is added when it opens and
    subtracted when it closes. An applicant is counted while they have a contract in the group.
    """
    group_cols = ["program_name", "payment_status"]
    applicant_deltas = (
        intervals_to_deltas(history)
        .groupBy(*group_cols, "applicant_code", "day")
        .agg(
            F.sum("sign").alias("contracts"),
            sum_amount("total_sum * sign").alias("total_sum"),
        )
    )
    running_count = F.sum("contracts").over(
        Window.partitionBy(*group_cols, "applicant_code").orderBy("day")
    )
    deltas = applicant_deltas.withColumn("held", running_count).selectExpr(
        "*", "int(held > 0) - int(held - contracts > 0) AS applicants"
    )
    totals = totals_as_of(
        deltas, group_cols, ["contracts", "applicants", "total_sum"], days
    )
    return totals.filter("contracts > 0")


def status_transitions(history: DataFrame) -> DataFrame:
    """Count payment status transitions and summarize the days spent in the previous status."""
    key = "ods_contract_code"
    status_intervals = build_history(history, key, ["payment_status"], day="valid_from")
    next_status = F.lead("payment_status").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return (
        status_intervals.withColumn("to_status", next_status)
        .filter("NOT is_current")
        .withColumn("days", F.datediff("valid_to", "valid_from"))
        .groupBy(F.col("payment_status").alias("from_status"), "to_status")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(key).alias("contracts"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )
