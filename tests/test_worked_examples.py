"""Tests that check reports against hand-calculated results for a small synthetic season."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from matricula.operators.history import with_validity_columns
from matricula.plans.master import marts
from matricula.queries import bachelor, master, quality
from matricula.sources import exports
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    to_multiset,
    make_export_df,
    get_final_plan,
    make_df,
)

PAID = "Оплачен"
UNPAID = "Не оплачен"

SEASON = {
    exports.BAK_APPLICATIONS: [
        "id code_applicant uniq_code program city priority",
        ("1", "S1", "11", "Право", "A", "1"),
        ("2", "S1", "11", "Право", "A", "2"),
        ("3", "S2", "22.0", "Право", "A", "1"),
        ("4", "S3", "0", "Право", None, "1"),
        ("5", None, "55", "Химия", "A", "1"),
    ],
    exports.BAK_SCORES: [
        "nomer code_applicant program city priority rank2 all_vi_passed",
        ("1", "S1", "Право", "A", "1", "200,01", "Да"),
        ("2", "S2", "Право", "A", "1", "200", "Да"),
        ("3", "S3", "Право", None, "1", None, None),
    ],
    exports.BAK_CONTRACTS: [
        "dogovor code_applicant program city priority payment_status total",
        ("D1", "S1", "Право", "A", "1", PAID, "100"),
        ("D2", "S1", "Право", "A", "2", PAID, None),
        ("D3", "S3", "Право", "A", "1", PAID, "50,50"),
        ("D4", "S3", "Право", None, "1", None, None),
        ("D5", None, "Право", "A", "1", PAID, "999"),
    ],
    exports.MAG_CONTRACTS: [
        "load_date contract_code applicant_code specialization payment_status is_active"
        " discount_percent semester_cost total_sum",
        (DAY1, "K1", "A1", "Финансы", UNPAID, "2", "10", "100", "400"),
        (DAY1, "K2", "A1", "Юриспруденция", None, "2", None, "50", None),
        (DAY1, "K3", "A2", "Финансы / Finance", PAID, "1", None, None, "300"),
        (DAY2, "K1", "A1", "Финансы", UNPAID, "2", "20", "100", "400"),
        (DAY2, "K2", "A1", "Юриспруденция", PAID, "2", None, "50", None),
        (DAY3, "K1", "A1", "Финансы", PAID, "2", "20", "100", "400"),
        (DAY3, "K2", "A1", "Юриспруденция", None, "2", None, "50", None),
        (DAY3, "K4", None, "Финансы", UNPAID, "2", None, "70", None),
    ],
    exports.MAG_SCHEDULES: [
        "schedule_code applicant_code",
        ("G1", "A1"),
        ("G2", "A1"),
        ("G3", "A2"),
        ("G4", "A9"),
    ],
    exports.MAG_PAYMENTS: [
        "load_date payment_id applicant_code contract_code_ref payment_amount deletion_mark"
        " payment_date",
        (DAY1, "1", "A1", "K1", "60", None, "01.06.2025"),
        (DAY2, "2", "A1", "K2", "50", "Нет", "03.06.2025"),
        (DAY2, "3", "A1", "K1", "40", "Да", None),
        (DAY3, "4", "A1", "K9", "-5", None, None),
        (DAY3, "5", "A1", None, None, None, None),
        (DAY3, "6", "A9", "K3", "7", None, None),
    ],
    exports.MAG_CRITERIA: ["program_name criteria_id"],
    exports.MAG_PLAN: [
        "load_date program_name budget_seats contract_seats",
        (DAY2, "Финансы (онлайн)", "5", "30"),
    ],
}
OUTLINE = ["Финансы", "Финансы (онлайн)", "Юриспруденцияа", "Юриспруденцияб", "ИТОГО"]

# For each query, the columns that exercise its business logic, followed by the expected rows.
EXPECTED = {
    bachelor.admission_funnel: [
        "program applied passed contracted paid",
        ("Право", 3, 2, 1, 1),
    ],
    bachelor.admission_stats: [
        "program city applicants contracts best_rank2 worst_rank2 avg_rank2",
        ("Право", "A", 2, 3, 200, Decimal("200.01"), Decimal("200.01")),
        ("Право", None, 1, 1, None, None, None),
        ("Химия", "A", 0, 0, None, None, None),
    ],
    bachelor.payment_summary: [
        "city payment_status contracts total_sum avg_sum",
        ("A", PAID, 3, 150.5, 75.25),
        (None, None, 1, None, None),
    ],
    bachelor.ranked_choices: [
        "person prog_p1 score_p1 pay_status_p1 prog_p2 score_p2",
        (11, "Право", Decimal("200.01"), PAID, "Право", None),
        (22, "Право", 200, None, None, None),
    ],
    master.admission_stats: [
        "program_name payment_status applicant_count contract_count total_revenue avg_discount"
        " total_semester_cost contract_seats",
        ("Финансы", PAID, 2, 2, 700, 20, 100, 30),
        ("Юриспруденция", None, 1, 1, 0, 0, 50, None),
    ],
    master.payment_view: [
        "payment_id program_name contract_status contract_discount load_date",
        ("1", "Финансы", PAID, 20, DAY1),
        ("2", "Юриспруденция", None, None, DAY2),
        ("3", "Финансы", PAID, 20, DAY2),
        ("4", None, None, None, DAY3),
        ("5", None, None, None, DAY3),
    ],
    master.schedule_summary: [
        "schedule_code payment_count total_paid last_payment_date",
        ("G1", 5, 145, date(2025, 6, 3)),
        ("G2", 5, 145, date(2025, 6, 3)),
        ("G3", 0, 0, date(1900, 1, 1)),
    ],
    master.contract_book_by_load: [
        "as_of program_name payment_status contracts applicants total_sum",
        *((day, "Финансы", UNPAID, 1, 1, 400) for day in (DAY1, DAY2)),
        *((day, "Финансы", PAID, 1, 1, 300) for day in (DAY1, DAY2)),
        *((day, "Юриспруденция", None, 1, 1, 0) for day in (DAY1, DAY3)),
        (DAY2, "Юриспруденция", PAID, 1, 1, 0),
        (DAY3, "Финансы", PAID, 2, 2, 700),
    ],
    master.payment_status_transitions: [
        "from_status to_status moves contracts avg_days max_days",
        (UNPAID, PAID, 1, 1, 2, 2),
        (None, PAID, 1, 1, 1, 1),
        (PAID, None, 1, 1, 1, 1),
    ],
    master.contract_payment_reconciliation: [
        "contract_code semester_cost payments paid balance state",
        ("K1", 100, 1, 60, 40, "underpaid"),
        ("K2", 50, 1, 50, 0, "settled"),
        ("K3", None, 1, 7, None, "no_cost"),
        ("K4", 70, 0, 0, 70, "unpaid"),
        ("K9", None, 1, -5, None, "no_contract"),
    ],
    master.revenue_counted_once: [
        "match_key reported counted_once overcount",
        ("финансы", 145, 55, 90),
        ("юриспруденция", 145, 50, 95),
    ],
    master.report_coverage_gaps: [
        "match_key problem outline_lines contracts signed suggestion",
        ("финансы", "repeated", 2, 3, 2, None),
        ("юриспруденция", "missing", 0, 1, 1, "юриспруденцияб"),
    ],
    master.staging_lost_changes: [
        "code kept_on latest_on kept_status latest_status kept_discount latest_discount",
        ("K1", DAY1, DAY3, UNPAID, PAID, 10, 20),
    ],
}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for export, (columns, *rows) in SEASON.items():
        export_df = make_export_df(
            spark, export, *(dict(zip(columns.split(), row)) for row in rows)
        )
        pq.write_table(export_df.toArrow(), folder / f"{export.name}.parquet")
    rows = [(n, str(n), label) for n, label in enumerate(OUTLINE)]
    outline_df = make_df(spark, exports.OUTLINE_SCHEMA, rows)
    pq.write_table(outline_df.toArrow(), folder / "report_outline.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_calculated_results(spark, season, query):
    columns, *expected_rows = EXPECTED[query]
    assert to_multiset(query(spark, season).select(*columns.split())) == to_multiset(
        expected_rows
    )


def test_backfill_uses_only_loads_up_to_each_report_date(spark, season):
    totals_df = master.report_backfill(spark, season).filter("label = 'ИТОГО'")
    metrics_df = totals_df.select(
        "report_date", "plan_seats", "signed", "signed_prev", "paid", "revenue"
    )
    assert to_multiset(metrics_df) == to_multiset(
        [(DAY1, 0, 2, 0, 2, 120), (DAY2, 60, 2, 2, 2, 300), (DAY3, 60, 4, 2, 2, 290)]
    )


@pytest.mark.parametrize(
    ("query", "table", "most_scans"),
    [
        (master.payment_view, "mag_contracts.parquet", 1),
        (master.applicant_summary, "mag_contracts.parquet", 1),
        (quality.layer_counts, "mag_contracts.parquet", 2),
        (bachelor.admission_stats, "bak_[a-z]+.parquet", 0),
        (bachelor.enriched_students, "", 7),
    ],
)
def test_queries_avoid_redundant_table_scans(
    spark, set_options, season, query, table, most_scans
):
    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(query(spark, season))
    assert len(re.findall(f"FileScan.*{table}", plan)) <= most_scans


def test_schedule_summary_uses_skew_join_without_forced_optimization(
    spark, set_options
):
    set_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    numeric_columns = "fact_schedule_id schedule_code owner payment_status discount_value payment_amount"
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS applicant_code",
        "current_date() AS payment_date",
        *(f"id AS {column}" for column in numeric_columns.split()),
    )
    applicants_df = skewed_df.selectExpr("applicant_code", "'' AS full_name").distinct()
    facts_df = with_validity_columns(skewed_df, DAY1)
    assert "skew=true" in get_final_plan(
        marts.schedule_summary(facts_df, facts_df, applicants_df)
    )
