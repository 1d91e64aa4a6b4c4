"""Test the daily master report and student mart using synthetic data and hand-computed results."""

from pathlib import Path

import pytest

from matricula.operators.history import with_validity_columns
from matricula.plans.bachelor import dimensions, marts
from matricula.plans.bachelor import typed as bachelor
from matricula.plans.master import dimensions as master_dimensions
from matricula.plans.master import facts, report, typed
from matricula.plans.master.marts import applicant_summary
from matricula.plans.master.report_export import (
    export_report,
    find_latest_export,
    read_report_export,
)
from matricula.sources.exports import OUTLINE_SCHEMA
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    NO_BREAK_SPACE,
    as_dict,
    to_multiset,
    make_export_df,
    make_df,
)

LABELS = [
    "Очное обучение",
    "Направление подготовки 38.04.01",
    "Финансы",
    'Аудит, "вечерний" (онлайн)',
    " ",
    "Очно-заочное обучение",
    "Направление подготовки 40.04.01",
    "Право / Law",
    "ИТОГО",
]


def current(spark, table, columns, *rows):
    records = (dict(zip(columns.split(), row)) for row in rows)
    return table.current(make_export_df(spark, table.export, *records))


@pytest.fixture(scope="module")
def tables(spark):
    return typed.TypedFrames(
        current(
            spark,
            typed.CONTRACTS,
            "contract_code applicant_code specialization is_active payment_status payment_method",
            ("K1", "A1", "Финансы", "2", "Оплачен", "Кредит"),
            ("K2", "A1", "Финансы / Finance", "2", "Не оплачен", None),
            ("K3", "A2", "Право", "1", "Оплачен", "Материнский капитал"),
            ("K4", "A3", "Право", "2", None, "материнский капитал"),
        ),
        current(
            spark,
            typed.SCHEDULES,
            "schedule_code applicant_code reg_number discount_percent",
            ("S1", "A1", "A1", "10"),
            ("S2", "A3", None, "25"),
        ),
        current(
            spark,
            typed.PAYMENTS,
            "payment_id applicant_code payment_amount deletion_mark",
            ("1", "A1", "100", None),
            ("2", "A1", "50", "Да"),
            ("3", "A2", "70", None),
        ),
        current(
            spark,
            typed.CRITERIA,
            "program_name criteria_id",
            ("Финансы", "60"),
            ("Финансы", "70"),
        ),
        current(
            spark,
            typed.PLAN,
            "program_name contract_seats",
            ("38.04.01 Финансы", "30"),
            ("Финансы (онлайн)", "40"),
            ("Право", "10"),
        ),
    )


@pytest.fixture(scope="module")
def outline(spark):
    return make_df(
        spark,
        OUTLINE_SCHEMA,
        [(n, str(n + 5), label) for n, label in enumerate(LABELS)],
    )


def test_report_compares_with_latest_prior_snapshot(warehouse, tables, outline):
    initial_tables = tables._replace(contracts=tables.contracts.filter("code = 'K1'"))
    report.write_daily_report(warehouse, initial_tables, outline, DAY1)
    report.write_daily_report(warehouse, tables, outline, DAY3)
    assert report.write_daily_report(warehouse, tables, outline, DAY2) == 8

    assert to_multiset(report.read_snapshot(warehouse, DAY2)) == to_multiset(
        [
            (1, LABELS[0], 40, None, 2, 1, 1, 1, 300, 1, 0, 2),
            (2, LABELS[1], 40, None, 2, 1, 1, 1, 300, 1, 0, 2),
            (3, LABELS[2], 40, 70, 2, 1, 1, 1, 300, 1, 0, 2),
            (4, LABELS[3], 0, None, 0, 0, 0, 0, 0, 0, 0, 0),
            (5, LABELS[5], 10, None, 1, 0, 1, 1, 0, 0, 1, 0),
            (6, LABELS[6], 10, None, 1, 0, 1, 1, 0, 0, 1, 0),
            (7, LABELS[7], 10, None, 1, 0, 1, 1, 0, 0, 1, 0),
            (8, LABELS[8], 50, None, 3, 1, 2, 2, 300, 1, 1, 2),
        ]
    )


def test_rerun_overwrites_same_day_snapshot_even_when_empty(
    warehouse, tables, outline, tmp_path
):
    for day, outline_df in [(DAY1, outline), (DAY2, outline), (DAY2, outline.limit(0))]:
        report.write_daily_report(warehouse, tables, outline_df, day)
    assert to_multiset(warehouse.read(report.REPORT_TABLE).select("report_date")) == {
        (DAY1,): 8
    }
    assert export_report(warehouse, DAY2, str(tmp_path / "out")) is None
    assert not (tmp_path / "out").exists()


def test_export_writes_single_sorted_file_without_overwriting(
    warehouse, tables, outline, tmp_path
):
    report.write_daily_report(warehouse, tables, outline, DAY1)
    first_path, second_path = (
        Path(export_report(warehouse, DAY1, str(tmp_path))) for _ in range(2)
    )

    assert first_path.name == "master_report_2025-07-01.csv"
    assert second_path.name == "master_report_2025-07-01_2.csv"
    assert find_latest_export(warehouse.spark, str(tmp_path), DAY1) == str(second_path)
    assert find_latest_export(warehouse.spark, str(tmp_path), DAY2) is None
    assert first_path.read_text(encoding="utf-8").splitlines()[:5] == [
        "1,2,3,4,5,6,7,8,9,11,12,14,row_class",
        "1,Очное обучение,40,,2,0,2,1,300.0000,1,0,2,top",
        "2,Направление подготовки 38.04.01,40,,2,0,2,1,300.0000,1,0,2,direction",
        "3,Финансы,40,70,2,0,2,1,300.0000,1,0,2,detail",
        '4,"Аудит, ""вечерний"" (онлайн)",0,,0,0,0,0,0.0000,0,0,0,detail',
    ]

    first_path.write_bytes(first_path.read_bytes().replace(b"300.0000", b"301.0000"))
    assert read_report_export(warehouse.spark, str(first_path)).first().revenue == 301


def test_spreadsheet_edited_export_is_read_in_row_order(spark, tmp_path):
    path = tmp_path / "edited.csv"
    lines = [",note,,,nan", f"10.,b,,,1{NO_BREAK_SPACE}200", "9,a,,,-1 000"]
    header = "1,2,3,4,5,6,7,8,9,11,12,14,row_class"
    path.write_text(
        "\n".join([header, *(line + "," * 8 for line in lines)]), encoding="utf-8"
    )
    rows = read_report_export(spark, str(path)).select("row_no", "signed").collect()
    assert list(map(tuple, rows)) == [(9, -1000), (10, 1200), (None, None)]


@pytest.mark.parametrize(("count_once", "paid"), [(False, 300), (True, 150)])
def test_total_paid_counts_payments_per_contract_version_unless_count_once(
    tables, count_once, paid
):
    members_df = master_dimensions.applicants(tables.contracts)
    applicants_df = master_dimensions.APPLICANTS.numbered(members_df)
    contracts_df = facts.CONTRACTS.history(facts.contract_offers(tables.contracts))
    summary_df = applicant_summary(
        applicants_df,
        contracts_df,
        with_validity_columns(tables.payments, DAY1),
        count_once,
    )
    assert as_dict(summary_df, "applicant_code", "total_paid") == {
        "A1": paid,
        "A2": 70,
        "A3": 0,
    }


def test_student_mart_pivots_choices_by_priority(spark):
    choice_columns = "code_applicant uniq_code priority city program"
    choices = [("1", "A", "Z"), ("1", "B", "Y"), ("2", "A", "X"), ("21", "A", "W")]
    applications = [(str(n), "S1", "55", *choice) for n, choice in enumerate(choices)]
    alternate_code_row = ("9", "S2", "55.0", "3", "A", "V")
    records = bachelor.Records(
        current(
            spark,
            bachelor.APPLICATIONS,
            f"id {choice_columns}",
            *applications,
            alternate_code_row,
        ),
        current(
            spark,
            bachelor.SCORES,
            "nomer code_applicant priority city program rank2",
            ("N", "S1", "2", "A", "X", "250"),
        ),
        current(
            spark,
            bachelor.CONTRACTS,
            f"dogovor {choice_columns} payment_status",
            ("D", "S1", "55", "2", "A", "X", "Оплачен"),
        ),
    )
    versioned_records = bachelor.Records(
        *(with_validity_columns(df, DAY1) for df in records)
    )
    (student,) = marts.enriched_students(
        versioned_records, dimensions.applicants(records)
    ).collect()

    assert (len(student), student.id_application) == (118, "00-000000002")
    assert {
        column: value for column, value in list(student.asDict().items())[18:] if value
    } == {
        "city_p1": "B",
        "prog_p1": "Z",
        "city_p2": "A",
        "prog_p2": "X",
        "score_p2": 250,
        "pay_status_p2": "Оплачен",
        "city_p3": "A",
        "prog_p3": "V",
    }
