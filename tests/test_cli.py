"""Tests for the CLI, using synthetic drop folders."""

import os

import pytest

from matricula.cli import main


def test_two_nightly_runs_from_ingestion_to_report_export(spark, tmp_path, capsys):
    def run_cli(*arguments):
        exit_code = main(
            ["--warehouse", str(tmp_path / "warehouse"), *map(str, arguments)]
        )
        return exit_code, capsys.readouterr().out

    def write_file(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")

    header = "Код;Регистрационный номер;Конкурсная группа;Активен;Статус оплаты\n"
    write_file("outline.csv", "row_num,label\n1,Право\n2,ИТОГО\n")
    write_file("mag/dogovor.csv", f"{header}K1;A1;Право / Law;1;Не оплачен\n")
    nightly_args = (
        "night",
        "--mag",
        tmp_path / "mag",
        "--staging",
        "latest",
        "--retry-delay",
        0,
    )

    assert "mag_contracts" in run_cli("fetch", "mag", tmp_path / "mag")[1]
    assert not os.path.exists(tmp_path / "warehouse")
    exit_code, stdout = run_cli(
        *nightly_args, "--date", "2025-07-01", "--run", "--run-id", "first"
    )
    assert (exit_code, "mag mart mart: failed" in stdout) == (1, True)

    run_cli("outline", tmp_path / "outline.csv", "--run")
    exit_code, stdout = run_cli(
        *nightly_args, "--date", "2025-07-01", "--run", "--run-id", "first"
    )
    assert (exit_code, stdout.count("skipped")) == (0, 5)

    write_file("mag/dogovor.csv", f"{header}K1;A1;Право / Law;2;Оплачен\n")
    write_file("mag/kvitanc.csv", "Номер;Регистрационный номер;Сумма\n1;A1;1 000,50\n")
    publish_args = (
        "--date",
        "2025-07-02",
        "--outbox",
        tmp_path / "sent",
        "--database",
        "shared",
    )
    assert "daily_report" in run_cli("load", "mag", *publish_args)[1]
    assert not os.path.exists(tmp_path / "sent") and not spark.catalog.databaseExists(
        "shared"
    )
    assert run_cli(*nightly_args, *publish_args, "--run")[0] == 0
    assert os.path.exists(tmp_path / "sent/master_report_2025-07-02.csv")
    assert spark.newSession().table("shared.v_mag_contract_history").count() == 2
    assert spark.newSession().table("shared.v_mag_schedule_summary").isEmpty()

    assert (
        run_cli("view", "v_mag_contract_history", tmp_path / "all", "--format", "csv")[
            0
        ]
        == 0
    )
    assert spark.read.csv(str(tmp_path / "all"), header=True).count() == 2
    assert (
        run_cli("sql", "SELECT * FROM range(999)", "--out", tmp_path / "rows")[0] == 0
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 999

    assert (
        "|2 "
        in run_cli("sql", "SELECT max(version_num) FROM v_mag_contract_history")[1]
    )
    assert run_cli("audit", "mag")[0] == 0
    _, report_path = run_cli("export", tmp_path / "outbox", "--date", "2025-07-02")
    with open(report_path.strip(), encoding="utf-8") as report_file:
        assert report_file.readlines()[-1] == "2,ИТОГО,0,,1,0,1,1,1000.5000,0,0,0,top\n"


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("fetch bak nowhere", "No drop folder at nowhere"),
        ("view v_lunch out", "Unknown view 'v_lunch'"),
        ("night --run", "Name the drop folders"),
        ("load bak --stop-after lunch", "Unknown step 'lunch'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    assert main(["--warehouse", str(tmp_path), *arguments.split()]) == 1
    assert capsys.readouterr().err.startswith(f"matricula: {message}")


@pytest.mark.parametrize("count", [0, 1, 700])
def test_sql_command_prints_all_rows_in_order(spark, tmp_path, capsys, count):
    query = (
        f"SELECT id, 'a\\nb' AS note, NULL AS gap FROM range({count}) ORDER BY id DESC"
    )
    assert main(["--warehouse", str(tmp_path), "sql", query]) == 0
    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert lines[0] == "|id|note|gap|"
    expected = [f"|{row_id}|a\\nb|NULL|" for row_id in reversed(range(count))]
    assert [line for line in lines if line[1:2].isdigit()] == expected
