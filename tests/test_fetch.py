"""Drop folder ingestion tests: synthetic folders, and the sample season vs. a brute-force reference."""

import os
import shutil
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matricula.operators.quality import DataQualityError
from matricula.plans.fetch import validate_files, fetch_folder
from matricula.plans.quarantine import quarantine_of
from matricula.plans.staging import StagingMode, stage_all, load_counts_to_df
from matricula.queries import loads, loads_sql, master_sql
from matricula.queries.season import SEASON_END, WEEK_BEFORE_END
from matricula.sources import drop_folder
from matricula.sources.exports import BAK_CONTRACTS, EXPORTS_BY_FEED
from tests import brute_force
from tests.support import (
    DAY1,
    DAY2,
    as_dict,
    to_multiset,
    make_corrupt_workbook,
    make_export_df,
    get_final_plan,
    run_sql,
    make_text_rows_xml,
    make_workbook,
)


def drop(folder, contents):
    """Write files into a folder with modification times increasing by one second."""
    for mtime, (name, content) in enumerate(contents.items(), start=1_750_000_000):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (mtime, mtime))
    return str(folder)


@pytest.fixture
def bachelor_folder(tmp_path):
    return drop(
        tmp_path / "приём 100%",
        {
            "dogovor_1.csv": "dogovor,total\nK1,100\n,5\n".encode("utf-8-sig"),
            "Договоры 2 (a+b).csv": "total;EGE;dogovor\n200;Я;K1\n007;Я;K2\n".encode(
                "cp1251"
            ),
            "dogovor_3.xlsx": make_workbook(
                make_text_rows_xml(["dogovor", "total"], ["K3", "300"])
            ),
            "dogovor_4.xlsx": make_workbook(make_text_rows_xml(["dogovor"], ["K4"]))[
                :200
            ],
            "dogovor 5.csv": "",
            "kriterii.csv": "сцеп,Критерий\n,\n,60\nS1,70\n",
            "notes.csv": "dogovor\nK6\n",
            "dogovor_old/dogovor.csv": "dogovor\nK7\n",
        },
    )


def test_stages_readable_bachelor_files_oldest_first(warehouse, bachelor_folder):
    report = fetch_folder(warehouse, "bak", bachelor_folder, DAY1, run=True)

    staged_df = warehouse.read("bak/stg_contracts")
    assert to_multiset(
        staged_df.select("dogovor", "total", "ege", "source_file", "load_date")
    ) == to_multiset(
        [
            ("K1", "100", None, "dogovor_1.csv", DAY1),
            ("K2", "007", "Я", "Договоры 2 (a+b).csv", DAY1),
            ("K3", "300", None, "dogovor_3.xlsx", DAY1),
        ]
    )
    assert to_multiset(report.counts) == to_multiset(
        [("bak_contracts", DAY1, 5, 1, 3, 1, 3), ("bak_criteria", DAY1, 2, 1, 1, 0, 1)]
    )
    assert (
        as_dict(report.files, "file_name", "missing")["kriterii.csv"]
        == "direction|program_name"
    )
    assert not warehouse.table("bak/stg_scores").exists()

    rerun_report = fetch_folder(warehouse, "bak", bachelor_folder, DAY2, run=True)
    assert rerun_report.counts.isEmpty()
    assert set(as_dict(rerun_report.files, "file_name", "readable")) == {
        "dogovor_4.xlsx",
        "dogovor 5.csv",
    }
    assert to_multiset(warehouse.read("bak/stg_contracts")) == to_multiset(staged_df)
    missing_key_df = quarantine_of(warehouse, "bak/stg_contracts").read()
    assert to_multiset(missing_key_df.select("total")) == to_multiset([("5",)])
    unreadable_df = quarantine_of(warehouse, "bak/files").read().select("file_name")
    assert to_multiset(unreadable_df) == to_multiset(
        [("dogovor_4.xlsx",), ("dogovor 5.csv",)]
    )


def test_fetch_defaults_to_dry_run(warehouse, bachelor_folder):
    counts_df = fetch_folder(warehouse, "bak", bachelor_folder, DAY1).counts
    assert as_dict(counts_df, "table_name", "inserted") == {
        "bak_contracts": 3,
        "bak_criteria": 1,
    }
    assert not os.path.exists(warehouse.root)


def test_strict_mode_fails_on_unreadable_file(spark, warehouse, bachelor_folder):
    with pytest.raises(DataQualityError, match="2 unreadable files"):
        fetch_folder(warehouse, "bak", bachelor_folder, DAY1, run=True, strict=True)
    assert not os.path.exists(warehouse.root)
    with pytest.raises(DataQualityError):
        validate_files(
            warehouse,
            drop_folder.read_drops(spark, bachelor_folder, "bak"),
            strict=True,
        )


def test_fetch_raises_on_missing_folder_but_accepts_empty_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        fetch_folder(warehouse, "bak", str(tmp_path / "nowhere"), DAY1)
    (tmp_path / "empty").mkdir()
    assert fetch_folder(
        warehouse, "mag", str(tmp_path / "empty"), DAY1
    ).counts.isEmpty()


def test_unreadable_master_file_blocks_only_remaining_files_in_its_folder(
    warehouse, tmp_path
):
    drop(
        tmp_path / "drops/north/mag",
        {
            "grafic_1.csv": "Код\nOLD\n",
            "grafic_2.csv": "",
            "dogovor.csv": "Код\nN1\n",
            "kvitanc.csv": "Номер\n1\n",
        },
    )
    drop(
        tmp_path / "drops/south/mag",
        {
            "dogovor_b.csv": "Код\nOLD\n",
            "dogovor_a.csv": "Код\nS1\n",
            "kvitanc.csv": "Номер\n2\n",
        },
    )
    report = fetch_folder(warehouse, "mag", f"{tmp_path}/drops/*/mag", DAY1, run=True)

    contracts_df = warehouse.read("mag/stg_contracts")
    assert to_multiset(contracts_df.select("contract_code")) == to_multiset(
        [("N1",), ("S1",)]
    )
    assert to_multiset(
        warehouse.read("mag/stg_payments").select("payment_id")
    ) == to_multiset([("2",)])
    assert not warehouse.table("mag/stg_schedules").exists()
    blocked_files = as_dict(
        report.files.filter("NOT loaded"), "file_name", "stopped_by"
    )
    assert blocked_files == {
        "grafic_2.csv": "grafic_2.csv",
        "kvitanc.csv": "grafic_2.csv",
    }


@pytest.mark.parametrize("records", [45_000, 205_000])
def test_large_file_is_fully_decoded_in_bounded_chunks(spark, tmp_path, records):
    lines = "".join(f"{number}\n" for number in range(1, records + 1))
    folder = drop(tmp_path, {"dogovor.csv": f"dogovor\n{lines}last\r"})
    chunks_df = drop_folder.decode(drop_folder.read_drops(spark, folder, "bak"))
    assert chunks_df.selectExpr("max(size(records))").first()[0] == 1_000
    mismatched_value = F.expr("nullif(value, string(record_no))")
    counts_df = drop_folder.cells(chunks_df).groupBy(mismatched_value).count()
    assert to_multiset(counts_df) == to_multiset([(None, records), ("last\r", 1)])


def test_loads_files_exceeding_spark_size_limits(warehouse, set_options, tmp_path):
    limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    set_options(dict.fromkeys(limit_keys, "20000"))
    cells = {f"{n}": f'Я,"{n}"\r\n\nx\ry' for n in range(2500)}

    def make_csv(prefix):
        lines = (
            f'{prefix}{n},"{cell.replace('"', '""')}"\r\n' for n, cell in cells.items()
        )
        return "dogovor,total\n" + "".join(lines)

    contents = {
        "dogovor [a]+.csv": make_csv("A").encode("utf-8-sig"),
        "dogovor {б}.csv": make_csv("B").encode("cp1251"),
        "dogovor_open_quote.csv": make_csv("C") + '"',
        "dogovor_large.xlsx": make_workbook(
            make_text_rows_xml(*zip(cells)), compression=zipfile.ZIP_STORED
        ),
        "dogovor_lzma.xlsx": make_corrupt_workbook(zipfile.ZIP_LZMA),
    }
    report = fetch_folder(
        warehouse, "bak", drop(tmp_path / "in 100%", contents), DAY1, run=True
    )

    staged_df = warehouse.read("bak/stg_contracts").select("dogovor", "total", "row_id")
    assert to_multiset(staged_df) == to_multiset(
        (p + n, cell, int(n) + 1) for p in "AB" for n, cell in cells.items()
    )
    record_counts = as_dict(report.files, "file_name", "records")
    assert record_counts == dict(zip(contents, [2500, 2500, None, 2499, None]))


def test_reads_only_latest_master_file(spark, tmp_path):
    folder = drop(
        tmp_path, {"dogovor_old.csv": "Код\nOLD\n", "dogovor_new.csv": "Код\nNEW\n"}
    )
    selected_df = drop_folder.select_files_to_load(
        drop_folder.read_drops(spark, folder, "mag"), "mag"
    )
    assert "content" not in get_final_plan(selected_df)
    assert to_multiset(
        drop_folder.decode(selected_df).select("file_name")
    ) == to_multiset([("dogovor_new.csv",)])


@pytest.mark.parametrize(
    ("pattern", "offices"),
    [
        ("*/bak", "north|south|a.b 1%"),
        ("{north,west}/b?k", "north"),
        ("[!n]*/bak/", "south|a.b 1%"),
        ("a.b 1%/bak", "a.b 1%"),
    ],
)
def test_file_listing_runs_on_executors(spark, tmp_path, pattern, offices):
    for office in ("north", "south", "a.b 1%"):
        drop(
            tmp_path / office,
            {"bak/a.csv": "", "bak/old/b.csv": "xy", "bak/.c": "", "d/e": "z"},
        )
    files_df = drop_folder.read_drops(spark, f"{tmp_path}/{pattern}", "bak")
    assert not files_df.inputFiles() and "LocalTableScan" not in get_final_plan(
        files_df
    )
    assert to_multiset(
        files_df.selectExpr("folder", "file_name", "length", "bigint(modified_at)")
    ) == to_multiset(
        (f"file:{tmp_path}/{office}/bak", *file)
        for office in offices.split("|")
        for file in [("a.csv", 0, 1_750_000_000), ("old/b.csv", 2, 1_750_000_001)]
    )


@pytest.mark.parametrize(
    ("mode", "totals", "counts"),
    [
        (StagingMode.APPEND, {"K1": "1", "K2": "1", "K3": "2"}, (4, 1, 1, 2, 3)),
        (StagingMode.LATEST, {"K1": "1", "K2": "2", "K3": "3"}, (4, 1, 2, 1, 3)),
        (StagingMode.REPLACE, {"K2": "2", "K3": "2"}, (4, 1, 2, 1, 2)),
    ],
)
def test_staging_modes(spark, warehouse, mode, totals, counts):
    def stage_batch(load_date, *pairs):
        rows = (
            {"dogovor": key, "total": total, "load_date": load_date}
            for key, total in pairs
        )
        batches = {BAK_CONTRACTS: make_export_df(spark, BAK_CONTRACTS, *rows)}
        return load_counts_to_df(
            spark, stage_all(warehouse, batches, mode, counted=[load_date])
        )

    stage_batch(DAY1, ("K1", "1"), ("K2", "1"))
    counts_df = stage_batch(DAY2, ("K2", "2"), ("K3", "2"), ("K3", "3"), (None, "4"))
    assert as_dict(warehouse.read("bak/stg_contracts"), "dogovor", "total") == totals
    assert to_multiset(counts_df) == to_multiset([("bak_contracts", DAY2, *counts)])


def test_staging_counts_are_collected_during_write(spark, warehouse, monkeypatch):
    def stage_batch(load_date, *keys):
        df = make_export_df(
            spark,
            BAK_CONTRACTS,
            *({"dogovor": k, "load_date": load_date} for k in keys),
        )
        return stage_all(warehouse, {BAK_CONTRACTS: df}, counted=[load_date])

    monkeypatch.delattr(type(spark.range(0)), "count")
    assert stage_batch(DAY1) == []
    assert stage_batch(DAY1, "K1", "K2") == [("bak_contracts", DAY1, 2, 0, 2, 0, 2)]
    assert stage_batch(DAY2, "K2", None) == [("bak_contracts", DAY2, 2, 1, 0, 1, 2)]
    assert stage_batch(DAY2) == []


@pytest.fixture(scope="module")
def dropped(sample_season):
    return brute_force.read_files(sample_season)


def test_nightly_run_matches_reference_load(spark, sample_season, dropped, tmp_path):
    shutil.copy(f"{sample_season}/report_outline.parquet", tmp_path)
    for feed, exports in EXPORTS_BY_FEED.items():
        staged = brute_force.get_first_records(dropped, feed)
        for export in exports:
            df = make_export_df(
                spark, export, *(r for f, _, r in staged if f["export"] is export)
            )
            pq.write_table(df.toArrow(), tmp_path / f"{export.name}.parquet")

    sql_by_feed = {"bak": loads_sql.BACHELOR_LOAD, "mag": loads_sql.MASTER_LOAD}
    expected = [
        (f, *row) for f, sql in sql_by_feed.items() for row in run_sql(tmp_path, sql)[1]
    ]
    assert to_multiset(loads.night_run(spark, sample_season)) == to_multiset(expected)


def test_reports_match_staged_data_across_two_nightly_runs(
    spark, sample_season, dropped, tmp_path
):
    shutil.copy(f"{sample_season}/report_outline.parquet", tmp_path)
    first_run_files = [
        file for file in dropped if file["modified_at"].date() <= WEEK_BEFORE_END
    ]
    staged = [
        (file["export"], record | {"load_date": load_date})
        for load_date, files in (
            (WEEK_BEFORE_END, first_run_files),
            (SEASON_END, dropped),
        )
        for file, _, record in brute_force.get_first_records(files, "mag")
    ]
    for export in EXPORTS_BY_FEED["mag"]:
        df = make_export_df(
            spark, export, *(record for source, record in staged if source is export)
        )
        pq.write_table(df.toArrow(), tmp_path / f"{export.name}.parquet")

    report_rows = loads.delivered_reports(spark, sample_season).collect()
    first, second = (
        [r for r in report_rows if r[0] == day] for day in (WEEK_BEFORE_END, SEASON_END)
    )
    assert to_multiset(row[1:] for row in second) == to_multiset(
        run_sql(tmp_path, master_sql.REPORT_EXPORT)[1]
    )
    assert [row.signed_prev for row in first] == [0] * len(second)
