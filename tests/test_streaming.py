"""Tests that streaming results match batch results despite out-of-order data, crashes and replays."""

import os
import random
import time
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matricula.plans.fetch import fetch_folder, read_staged_records
from matricula.plans.master import typed
from matricula.plans.master.measures import CONTRACT_FLAGS, select_contract_flags
from matricula.plans.quarantine import quarantine_of
from matricula.queries import master_sql
from matricula.sources.drop_folder import FILES_SCHEMA
from matricula.sources.exports import MAG_CONTRACTS, MAG_PAYMENTS
from matricula.sources.warehouse import Table, Warehouse
from matricula.streaming import contracts, payments
from matricula.streaming.folder_staging import (
    load_dropped_files,
    stage_directories,
    stage_dropped_files,
)
from matricula.streaming.runner import read_landing_stream
from tests import brute_force
from tests.support import (
    DAY1,
    DAY2,
    assert_equals_sql,
    to_multiset,
    make_export_df,
    temporarily_corrupt,
)

SCHEMAS = {
    "mag_contracts": MAG_CONTRACTS.schema,
    "mag_payments": MAG_PAYMENTS.schema,
    "drop_files": FILES_SCHEMA,
}


@pytest.fixture
def stream_season(spark, warehouse, tmp_path, monkeypatch):
    """Run a job on three batches of randomly ordered rows, crashing after a write in the second."""

    def run_stream(job, season, *table_names):
        tables = {
            name: pq.read_table(f"{season}/{name}.parquet") for name in table_names
        }

        def run_batch(batch_index):
            for name, table in tables.items():
                order = random.Random(name).sample(range(len(table)), len(table))
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(order[batch_index::3]),
                    tmp_path / name / f"{batch_index}.parquet",
                )
            job(
                warehouse,
                *(
                    read_landing_stream(spark, str(tmp_path / n), SCHEMAS[n], 1)
                    for n in table_names
                ),
            )

        def upsert_and_crash(*args, original_upsert=Table.upsert, **kwargs):
            original_upsert(*args, **kwargs)
            raise OSError("cluster lost")

        run_batch(0)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Table, "upsert", upsert_and_crash)
            run_batch(1)
        run_batch(2)

    return run_stream


def collect_in_arrival_order(df):
    return sorted(df.collect(), key=lambda row: (row.load_date, row.row_id))


def test_keeps_latest_row_per_payment(spark, warehouse, stream_season, messy_season):
    stream_season(payments.maintain_payments, messy_season, "mag_payments")
    rows = collect_in_arrival_order(
        typed.PAYMENTS.clean(MAG_PAYMENTS.read(spark, messy_season))
    )
    latest_by_id = {row.payment_id: row for row in rows if row.payment_id is not None}

    assert to_multiset(warehouse.read(payments.PAYMENTS_TABLE)) == to_multiset(
        latest_by_id.values()
    )
    quarantined = quarantine_of(warehouse, typed.PAYMENTS.table).read().collect()
    assert {row.row_id for row in quarantined} == {
        row.row_id for row in rows if row.payment_id is None
    }


def test_streaming_history_matches_batch_history(
    warehouse, stream_season, messy_season
):
    stream_season(contracts.maintain_history, messy_season, "mag_contracts")
    history_df = warehouse.read(contracts.HISTORY_TABLE)
    assert_equals_sql(history_df, messy_season, master_sql.CONTRACT_VERSIONS)


def test_late_arriving_row_can_remove_versions(spark, warehouse, tmp_path):
    def run_batch(*rows):
        defaults = {
            "applicant_code": "A1",
            "specialization": "Право",
            "payment_status": "waiting",
        }
        batch_df = make_export_df(
            spark, MAG_CONTRACTS, *(defaults | row for row in rows)
        )
        batch_df.write.parquet(str(tmp_path / "landing"), mode="append")
        stream_df = read_landing_stream(
            spark, str(tmp_path / "landing"), MAG_CONTRACTS.schema
        )
        contracts.maintain_history(warehouse, stream_df)
        history_df = warehouse.read(contracts.HISTORY_TABLE)
        return to_multiset(
            history_df.select("ods_contract_code", "valid_from", "valid_to")
        )

    assert run_batch(
        {"contract_code": "K1", "row_id": 10},
        {
            "contract_code": "K1",
            "row_id": 11,
            "load_date": DAY2,
            "payment_status": "paid",
        },
        {"contract_code": "K2", "row_id": 12},
    ) == to_multiset([("K1", DAY1, DAY2), ("K1", DAY2, None), ("K2", DAY1, None)])
    assert run_batch(
        {"contract_code": "K1", "row_id": 1, "load_date": DAY2},
        {"contract_code": "K2", "row_id": 2, "applicant_code": None},
    ) == to_multiset([("K1", DAY1, None)])


def test_counts_reflect_latest_row_per_contract(
    spark, warehouse, stream_season, messy_season
):
    stream_season(contracts.maintain_program_counts, messy_season, "mag_contracts")
    contracts_df = typed.CONTRACTS.clean(
        MAG_CONTRACTS.read(spark, messy_season)
    ).dropna(subset="code")
    counts = {}
    for row in {
        r.code: r
        for r in collect_in_arrival_order(
            select_contract_flags(contracts_df, "code", "load_date", "row_id")
        )
    }.values():
        flags = {flag: row[flag] for flag in CONTRACT_FLAGS}
        counts.setdefault(row.match_key, Counter()).update(contracts=1, **flags)

    expected = [(key, *counter.values()) for key, counter in counts.items()]
    assert to_multiset(warehouse.read(contracts.COUNTS_TABLE)) == to_multiset(expected)


def test_payments_are_buffered_until_applicant_arrives(
    spark, warehouse, stream_season, sample_season
):
    stream_season(
        payments.match_payments, sample_season, "mag_payments", "mag_contracts"
    )
    contract_rows = typed.CONTRACTS.clean(MAG_CONTRACTS.read(spark, sample_season))
    contract_rows = collect_in_arrival_order(
        contract_rows.dropna(subset=["code", "applicant_code"])
    )
    first_seen = {row.applicant_code: row.load_date for row in reversed(contract_rows)}
    payments_df = typed.PAYMENTS.clean(MAG_PAYMENTS.read(spark, sample_season))
    payments_df = payments_df.dropna(subset="payment_id")

    expected = []
    for row in {
        r.payment_id: r for r in reversed(collect_in_arrival_order(payments_df))
    }.values():
        state = ("rejected" if row.applicant_code is None else "waiting", None, None)
        if row.applicant_code in first_seen:
            released_on = max(row.load_date, first_seen[row.applicant_code])
            state = ("released", released_on, (released_on - row.load_date).days)
        payment = (
            row.payment_id,
            row.applicant_code,
            row.payment_amount,
            row.load_date,
        )
        expected.append(payment + state)
    assert {row[4] for row in expected} == {"released", "waiting", "rejected"}
    assert to_multiset(
        warehouse.read(payments.MATCHING_TABLE).drop("row_id")
    ) == to_multiset(expected)


def test_streaming_file_staging_matches_batch_fetch(
    warehouse, stream_season, sample_season
):
    stream_season(partial(stage_dropped_files, day=DAY1), sample_season, "drop_files")
    files = brute_force.read_files(sample_season)

    expected = brute_force.expected_staged_records(files, "bak", DAY1)
    assert to_multiset(read_staged_records(warehouse, "bak")) == to_multiset(expected)
    routed_files = [file for file in files if file["feed"] == "bak" and file["export"]]
    invalid_ids = [(file["file_id"],) for file in routed_files if not file["lines"]]
    assert to_multiset(
        quarantine_of(warehouse, "bak/files").read().select("file_id")
    ) == to_multiset(invalid_ids)


def test_daily_files_are_streamed_into_fact_table(spark, warehouse, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    for day, records in [(DAY1, "K1,A1,Право\n"), (DAY2, "K1,A9,Право\nK2,A2,Право\n")]:
        content = f"dogovor,code_applicant,program\n{records}"
        (folder / f"dogovor {day}.csv").write_text(content, encoding="utf-8")
        load_dropped_files(warehouse, str(folder), day).raise_on_failure()

    fact_df = warehouse.read("bak/fact_contracts")
    versions_df = fact_df.select("dogovor", "code_applicant", "valid_from")
    assert to_multiset(versions_df) == to_multiset(
        [("K1", "A1", DAY1), ("K2", "A2", DAY2)]
    )


def backdate_file(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def test_late_arriving_old_and_empty_files_match_batch_fetch(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "drops"
    folder.mkdir()
    (folder / "dogovor_new.csv").write_text("dogovor,total\nK1,new\n")
    stage_directories(warehouse, str(folder), DAY1)
    (folder / "dogovor_old.csv").write_text("dogovor,total\nK1,old\nK2,old\n")
    backdate_file(folder / "dogovor_old.csv", 30)
    (folder / "dogovor_empty.csv").touch()
    stage_directories(warehouse, str(folder), DAY1)

    batch_warehouse = Warehouse.temporary(spark)
    fetch_folder(batch_warehouse, "bak", str(folder), DAY1, run=True)
    assert to_multiset(read_staged_records(warehouse, "bak")) == to_multiset(
        read_staged_records(batch_warehouse, "bak")
    )
    assert to_multiset(warehouse.read("bak/stg_contracts").select("total")) == {
        ("old",): 2
    }
    quarantined_df = (
        quarantine_of(warehouse, "bak/files").read().select("file_name", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("dogovor_empty.csv", "no header")]
    )


def test_landing_stream_reads_files_regardless_of_age(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    for age in (0, 30):
        path = tmp_path / "landing" / f"{age}.parquet"
        pq.write_table(
            make_export_df(spark, MAG_PAYMENTS, {"payment_id": str(age)}).toArrow(),
            path,
        )
        backdate_file(path, age)
        stream_df = read_landing_stream(spark, str(path.parent), MAG_PAYMENTS.schema)
        payments.maintain_payments(warehouse, stream_df)
    assert to_multiset(
        warehouse.read(payments.PAYMENTS_TABLE).select("payment_id")
    ) == to_multiset([(0,), (30,)])


def test_counts_recover_from_crash_between_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_batch(*programs):
        rows = (
            {"contract_code": "K1", "specialization": p, "load_date": d}
            for p, d in programs
        )
        make_export_df(spark, MAG_CONTRACTS, *rows).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = read_landing_stream(spark, f"{tmp_path}/in", MAG_CONTRACTS.schema)
        contracts.maintain_program_counts(warehouse, stream_df)

    run_batch(("a", DAY1))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.delattr(Table, "upsert")
        run_batch(("b", DAY2))
    run_batch()
    assert to_multiset(warehouse.read(contracts.COUNTS_TABLE)) == to_multiset(
        [("b", 1, 0, 0, 0, 0)]
    )


def test_late_arriving_row_is_deduplicated_without_reading_stored_payments(
    spark, warehouse, tmp_path
):
    def run_batch(day, amount, *payment_ids):
        rows = (
            {"payment_id": n, "payment_amount": amount, "load_date": day}
            for n in payment_ids
        )
        make_export_df(spark, MAG_PAYMENTS, *rows).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = read_landing_stream(spark, f"{tmp_path}/in", MAG_PAYMENTS.schema)
        payments.maintain_payments(warehouse, stream_df)

    run_batch(DAY2, "20", "1", "2")
    with temporarily_corrupt(
        Path(warehouse.table(payments.PAYMENTS_TABLE).path).rglob("*.parquet")
    ):
        run_batch(DAY1, "10", "02", "3")
    stored_df = warehouse.read(payments.PAYMENTS_TABLE).select(
        "payment_id", "payment_amount"
    )
    assert to_multiset(stored_df) == to_multiset([(1, 20), (2, 20), (3, 10)])


def list_other_bucket_files(warehouse, table_name, key):
    key_bucket = warehouse.spark.sql(
        f"SELECT pmod(hash('{key}'), {warehouse.buckets})"
    ).first()[0]
    files = Path(warehouse.table(table_name).path).rglob("*.parquet")
    return [file for file in files if f"key_hash={key_bucket}" not in file.parts]


def test_file_staging_prunes_partitions_by_key(warehouse, tmp_path):
    def write_contracts(name, total, *contract_ids):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            "dogovor,total" + "".join(f"\nK{n},{total}" for n in contract_ids)
        )
        return str((tmp_path / name).parent)

    stage_directories(
        warehouse, write_contracts("streamed/dogovor_1.csv", "new", *range(20)), DAY1
    )
    with temporarily_corrupt(
        list_other_bucket_files(warehouse, "bak/stg_contracts", "K7")
    ):
        folder = write_contracts("streamed/dogovor_2.csv", "old", 7)
        backdate_file(f"{folder}/dogovor_2.csv", 30)
        stage_directories(warehouse, folder, DAY1)
    folder = write_contracts("fetched/dogovor.csv", "fetched", 7, 20)
    counts_df = fetch_folder(warehouse, "bak", folder, DAY2, run=True).counts
    assert to_multiset(
        counts_df.select("offered", "inserted", "rows_after")
    ) == to_multiset([(2, 1, 21)])
    totals = to_multiset(warehouse.read("bak/stg_contracts").select("total"))
    assert totals == {("new",): 19, ("old",): 1, ("fetched",): 1}


def test_matching_prunes_delayed_payment_partitions_by_applicant(
    spark, warehouse, tmp_path
):
    def run_batch(export, *rows):
        make_export_df(spark, export, *rows).write.parquet(
            f"{tmp_path}/{export.name}", mode="append"
        )
        streams = (
            read_landing_stream(spark, f"{tmp_path}/{e.name}", e.schema)
            for e in exports
        )
        payments.match_payments(warehouse, *streams)

    for export in (exports := (MAG_PAYMENTS, MAG_CONTRACTS)):
        (tmp_path / export.name).mkdir()
    run_batch(
        MAG_PAYMENTS,
        *({"payment_id": str(n), "applicant_code": f"A{n}"} for n in range(20)),
    )
    with temporarily_corrupt(
        list_other_bucket_files(warehouse, "live/delayed_payments", "A7")
    ):
        run_batch(MAG_CONTRACTS, {"contract_code": "K1", "applicant_code": "A7"})
    released_df = warehouse.read(payments.MATCHING_TABLE).filter("state = 'released'")
    assert to_multiset(released_df.select("payment_id")) == to_multiset([(7,)])
