"""Tests for small incremental loads: table updates, change logging and partition pruning."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from matricula.plans.bachelor.load import BACHELOR_FEED
from matricula.plans.change_log import change_log
from matricula.plans.load import LoadOptions, load_warehouse
from matricula.plans.master import dimensions, facts, typed
from matricula.plans.master.load import MASTER_FEED, get_pending_orphans_table
from matricula.plans.staging import StagingMode, read_staged, stage_export
from matricula.sources.exports import BAK_APPLICATIONS, MAG_CONTRACTS, MAG_PAYMENTS
from matricula.sources.warehouse import Table
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    as_dict,
    to_multiset,
    make_export_df,
    make_df,
    temporarily_corrupt,
)

COLUMNS = {
    BAK_APPLICATIONS: ("id", "code_applicant", "full_name", "program", "priority"),
    MAG_CONTRACTS: "contract_code applicant_code applicant_name specialization faculty".split(),
    MAG_PAYMENTS: ("payment_id", "applicant_code", "payment_amount"),
}


def make_daily_export(spark, export, day, rows):
    records = (dict(zip(COLUMNS[export], row), load_date=day) for row in rows)
    return make_export_df(spark, export, *records)


@pytest.fixture
def night(spark, warehouse):
    """Provide a function that loads rows in `COLUMNS` order and returns that day's change log."""

    def load(feed, day, rows_by_export, staging=StagingMode.REPLACE):
        exports = {
            export: make_daily_export(spark, export, day, rows)
            for export, rows in rows_by_export.items()
        }
        options = {
            "run": True,
            "options": LoadOptions(change_log=True),
            "stop_after": "change_log",
        }
        report = load_warehouse(
            warehouse, feed, day, exports=exports, staging=staging, **options
        )
        report.raise_on_failure()
        return to_multiset(
            change_log(warehouse, feed.name)
            .read()
            .filter(f"night = '{day}'")
            .drop("night")
        )

    return load


def test_reassigned_contract_updates_dimension_and_resolves_orphan(warehouse, night):
    contracts = [
        ("K1", "A1", "Old", "Право"),
        ("K2", "A1", "New", "Право"),
        ("K3", "A3", "Solo"),
    ]
    payments = [("7", "A2", "5"), ("8", "A9", "6")]
    assert not night(
        MASTER_FEED, DAY1, {MAG_CONTRACTS: contracts, MAG_PAYMENTS: payments}
    )
    ids_before = as_dict(
        warehouse.read("mag/dim_applicants"), "applicant_code", "applicant_id"
    )

    reassigned = {MAG_CONTRACTS: [("K2", "A2", "New", "Право"), ("K3", None, "Solo")]}
    expected = [
        ("dim_applicants", "A1", "update", "New|", "Old|"),
        ("dim_applicants", "A2", "insert", None, "New|"),
        ("fact_payments", "7", "insert", None, "A2|5.0000"),
    ]
    assert night(MASTER_FEED, DAY2, reassigned) == to_multiset(expected)
    ids_after = as_dict(
        warehouse.read("mag/dim_applicants"), "applicant_code", "applicant_id"
    )
    assert ids_after.items() > ids_before.items() and len(set(ids_after.values())) == 3
    assert to_multiset(
        get_pending_orphans_table(warehouse, facts.PAYMENTS).read().select("payment_id")
    ) == {(8,): 1}

    snapshot = {
        t: to_multiset(warehouse.table(t).read_if_exists() or [])
        for t in MASTER_FEED.tables
    }
    MASTER_FEED.compact(warehouse)
    assert night(MASTER_FEED, DAY2, reassigned) == to_multiset(expected)
    assert {
        t: to_multiset(warehouse.table(t).read_if_exists() or []) for t in snapshot
    } == snapshot


def test_single_row_load_reads_only_affected_partitions(spark, warehouse, night):
    warehouse.buckets = 8
    contracts = [(f"K{n}", f"A{n}", "Old", "Право") for n in range(200)]
    payments = [(f"{n}", f"A{n}", "1") for n in range(200)]
    night(
        MASTER_FEED,
        DAY1,
        {MAG_CONTRACTS: contracts, MAG_PAYMENTS: payments},
        StagingMode.APPEND,
    )

    keys_df = make_df(spark, "k string", [("K5",), ("A5",)])
    affected_buckets = {
        row[0]
        for row in keys_df.selectExpr(f"pmod(hash(k), {warehouse.buckets})").collect()
    }
    files = Path(warehouse.root).glob("mag/*/rows/*/key_hash=*/**/*.parquet")
    with temporarily_corrupt(
        f
        for f in files
        if not any(f"key_hash={n}" in f.parts for n in affected_buckets)
    ):
        changes = {MAG_CONTRACTS: [(" K5", "A5", "New", "Право")]}
        log_entries = night(MASTER_FEED, DAY2, changes, StagingMode.APPEND)
    assert log_entries == to_multiset(
        [("dim_applicants", "A5", "update", "Old|", "New|")]
    )
    winners_table = warehouse.table("mag/dim_applicants_winners")
    assert winners_table.read(writes=winners_table.state().writes[1:]).count() == 1


def test_dimensions_match_full_rebuild_after_random_loads_and_failures(
    spark, warehouse, monkeypatch
):
    rng = random.Random(1)
    loaders = dimensions.DIMENSION_LOADERS[:2]
    expected = [{} for _ in loaders]
    for reference_table in (typed.CRITERIA, typed.PLAN):
        reference_table.load(warehouse, DAY1)
    for day_index, day in enumerate(DAY1 + timedelta(n) for n in range(4)):
        rows = [
            (
                f"K{n}",
                rng.choice([None, *"ABCDEFGHIJ"]),
                str(day),
                rng.choice("абвгдежз"),
                str(n),
            )
            for n in rng.sample(range(25), 14)
        ]
        typed.CONTRACTS.upsert_loads(
            warehouse, make_daily_export(spark, MAG_CONTRACTS, day, rows)
        )
        for loader, expected_by_key in zip(loaders, expected):
            if day_index == 2:
                with monkeypatch.context() as patch, pytest.raises(AttributeError):
                    patch.delattr(type(loader.dimension), "refresh")
                    loader.load(warehouse, day)
                continue
            loader.load(warehouse, day)
            rebuilt_df = loader.rebuilt(warehouse)
            expected_by_key |= {row[0]: row for row in rebuilt_df.collect()}
            actual_df = warehouse.read(loader.dimension.table).select(
                *rebuilt_df.columns
            )
            assert to_multiset(actual_df) == to_multiset(expected_by_key.values())


@pytest.mark.parametrize("mode", [StagingMode.APPEND, StagingMode.LATEST])
def test_typed_table_matches_full_rebuild_from_staging(spark, warehouse, mode):
    rng = random.Random(2)
    table = BACHELOR_FEED.typed_tables[0]
    for day in (DAY2, DAY3, DAY1):
        rows = [
            (rng.choice(["{}", "00-{}", "{}.0"]).format(n % 9), str(day))
            for n in range(14)
        ]
        stage_export(
            warehouse,
            table.export,
            make_daily_export(spark, table.export, day, rows),
            mode,
        )
        table.load(warehouse, DAY3)
        rebuilt_df = table.current(read_staged(warehouse, table.export))
        assert to_multiset(
            warehouse.read(table.table).select(*rebuilt_df.columns)
        ) == to_multiset(rebuilt_df)


def test_canonical_spelling_change_inserts_programs(warehouse, night, monkeypatch):
    original = "Прикладная ботаника"
    variant = "Прикладная батаника"
    initial_rows = [
        (str(n), "A1", "Ann", name, "1")
        for n, name in enumerate([original, original, variant])
    ]
    night(BACHELOR_FEED, DAY1, {BAK_APPLICATIONS: initial_rows})

    def upsert_and_crash(table, *args, original_upsert=Table.upsert, **kwargs):
        result = original_upsert(table, *args, **kwargs)
        if table.name.endswith("program_uses"):
            raise OSError("cluster lost")
        return result

    changes = {BAK_APPLICATIONS: [("0", "A1", "Ann", variant, "2")]}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", upsert_and_crash)
        night(BACHELOR_FEED, DAY2, changes)
    assert night(BACHELOR_FEED, DAY2, changes) == to_multiset(
        [
            ("dim_programs", variant, "insert", None, "|"),
            (
                "fact_applications",
                "00-000000000",
                "version",
                f"A1|{original}|1|",
                f"A1|{variant}|2|",
            ),
        ]
    )
    spellings_df = warehouse.read("bak/spelling_map").select(
        "value", "uses", "canonical"
    )
    assert to_multiset(spellings_df) == to_multiset(
        [(original, 1, variant), (variant, 2, variant)]
    )
