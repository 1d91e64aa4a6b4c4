"""Tests for warehouse tables, scratch space, plain CSV files and database tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matricula.plans.changes import compact
from matricula.scratch import materialize, get_shared_folder
from matricula.sources.exports import BAK_CRITERIA
from matricula.sources.plain_csv import read_csv, read_fixed_export, write_csv
from matricula.sources.warehouse import Warehouse
from tests.support import to_multiset, get_file_mtimes, make_df

# Synthetic values that text formats tend to corrupt.
EDGE_CASE_STRINGS = [
    *[
        " a ",
        "007",
        'say "hi"',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\t",
        "#a",
    ],
    *["a\\", '\\"', "\\N", "nan", "None", "null", "Ёж", "a\0b", "x" * 70_000],
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k string, v int", values)


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_replacing_table_from_itself_preserves_reader_snapshots(warehouse, rows):
    table = warehouse.table("t")
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert to_multiset(
        Warehouse(warehouse.spark, warehouse.root).read("t")
    ) == to_multiset([("a", 2)])
    assert to_multiset(snapshot_df) == to_multiset([("a", 1)])
    assert [Path(path).name for path in table.superseded()] == ["write_no=1"]


def test_append_does_not_modify_existing_files(warehouse, rows):
    table = warehouse.table("t")
    table.append(rows(("a", 1)))
    mtimes_before = get_file_mtimes(warehouse.root)
    assert to_multiset(table.append(rows(("a", 1), (None, None)))) == to_multiset(
        [("a", 1), (None, None)]
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("a", 1), (None, None)])
    assert get_file_mtimes(warehouse.root).items() >= mtimes_before.items()


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, rows, write):
    table = warehouse.table("t")
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' AS k", "int(if(id = 7, raise_error('boom'), id)) AS v"
    )
    key_args = [["k"]] if write == "upsert" else []
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(failing_df, *key_args)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])

    table.append(rows(("b", 2)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])


def test_upserts_replace_and_delete_keys_and_can_be_compacted(warehouse, rows):
    table = warehouse.table("t")
    table.upsert(rows(("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)), ["k"])
    table.upsert(rows(("a", 1), (None, 1)), ["k"], clearing=rows(("a", 0), ("b", 0)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("c", 0), (None, 1)])
    assert not table.superseded()

    for value in range(2, 10):
        table.upsert(rows(("a", value)), ["k"])
    table.append(rows(("a", 10)))
    expected = to_multiset([("a", 9), ("a", 10), ("c", 0), (None, 1)])
    assert to_multiset(table.read()) == expected
    compact(table)
    assert (to_multiset(table.read()), len(table.superseded())) == (expected, 11)


def test_empty_partitioned_table_preserves_schema(warehouse, rows):
    stored_df = warehouse.table("t").replace(rows(), partition_by=["k"])
    assert (stored_df.dtypes, stored_df.count()) == ([("k", "string"), ("v", "int")], 0)


def test_sandbox_reads_warehouse_without_modifying_it(warehouse, rows):
    warehouse.table("t").append(rows(("a", 1)))
    mtimes_before = get_file_mtimes(warehouse.root)
    sandbox = warehouse.sandbox()
    sandbox.table("t").append(rows(("b", 2)))
    sandbox.table("t").upsert(rows(("a", 3)), ["k"])
    assert to_multiset(sandbox.read("t")) == to_multiset([("a", 3), ("b", 2)])
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_materialize_writes_to_shared_folder(spark, rows):
    (path,) = materialize(rows(("a", 1)).coalesce(1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    records = [(value, value) for value in [*EDGE_CASE_STRINGS, None]]
    write_csv(make_df(spark, "`а.б` string, b string", records), str(tmp_path / "out"))
    assert to_multiset(read_csv(spark, str(tmp_path / "out"))) == to_multiset(records)


def test_fixed_export_is_conformed_to_schema(spark, tmp_path):
    path = tmp_path / "criteria.csv"
    path.write_text(
        'Критерий,№,сцеп,Направление_подготовки\n007,1,a,""\n,2,,\n', encoding="utf-8"
    )
    actual_df = read_fixed_export(spark, str(path), BAK_CRITERIA)
    assert (actual_df.columns, to_multiset(actual_df)) == (
        BAK_CRITERIA.columns,
        to_multiset([("a", None, None, "007")]),
    )
