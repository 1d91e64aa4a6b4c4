"""Tests for partition pruning and shuffle volume when applying a batch to a stored table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matricula.operators.bloom import BloomFilter, bloom_semi_join
from matricula.operators.history import compute_scd2_changes
from matricula.operators.merge import get_rows_to_insert
from matricula.plans.changes import Changes, compact
from matricula.plans.star import Fact
from matricula.sources.warehouse import Warehouse
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    to_multiset,
    get_final_plan,
    make_df,
    temporarily_corrupt,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "склад 1"), buckets=8)


def numbered(spark, first, end, value=0):
    return spark.range(first, end).selectExpr("'K' || id AS k", f"{value} AS v")


def get_shuffles(df):
    """Execute `df` and return (plan, records written) for each shuffle."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield node.toString(), node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_scd2_comparison_does_not_shuffle_stored_versions(
    spark, warehouse, set_options
):
    set_options(NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"})
    fact = Fact("fact", "id", "k", attributes=("v",), tracked=("v",))
    fact.load(warehouse, numbered(spark, 0, 2000), DAY1)
    fact.load(warehouse, numbered(spark, 1000, 3000, value=1), DAY2)

    batch_df = numbered(spark, 900, 1100, value=1)
    for stored_df in (
        warehouse.read("fact"),
        warehouse.table("fact").read(batch_df.select("k")),
    ):
        changes_df = compute_scd2_changes(stored_df, batch_df, "k", ["v"], DAY3)
        assert (
            "Bucketed: true" in get_final_plan(changes_df) and changes_df.count() == 200
        )
        assert not any("FileScan" in plan for plan, _ in get_shuffles(changes_df))


@pytest.mark.parametrize("options", [{}, NO_BROADCAST])
def test_small_batch_prunes_unrelated_partitions(
    spark, warehouse, set_options, options
):
    set_options(options)
    table = warehouse.table("t")
    table.upsert(numbered(spark, 0, 500), ["k"], bucket_by=["k"])
    table.upsert(numbered(spark, 0, 250, value=1), ["k"])
    keys_df = numbered(spark, 7, 8).select("k")
    (bucket_id,) = keys_df.selectExpr(f"pmod(hash(k), {warehouse.buckets})").first()
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) == 2 * warehouse.buckets
    with temporarily_corrupt(
        file for file in files if file.parent.name != f"key_hash={bucket_id}"
    ):
        assert "dynamicpruning" in get_final_plan(actual_df := table.read(keys_df))
        assert to_multiset(actual_df) == to_multiset([("K7", 1)])
        stored_keys_df = warehouse.table("keys").append(keys_df, bucket_by=["k"])
        assert to_multiset(
            table.read(stored_keys_df).groupBy("v").count()
        ) == to_multiset([(1, 1)])


def test_new_spark_application_reregisters_table_and_can_rebucket(spark, warehouse):
    tables_before = set(spark.sql("SHOW TABLES").collect())
    warehouse.table("t").upsert(numbered(spark, 0, 50), ["k"], bucket_by=["k"])
    (catalog_entry,) = set(spark.sql("SHOW TABLES").collect()) - tables_before
    spark.sql(f"DROP TABLE {catalog_entry.tableName}")

    table = Warehouse(spark, warehouse.root, buckets=3).table("t")
    table.upsert(
        numbered(spark, 40, 60, value=1), ["k"], clearing=numbered(spark, 0, 10)
    )
    expected = to_multiset(numbered(spark, 10, 40).union(numbered(spark, 40, 60, 1)))
    watermark = 2
    assert to_multiset(table.read()) == expected
    compact(table)
    assert (to_multiset(table.read()), table.state().buckets) == (expected, 3)
    assert (
        not Changes.since(table, watermark).fresh
        and Changes.since(table, watermark - 1).is_whole
    )


def test_files_from_uncommitted_write_are_ignored(spark, warehouse, monkeypatch):
    table = warehouse.table("t")
    table.upsert(numbered(spark, 0, 2), ["k"], bucket_by=["k"])
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(type(warehouse.files), "write_text")
        table.upsert(numbered(spark, 0, 3, value=1), ["k"])
    table.upsert(numbered(spark, 1, 2, value=2), ["k"])
    assert to_multiset(Warehouse(spark, warehouse.root).read("t")) == to_multiset(
        [("K0", 0), ("K1", 2)]
    )


def test_shuffles_only_candidate_matches_from_staging_table(
    spark, warehouse, set_options
):
    set_options(NO_BROADCAST)
    stored_df = warehouse.table("t").append(numbered(spark, 0, 100_000))
    inserts_df = get_rows_to_insert(
        stored_df, numbered(spark, 99_950, 100_050), ["k"], ["v"]
    )
    assert to_multiset(inserts_df) == to_multiset(numbered(spark, 100_000, 100_050))
    assert 50 <= max(row_count for _, row_count in get_shuffles(inserts_df)) <= 110


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 20_000), (200, 300), (2000, 10)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strays):
    df = spark.range(21_000).select(F.nullif("id", F.lit(5)).alias("k"), "id")
    bloom_filter = BloomFilter.of(df.filter("id < 1000"), ["k"], words)
    assert bloom_filter.words.count() <= words
    assert 1000 <= bloom_filter.possible(df).count() <= 1000 + most_strays
    assert bloom_filter.ruled_out(df).filter("id < 1000").isEmpty()


def test_bloom_semi_join_is_null_safe(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, None), ("x", "x")],
    )
    actual_df = bloom_semi_join(df, df.filter("b IS NULL"), ["a", "b"])
    assert to_multiset(actual_df) == to_multiset([("x", None), (None, None)])
