"""Tests for SCD Type 2 fact history, built incrementally and in a single pass."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matricula.operators.history import (
    classify_changes,
    with_validity_columns,
    with_version_numbers,
)
from matricula.plans.star import BackdatedRunError, Fact
from tests.support import DAY1, DAY2, to_multiset, get_final_plan, make_df

FACT = Fact(
    "fact",
    "id",
    "k",
    attributes=("status", "total", "note"),
    tracked=("status", "total"),
)
SCHEMA = "k string, status string, total int, note string"

FIRST_LOAD = [
    ("K1", "waiting", 100, "a"),
    ("K2", "paid", None, "a"),
    ("K3", "paid", None, "a"),
]
FIRST_LOAD += [("K4", "paid", 70, "a")]
SECOND_LOAD = [
    ("K1", "paid", 100, "a"),
    ("K2", "paid", None, "b"),
    ("K3", "paid", 50, "b"),
]
SECOND_LOAD += [("K5", "waiting", 10, "a")]


@pytest.fixture
def load(spark, warehouse):
    def load_batch(rows, load_date):
        FACT.load(warehouse, make_df(spark, SCHEMA, rows), load_date)
        return warehouse.read(FACT.table)

    return load_batch


def test_only_tracked_column_changes_create_versions(load):
    first_df = load(FIRST_LOAD, DAY1)
    second_df = load(SECOND_LOAD, DAY2)
    assert to_multiset(second_df.drop("id")) == to_multiset(
        [
            ("K1", "waiting", 100, "a", DAY1, DAY2, False),
            ("K1", "paid", 100, "a", DAY2, None, True),
            ("K2", "paid", None, "a", DAY1, None, True),
            ("K3", "paid", None, "a", DAY1, DAY2, False),
            ("K3", "paid", 50, "b", DAY2, None, True),
            ("K4", "paid", 70, "a", DAY1, None, True),
            ("K5", "waiting", 10, "a", DAY2, None, True),
        ]
    )
    assert to_multiset(first_df.select("id", "k", "valid_from")) <= to_multiset(
        second_df.select("id", "k", "valid_from")
    )
    assert second_df.select("id").distinct().count() == 7
    assert to_multiset(load(SECOND_LOAD, DAY2)) == to_multiset(second_df)


def test_same_day_change_leaves_zero_duration_version(load):
    load([("K1", "waiting", 1, None)], DAY1)
    history_df = with_version_numbers(load([("K1", "paid", 1, None)], DAY1), "k")
    assert to_multiset(
        history_df.select("status", "valid_from", "valid_to", "version_num")
    ) == to_multiset([("waiting", DAY1, DAY1, 1), ("paid", DAY1, None, 2)])


def test_rejects_backdated_batch(load):
    load(FIRST_LOAD, DAY2)
    with pytest.raises(BackdatedRunError):
        load(SECOND_LOAD, DAY1)


def test_current_version_filter_uses_partition_pruning(load):
    plan = get_final_plan(load(FIRST_LOAD, DAY1).filter("is_current"))
    assert "is_current" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_changes_are_classified_without_being_applied(spark):
    history_df = with_validity_columns(make_df(spark, SCHEMA, FIRST_LOAD), DAY1)
    changes_df = classify_changes(
        history_df, make_df(spark, SCHEMA, SECOND_LOAD), "k", FACT.tracked
    )
    assert to_multiset(changes_df.drop("stored", "offered")) == to_multiset(
        [
            ("K1", "replace", "status"),
            ("K2", "unchanged", None),
            ("K3", "replace", "total"),
            ("K4", "absent", None),
            ("K5", "insert", None),
        ]
    )


def test_single_pass_history_matches_incremental_loads(spark, load):
    rng = random.Random(0)
    source_rows = []
    for load_date in (DAY1 + timedelta(n) for n in range(5)):
        keys = rng.sample("abcdefghijklmnop", 10)
        batch = [
            (k, rng.choice(["x", None]), rng.choice([1, 1, None]), str(load_date))
            for k in keys
        ]
        incremental_df = load(batch, load_date)
        source_rows += [(*row, load_date) for row in batch]

    single_pass_df = FACT.history(
        make_df(spark, f"{SCHEMA}, load_date date", source_rows)
    )
    assert to_multiset(single_pass_df.drop("id")) == to_multiset(
        incremental_df.drop("id")
    )
    current_counts_df = incremental_df.groupBy("k").agg(F.count_if("is_current"))
    assert {count for _, count in current_counts_df.collect()} == {1}
