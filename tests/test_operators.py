"""Test deduplication, join, merge, running total and graph operators against plain Python."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matricula.operators import quality
from matricula.operators.dedup import keep_first, keep_last, union_tables
from matricula.operators.graph import find_chain_roots, connected_components
from matricula.operators.ids import assign_surrogate_ids
from matricula.operators.joins import (
    tiled_join,
    left_join_many_to_many,
    lookup_join,
    with_key_in,
    anti_join,
)
from matricula.operators.merge import get_rows_to_insert, upsert
from matricula.operators.outline import with_sections, with_subtotals
from matricula.operators.running import (
    intervals_to_deltas,
    with_row_number,
    totals_as_of,
)
from matricula.plans.star import Dimension
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    as_dict,
    to_multiset,
    get_final_plan,
    make_df,
)


def make_skewed_df(spark, num_rows):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_deduplication_keeps_entire_first_or_last_row(spark):
    rows = [("a", 2, None), ("a", 1, "x"), (None, 3, "y")]
    df = make_df(spark, "k string, n int, v string", rows)
    assert to_multiset(keep_first(df, ["k"], ["n"])) == to_multiset(
        [("a", 1, "x"), (None, 3, "y")]
    )
    assert to_multiset(keep_last(df, ["k"], ["n"])) == to_multiset(
        [("a", 2, None), (None, 3, "y")]
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    plan = get_final_plan(keep_first(make_skewed_df(spark, 600), ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange hashpartitioning")[1]


def test_union_fills_missing_columns_and_adds_source_rank(spark):
    dfs = [make_df(spark, "a int", [(1,)]), make_df(spark, "b int, a int", [(2, 3)])]
    assert to_multiset(
        union_tables(dfs, "rank").select("rank", "a", "b")
    ) == to_multiset([(0, 1, None), (1, 3, 2)])


def test_joins_are_null_safe(spark):
    df = make_df(spark, "k string", [("a",), ("",), (None,)])
    lookup_df = make_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert as_dict(lookup_join(df, lookup_df, ["k"]), "k", "v") == {
        "a": 1,
        "": None,
        None: 2,
    }
    assert to_multiset(with_key_in(df, lookup_df, ["k"])) == to_multiset(
        [("a",), (None,)]
    )
    assert to_multiset(anti_join(df, lookup_df, ["k"])) == to_multiset([("",)])


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, set_options):
    set_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = make_skewed_df(spark, 30_000)
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_tiled_join_emits_each_pair_once_and_distributes_hot_keys(spark):
    left = [(key, n) for key in ("hot", None) for n in range(60)]
    left += [("rare", 0), ("rare", 0), ("left", 0)]
    right = [(key, n) for key in ("hot", None) for n in range(45)] + [
        ("rare", 0),
        ("right", 0),
    ]
    input_dfs = make_df(spark, "k string, a int", left), make_df(
        spark, "k string, b int", right
    )
    pairs = tiled_join(*input_dfs, ["k"], tile_rows=8).withColumn(
        "task", F.spark_partition_id()
    )
    pairs = pairs.collect()

    assert to_multiset(p[:3] for p in pairs) == to_multiset(
        (k, a, b) for k, a in left for j, b in right if k == j
    )
    assert max(Counter(p.task for p in pairs if p.k == "hot").values()) < 60 * 45 / 3


@pytest.mark.parametrize("tile_rows", [8, 100])
def test_skewed_left_join_preserves_unmatched_rows(spark, tile_rows):
    left = [(key, n) for key in ("hot", "alone") for n in range(30)] + [(None, 0)]
    right = [("hot", 0)] * 20 + [(None, 1), ("right", 2)]
    input_dfs = make_df(spark, "k string, a int", left), make_df(
        spark, "k string, b int", right
    )
    expected = [
        (k, a, b) for k, a in left for b in [b for j, b in right if j == k] or [None]
    ]
    assert to_multiset(
        left_join_many_to_many(*input_dfs, ["k"], tile_rows)
    ) == to_multiset(expected)


def test_surrogate_ids_are_unique_and_independent_of_row_order(spark):
    df = spark.range(500).repartition(4, "id")
    surrogate_ids = as_dict(assign_surrogate_ids(df, "n", ["id"], after=7), "id", "n")
    reordered_df = assign_surrogate_ids(
        df.sortWithinPartitions(F.desc("id")), "n", ["id"], after=7
    )
    assert surrogate_ids == as_dict(reordered_df, "id", "n")
    assert len(set(surrogate_ids.values())) == 500
    assert min(surrogate_ids.values()) == 8


def test_get_rows_to_insert_returns_first_row_per_new_key(spark):
    target_df = make_df(spark, "k string, n int", [("a", 9)])
    batch_df = make_df(spark, "k string, n int", [("a", 1), ("b", 3), ("b", 2)])
    assert to_multiset(
        get_rows_to_insert(target_df, batch_df, ["k"], ["n"])
    ) == to_multiset([("b", 2)])


def test_upsert_overwrites_with_nulls_and_never_deletes(spark):
    target_df = upsert(
        None, make_df(spark, "k string, v int", [("a", 1), ("b", 2)]), ["k"], DAY1
    )
    merged_df = upsert(
        target_df,
        make_df(spark, "k string, v int", [("a", None), ("c", 3)]),
        ["k"],
        DAY2,
    )
    assert to_multiset(merged_df) == to_multiset(
        [("a", None, DAY1, DAY2), ("b", 2, DAY1, DAY1), ("c", 3, DAY2, DAY2)]
    )


def test_dimension_surrogate_ids_are_stable_even_for_null_keys(spark, warehouse):
    def load_dimension(rows, day):
        members_df = make_df(spark, "k string, v int", rows)
        return Dimension("dim", "id", ("k",)).load(warehouse, members_df, day)

    ids_before = as_dict(load_dimension([("b", 1), (None, 1)], DAY1), "k", "id")
    updated_df = load_dimension([("a", 2), (None, 2)], DAY2)
    ids_after = as_dict(updated_df, "k", "id")
    assert to_multiset(updated_df.select("k", "v")) == to_multiset(
        [("a", 2), ("b", 1), (None, 2)]
    )
    assert ids_after.items() >= ids_before.items()
    assert ids_after["a"] > max(ids_before.values())


def test_row_numbers_in_large_group_are_consecutive_across_partitions(
    spark, set_options
):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(make_skewed_df(spark, 900), ["key"], ["id"], "n")
    assert as_dict(numbered_df, "id", "n") == {
        n: 1 if n % 3 else n // 3 + 1 for n in range(900)
    }


def test_outline_numbering_and_subtotals_span_partitions(spark, set_options):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (n, rng.randrange(40), rng.choice(["a", " "]), rng.randrange(4))
        for n in range(150)
    ]
    outline_df = make_df(
        spark, "row_id long, row_num long, label string, level int", rows
    )
    sections_df = with_sections(outline_df)
    subtotals_df = with_subtotals(
        sections_df.selectExpr("*", "row_id AS x", "0 AS day"), ["x"], "day"
    )

    def get_sections(row_num):
        return [
            0,
            *(
                sum(n <= row_num and level <= max_level for _, n, _, level in rows)
                for max_level in (1, 2)
            ),
        ]

    details = [
        (row_id, get_sections(row_num))
        for row_id, row_num, _, level in rows
        if level == 3
    ]
    labeled_keys = sorted(
        (row_num, row_id) for row_id, row_num, label, _ in rows if label == "a"
    )
    for row in subtotals_df.collect():
        sections, sort_key = get_sections(row.row_num), (row.row_num, row.row_id)
        assert [0, row.form_no, row.direction_no] == sections
        assert row.row_no == (
            labeled_keys.index(sort_key) + 1 if sort_key in labeled_keys else None
        )
        detail_ids = (
            row_id
            for row_id, detail_sections in details
            if detail_sections[row.level] == sections[row.level]
        )
        assert row.x == (row.row_id if row.level == 3 else sum(detail_ids))
    assert "SinglePartition" not in get_final_plan(sections_df) + get_final_plan(
        subtotals_df
    )


def test_totals_as_of_match_active_interval_counts(spark):
    rng = random.Random(0)
    days = [DAY1 + timedelta(n) for n in range(8)]
    starts = [(rng.choice(["a", "b", None]), rng.randrange(7)) for _ in range(40)]
    intervals = [
        (group, days[n], rng.choice([None, *days[n + 1 :]])) for group, n in starts
    ]
    deltas_df = intervals_to_deltas(
        make_df(spark, "g string, valid_from date, valid_to date", intervals)
    )

    totals_df = totals_as_of(deltas_df, ["g"], ["sign"], days[::2]).filter("sign > 0")
    active_counts = Counter(
        (day, g)
        for day in days[::2]
        for g, start, end in intervals
        if start <= day < (end or day.max)
    )
    assert to_multiset(totals_df) == to_multiset(
        (*key, count) for key, count in active_counts.items()
    )


def test_find_chain_roots_resolves_short_and_long_chains(spark):
    edges_df = make_df(
        spark, "node int, parent int", [(n, n - 1) for n in range(1, 38)] + [(90, 99)]
    )
    assert to_multiset(find_chain_roots(edges_df)) == to_multiset(
        [(n, 0, n) for n in range(1, 38)] + [(90, 99, 1)]
    )


@pytest.mark.parametrize("nodes_per_task", [1, 20, 1_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, nodes_per_task):
    path = random.Random(0).sample(range(120), 120)
    edges = [*zip(path, path[1:]), *((299, n) for n in range(200, 260)), (500, 500)]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400)]

    expected = [(n, 0) for n in range(1, 120)] + [
        (n, 200) for n in [*range(201, 260), 299]
    ]
    components_df = connected_components(
        make_df(spark, "a int, b int", edges), nodes_per_task
    )
    assert to_multiset(components_df) == to_multiset(
        [*expected, (401, 400), (402, 400)]
    )


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    rows = [
        ("a", None),
        ("a", None),
        ("b", ""),
        ("b", None),
        ("c", "x"),
        (None, "x"),
        (None, "y"),
    ]
    violations_df = quality.find_key_violations(
        make_df(spark, "k string, v string", rows), ["k"], ["v"]
    )
    assert to_multiset(
        violations_df.withColumn("key_cells", F.get("key_cells", 0))
    ) == to_multiset(
        [
            ("repeated_key", "a", 2, 1),
            ("repeated_key", "b", 2, 2),
            ("null_key", None, 2, 2),
        ]
    )


def test_orphan_is_detected_despite_null_parent_key_and_fails_strict_check(spark):
    child_df = make_df(spark, "day date", [(DAY1,), (DAY3,), (None,)])
    orphans_df = quality.orphans(
        child_df, "day", make_df(spark, "d date", [(DAY1,), (None,)]), "d"
    )
    assert to_multiset(orphans_df) == to_multiset([(DAY3,)])
    with pytest.raises(quality.DataQualityError, match="1 orphans"):
        quality.fail_if_any(orphans_df, "orphans")
