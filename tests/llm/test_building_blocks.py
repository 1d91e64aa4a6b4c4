from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matricula.llm import tables
from matricula.llm.arrays import (
    Ragged,
    index_in,
    overlapping_combinations,
    find_overlaps,
)
from matricula.llm.components import connected_components, union_find
from matricula.llm.tallies import decode_varints, encode_varints
from matricula.llm.tiles import assign_tiles
from matricula.llm.words import split_words, build_text_shingles
from tests.llm.texts import runs, find_connected_components, words
from tests.support import as_dict, to_multiset, make_df, get_plan_metrics

TEXTS = st.lists(
    st.none() | st.text("aAbZzé\x00\x08\x0e\xa0 \t\n\x0b\r", max_size=40), max_size=6
)
no_deadline = settings(deadline=None)


def assert_one_to_one(hashes, expected):
    assert [len(row) for row in hashes] == [len(row) for row in expected]
    pairs = set(zip(hashes.values.tolist(), (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@no_deadline
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(split_words(sliced).hashes, [words(text) for text in texts])


def test_long_word_hashes_include_every_byte():
    texts = ["a" * 99 + "b", "a" * 100, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "A" * 100]
    assert_one_to_one(
        split_words(pa.array(texts)).hashes, [words(text) for text in texts]
    )


@no_deadline
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    expected = [
        runs(row, min(width, len(row))) if row else [] for row in map(words, texts)
    ]
    assert_one_to_one(
        build_text_shingles(pa.array(texts, pa.string()), width), expected
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8))), st.integers(1, 4))
def test_find_overlaps_returns_spans_with_minimum_coverage(intervals, min_depth):
    offsets, lengths = np.array(intervals, int).reshape(-1, 2).T
    coverage = Counter(
        pos for offset, length in intervals for pos in range(offset, offset + length)
    )
    starts, ends = find_overlaps(offsets, offsets + lengths, min_depth)
    actual = [pos for span in zip(starts, ends) for pos in range(*span)]
    assert actual == sorted(
        pos for pos, count in coverage.items() if count >= min_depth
    )
    assert (starts[1:] > ends[:-1]).all()


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8)), max_size=12),
    st.integers(1, 4),
)
def test_overlapping_combinations_match_brute_force(intervals, size):
    starts, lengths = np.array(sorted(intervals), int).reshape(-1, 2).T
    ends = starts + lengths
    candidates = map(list, combinations(range(len(intervals)), size))
    expected = [
        indices for indices in candidates if starts[indices].max() < ends[indices].min()
    ]
    assert overlapping_combinations(starts, ends, size).T.tolist() == expected


@no_deadline
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data = encode_varints(
        Ragged(np.array(values, np.int64), np.array([0, len(values)]))
    )
    assert decode_varints(data.values).tolist() == values


@no_deadline
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_union_find_uses_smallest_node_as_root(edges):
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(zip(*union_find(*np.array(edges, int).reshape(-1, 2).T)))
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_merges_chains_across_partitions(spark):
    edges = (
        spark.range(400).selectExpr("id", "id + 1").filter("id != 250").repartition(6)
    )
    roots = as_dict(connected_components(edges, links_per_task=50), "node", "root")
    assert roots == dict.fromkeys(range(1, 251), 0) | dict.fromkeys(
        range(252, 401), 251
    )


def test_assigns_each_unresolved_pair_to_exactly_one_small_tile(spark):
    members = spark.range(121).selectExpr("id", "if(id < 120, 0, 1) AS crowd")
    tiles = {}
    for row in assign_tiles(members, "crowd", "id", 10, settled="id >= 30").collect():
        tiles.setdefault(row.tile, []).append(row)
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for rows in tiles.values()
        for a, b in combinations(rows, 2)
        if a.on_left and b.on_right or a.on_right and b.on_left
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(120), 2) if pair[0] < 30
    )
    assert max(map(len, tiles.values())) < 40


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_ids_only_within_threshold(
    spark, set_options, monkeypatch, limit, join
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_IDS", limit)
    docs = make_df(spark, "text string, doc_id long", [("a", 1), ("b", 2), ("c", None)])
    matched_df, unmatched_df = tables.split_by_ids(
        docs, make_df(spark, "id long", [(2,), (2,), (7,)])
    )
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset([("b", 2)]),
        to_multiset([("a", 1), ("c", None)]),
    )
    assert join in matched_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kind", ["int", "long"])
def test_large_id_set_is_not_broadcast_and_most_unmatched_rows_skip_shuffle(
    spark, kind
):
    docs = spark.range(900_000).select(
        F.nullif("id", F.lit(1)).cast(kind).alias("doc_id")
    )
    matched_df, unmatched_df = tables.split_by_ids(docs, spark.range(0, 900_000, 3))
    count_exprs = ["count(*)", "count_if(doc_id % 3 = 0)"]
    matched_df = matched_df.selectExpr(*count_exprs)
    unmatched_df = unmatched_df.selectExpr(*count_exprs)
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset([(300_000, 300_000)]),
        to_multiset([(600_000, 0)]),
    )
    assert (
        max(get_plan_metrics(matched_df, "BroadcastExchange", "numOutputRows")) < 10_000
    )
    assert (
        max(get_plan_metrics(matched_df, "Exchange", "shuffleRecordsWritten")) < 301_000
    )


@pytest.mark.parametrize("cuts", [[], [3], [0, 2, 3, 7], [-5, 1, 1, 4, 6, 8, 2**40]])
def test_bucket_index_counts_boundaries_below_value(spark, cuts):
    bucketed_df = spark.range(10).select(
        "id", tables.bucket_index(F.col("id"), cuts).alias("below")
    )
    assert as_dict(bucketed_df, "id", "below") == {
        n: sum(c < n for c in cuts) for n in range(10)
    }


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
@pytest.mark.parametrize(
    ("asked", "held"), [(0, 0), (5, 0), (0, 5), (5, 1), (3000, 2000)]
)
def test_index_in_returns_first_occurrence(dtype, asked, held):
    rng = np.random.default_rng(held)
    population = rng.integers(-(2**63), 2**63, held + 2).astype(dtype)
    values = rng.choice(population, asked)
    lookup = rng.choice(population, held)
    first_index = {
        value: index for index, value in reversed(list(enumerate(lookup.tolist())))
    }
    assert index_in(values, lookup).tolist() == [
        first_index.get(value, -1) for value in values.tolist()
    ]
