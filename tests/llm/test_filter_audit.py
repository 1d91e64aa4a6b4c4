"""Compare the filter audit with applying the filters sequentially. The texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matricula.llm import queries, queries_sql
from matricula.llm.filter_audit import audit_filters, evaluate_filters
from matricula.llm.shapley import shapley_weights
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_equals_sql, to_multiset, get_executed_plan, make_df


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_weights_give_mean_marginal_contribution(players):
    rng = random.Random(players)
    payoffs = [0] + [rng.randrange(-(10**15), 10**15) for _ in range(1, 1 << players)]
    contributions = Counter()
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            contributions[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )
            coalition |= 1 << player
    shapley_values = [
        sum(w * v for w, v in zip(row, payoffs)) for row in shapley_weights(players)
    ]
    assert shapley_values == [
        Fraction(contributions[player], factorial(players)) for player in range(players)
    ]


def test_sample_corpus_audit_matches_sql_for_all_filter_orders(spark, sample_season):
    audit = queries.filter_interactions(spark, sample_season)
    assert audit.count() == 4 * 120 * 5
    assert_equals_sql(audit, sample_season, queries_sql.FILTER_INTERACTIONS)
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", get_executed_plan(audit)
    )


def write_tables(spark, folder, docs, labels):
    tables = {
        "documents": make_df(spark, "doc_id long, text string, lang string", docs),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
    }
    for name, df in tables.items():
        name_collision_df = df.selectExpr(
            "*", "'x' AS failed", "'x' AS part", "'x' AS row", "'x' AS good"
        )
        pq.write_table(name_collision_df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_audit_matches_sql_for_edge_cases_and_threshold_boundaries(spark, tmp_path):
    words = generate_words(1, 100)
    texts = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
        words + ["a|b"],
    ]
    texts = [
        *map(" ".join, texts),
        "A" + "🙂" * 9,
        "A" + "🙂" * 8,
        "É" * 5,
        *EDGE_CASE_TEXTS,
    ]
    docs = [(n, text, ["en", "", None][n % 3]) for n, text in enumerate(texts * 2)]
    docs += [docs[0], (None, texts[0], "de"), (None, "alone", "de"), (-1, None, "fr")]
    labels = [(n, n % 2, None if n % 5 else 1) for n in range(30)] + [
        (1, 1, 1),
        (None, 1, 1),
    ]
    folder = write_tables(spark, tmp_path, docs, labels)
    audit = queries.filter_interactions(spark, folder)
    assert_equals_sql(audit, folder, queries_sql.FILTER_INTERACTIONS)


def test_audits_overlapping_filters_in_custom_order(spark):
    texts = ["a", "a", "long one", "long one", "long one", "b", None]
    docs = make_df(spark, "doc_id long, text string", enumerate(texts))
    evaluated_df = evaluate_filters(docs, [F.length("text") < 3])
    assert [row.failed for row in sorted(evaluated_df.collect())] == [
        1,
        3,
        0,
        2,
        2,
        1,
        0,
    ]

    losses = {"even_lost": F.col("doc_id") % 2 == 0}
    orders = [("copy", "short")]
    audit = audit_filters(
        evaluated_df, ["short", "copy"], F.lit(None), losses, orders, separator=">"
    )
    assert to_multiset(audit) == to_multiset(
        [
            (None, "copy>short", 1, 4, 3, 0, 2, 1, 5, "copy"),
            (None, "copy>short", 2, 2, 2, 1, 2, 1, 5, "short"),
        ]
    )


def test_handles_empty_input_and_rejects_duplicate_filter_names(spark):
    evaluated_df = evaluate_filters(
        make_df(spark, "doc_id long, text string", []), [F.lit(True)]
    )
    assert audit_filters(evaluated_df, "AB", F.lit("all")).collect() == []
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(evaluated_df, "AA", F.lit("all"))
