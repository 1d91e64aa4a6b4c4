"""Tests for nightly updates to the stored spelling map, using randomly generated misspellings."""

import random

import pytest

from matricula.operators.fuzzy import FuzzySearch
from matricula.operators.spelling_index import update_spelling_map
from matricula.plans.bachelor import spelling
from tests.support import to_multiset, make_df
from tests.test_fuzzy import CUTOFF, USES_SCHEMA, brute_force_closest, make_vocabulary


def brute_force_spelling_map(usage_counts):
    rows = []
    for value, count in usage_counts.items():
        closest = brute_force_closest(value, usage_counts)
        use_closest = usage_counts.get(closest, 0) > count
        rows.append(
            ("program", value, count, closest, closest if use_closest else value)
        )
    return to_multiset(rows)


@pytest.fixture
def night(spark, warehouse):
    def run_update(usage_counts):
        schema = "program string, specialization string, uses bigint"
        rows = [(value, None, count) for value, count in usage_counts.items()]
        spelling.update_spellings(warehouse, make_df(spark, schema, rows))
        return to_multiset(warehouse.read(spelling.SPELLING_TABLE).drop("similarity"))

    return run_update


@pytest.fixture
def scored(monkeypatch):
    """Record every candidate pair passed to the scorer."""
    pairs = []

    def best_of_spy(search, candidates_df, original=FuzzySearch._best_of):
        pairs.extend(candidates_df.select("text", "other_text").collect())
        return original(search, candidates_df)

    monkeypatch.setattr(FuzzySearch, "_best_of", best_of_spy)
    return pairs


def test_map_matches_full_rebuild_as_spellings_are_added_removed_and_restored(night):
    rng = random.Random(1)
    spellings = make_vocabulary(1)
    for fraction in (0.5, 0.7, 0, 0.9):
        usage_counts = {
            value: rng.randint(1, 4) for value in spellings if rng.random() < fraction
        }
        assert night(usage_counts) == brute_force_spelling_map(usage_counts)


def test_incremental_update_scores_and_indexes_only_new_spellings(
    warehouse, night, scored
):
    spellings = make_vocabulary(2)
    added = set(spellings[::9])
    night(dict.fromkeys(set(spellings) - added, 2))
    scored.clear()
    usage_counts = {value: 3 if value in added else 2 for value in spellings}
    assert night(usage_counts) == brute_force_spelling_map(usage_counts)
    assert scored and all(added & set(pair) for pair in scored)
    index = warehouse.table(spelling.INDEX_TABLE)
    assert to_multiset(
        index.read(writes=index.state().writes[1:]).select("text")
    ) == to_multiset(zip(added))

    scored.clear()
    usage_counts |= dict.fromkeys(added, 1)
    assert night(usage_counts) == brute_force_spelling_map(usage_counts)
    assert not scored and len(index.state().writes) == 2


def test_multi_tile_vocabulary_update_matches_brute_force(spark, warehouse, night):
    spellings = make_vocabulary(3)
    night(dict.fromkeys(spellings[::2], 1))
    previous_df = warehouse.read(spelling.SPELLING_TABLE)
    usage_counts = {value: 1 + n % 3 for n, value in enumerate(spellings) if n % 10}
    night(usage_counts)
    usage_df = make_df(
        spark, USES_SCHEMA, [("program", *pair) for pair in usage_counts.items()]
    )
    updated_df = update_spelling_map(
        previous_df,
        usage_df,
        warehouse.read(spelling.INDEX_TABLE),
        CUTOFF,
        tile_rows=16,
    )
    assert to_multiset(updated_df.drop("similarity")) == brute_force_spelling_map(
        usage_counts
    )
