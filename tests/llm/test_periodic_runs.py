"""Compare periodic run detection with a brute-force search over all periods and positions on synthetic texts."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matricula.llm.maximal_pairs import find_runs
from matricula.llm.periodic_runs import with_periodic_runs
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import get_final_plan, make_df


def reference_runs(words, min_length=12):
    """Return periodic runs as (start, length, period) tuples, sorted by start and then period."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.flatnonzero(token_ids[period:] == token_ids[:-period]).tolist()
        for _, group in groupby(enumerate(matches), lambda pair: pair[1] - pair[0]):
            positions = [position for _, position in group]
            if len(positions) + period >= max(min_length, 2 * period):
                periods.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_result(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    return (
        len(words),
        runs,
        max(runs, key=lambda run: run[1], default=None),
        collapsed_text,
    )


def runs_of(words, min_length):
    runs = find_runs(np.array([-1, *words, -2]), min_length)
    return [(start - 1, length, period) for start, period, length in runs]


REPEAT_PATTERNS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 6)), max_size=8
)


@settings(max_examples=500, deadline=None, database=None)
@given(REPEAT_PATTERNS, st.integers(1, 3), st.integers(2, 14))
def test_runs_from_maximal_pairs_match_reference(patterns, num_repeats, min_length):
    words = [
        word for phrase, count in patterns for word in phrase * count
    ] * num_repeats
    assert runs_of(words, min_length) == reference_runs(words, min_length)


def test_fibonacci_word_runs_match_reference():
    previous, words = [0], [0, 1]
    while len(words) < 900:
        previous, words = words, words + previous
    assert runs_of(words, 2) == reference_runs(words, 2)


def test_non_adjacent_repeats_of_frequent_phrase_are_not_paired():
    phrase = list(range(6))
    words = [word for n in range(6, 20_000) for word in (n, *phrase)] + phrase
    assert runs_of(words, 12) == [(len(words) - 12, 12, 6)]


def test_with_periodic_runs_matches_reference_without_shuffle(spark):
    rng, line = random.Random(1), generate_words(1, 7)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    texts += [
        " ".join(t) for t in (line * 2, line + line[:6], line[:6] * 2, line[:5] * 2)
    ]
    texts += [
        "a " * 11,
        "a " * 12,
        "a A " * 3,
        "\ta\x0bb\n\n" * 9,
        "x\x1cy x\xa0y " * 7,
        *EDGE_CASE_TEXTS,
    ]
    result_df = with_periodic_runs(make_documents_df(spark, texts).coalesce(1))
    assert "Exchange" not in get_final_plan(result_df)
    assert [tuple(row[2:]) for row in sorted(result_df.collect())] == list(
        map(reference_result, texts)
    )


def test_detects_very_long_runs_in_full(spark):
    long_phrase = generate_words(2, 40_000)
    texts = [
        ["la"] * 200_000,
        ["Start", *long_phrase, *long_phrase, *long_phrase[:5], "End"],
    ]
    word_row, phrase_row = sorted(
        with_periodic_runs(make_documents_df(spark, texts)).collect()
    )
    assert (word_row.runs, word_row.collapsed_text) == ([(0, 200_000, 1)], "la")
    assert phrase_row.runs == [(1, 80_005, 40_000)]
    assert phrase_row.collapsed_text == " ".join(["Start", *long_phrase, "End"])


def test_handles_conflicting_columns_empty_input_and_invalid_min_words(spark):
    schema = "doc_id long, text string, found int, row int, runs int"
    rows = [(None, "ha " * 20, 1, 2, 3)] * 2
    actual = with_periodic_runs(make_df(spark, schema, rows)).collect()
    assert actual == [(None, "ha " * 20, 1, 2, [(0, 20, 1)], 20, (0, 20, 1), "ha")] * 2
    assert with_periodic_runs(make_df(spark, schema, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        with_periodic_runs(make_df(spark, schema, []), min_words=1)
