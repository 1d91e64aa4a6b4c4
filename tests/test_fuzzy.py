"""Tests comparing similarity joins with brute-force pairwise scoring on random misspellings."""

import random
from functools import partial
from itertools import combinations, permutations, product

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matricula.functions import fingerprints, masked_pairs
from matricula.functions.similarity import may_reach_similarity, ratio, correct_spelling
from matricula.operators import fuzzy
from matricula.operators.fuzzy import (
    AT_CUTOFF,
    FuzzySearch,
    find_closest_matches,
    apply_spelling_map,
    similar_records,
    spelling_map,
)
from matricula.operators.rare_grams import GramFilter
from matricula.plans.bachelor.typed import PAYMENT_STATUSES, STATUS_CUTOFF
from matricula.queries import bachelor
from tests.support import as_dict, to_multiset, make_df

CUTOFF = 0.88
USES_SCHEMA = "field string, value string, uses bigint"
LETTERS = "абвгдежзик лмнопрстxy\N{GRADUATION CAP}"
# The smaller size splits the spellings across multiple tiles, exercising the large-scale code path.
TILE_SIZES = [4096, 16]


def misspell(rng, text, typos):
    for _ in range(typos):
        position = rng.randrange(len(text) + 1)
        letter = rng.choice(LETTERS)
        head, tail = text[:position], text[position:]
        inserted = letter + tail
        replaced = letter + tail[1:]
        deleted = tail[1:]
        text = head + rng.choice([inserted, replaced, deleted, tail[1::-1] + tail[2:]])
    return text


def random_words(rng, length):
    alphabet = [chr(code_point) for code_point in range(ord("а"), ord("я") + 1)]
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(length)
    )
    return " ".join(words)[:length]


def build_search(spark, text_groups, cutoff=CUTOFF):
    """Build a FuzzySearch that treats each group of texts as a separate field."""
    rows = [
        (str(field), text)
        for field, texts in enumerate(text_groups)
        for text in set(texts)
    ]
    return FuzzySearch.among(make_df(spark, "field string, text string", rows), cutoff)


def assert_all_pairs_are_candidates(spark, pairs, cutoff=CUTOFF):
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    search = build_search(spark, pairs, cutoff)
    assert search.meetings(AT_CUTOFF, search.allowance).count() == 2 * len(pairs) > 0


def make_vocabulary(seed):
    rng = random.Random(seed)
    names = [
        "".join(rng.choices(LETTERS, k=n))
        for n in (1, 4, 8, 9, 17, 25, 28, 31, 45, 62, 130)
    ]
    spellings = {misspell(rng, name, rng.randrange(5)) for name in names * 18}
    return sorted(spellings | {"", "ааааааааа"})


def brute_force_closest(value, candidates):
    score, closest = max(
        (ratio(other, value), other) for other in candidates if other != value
    )
    return closest if score >= CUTOFF else None


def get_canonical_spellings(spark, frequencies):
    df = make_df(
        spark,
        USES_SCHEMA,
        [("f", value, count) for value, count in frequencies.items()],
    )
    return as_dict(spelling_map(df, CUTOFF), "value", "canonical")


def test_ratio_is_asymmetric_and_treats_no_characters_as_junk():
    assert (ratio("tide", "diet"), ratio("diet", "tide")) == (0.25, 0.5)
    assert ratio("b" + "a" * 300, "a" * 300) == 600 / 601


@settings(max_examples=400, deadline=None, database=None)
@given(st.integers(), st.integers(0, 140), st.integers(0, 14))
def test_similar_texts_always_share_a_fingerprint(seed, length, typos):
    rng = random.Random(seed)
    text = "".join(rng.choices(LETTERS, k=length))
    pair = pd.Series([text, misspell(rng, text, typos)])
    unmatched = round((1 - ratio(*pair)) * pair.str.len().sum())
    matched = (pair.str.len().sum() - unmatched) // 2
    max_unmatched = int(matched * fingerprints.max_unmatched_ratio(CUTOFF))
    uses_gram_filter = (
        fingerprints.MAX_MASKED_UNMATCHED
        < max_unmatched
        <= fingerprints.MAX_SKIP_GRAM_SIZE
    )
    guarantees = {
        fingerprints.typo_scheme: unmatched <= 2,
        fingerprints.two_typo_scheme: unmatched <= 4,
        partial(fingerprints.cutoff_scheme, cutoff=CUTOFF): ratio(*pair) >= CUTOFF
        and not uses_gram_filter,
    }
    for scheme, must_overlap in guarantees.items():
        left, right = fingerprints.fingerprint_texts(pair, scheme).itertuples()
        assert (left.letter_bits ^ right.letter_bits).bit_count() <= unmatched
        assert set(left.fingerprints) & set(right.fingerprints) or not must_overlap


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(), st.integers(0, 80))
def test_similarity_bound_prunes_long_texts_without_false_negatives(seed, typos):
    rng = random.Random(seed)
    text, unrelated = ("".join(rng.choices(LETTERS, k=300)) for _ in range(2))
    misspelled = misspell(rng, text, typos)
    assert may_reach_similarity(misspelled, text, ratio(misspelled, text))
    assert not may_reach_similarity(unrelated, text, CUTOFF)


@pytest.mark.parametrize(
    "order", ["frequency", "-frequency", "pmod(key, 3)", "bigint(NULL)"]
)
def test_similar_texts_are_candidates_regardless_of_gram_order(
    spark, monkeypatch, order
):
    def override_frequencies(gram_filter, texts, original=GramFilter.frequencies):
        return original(gram_filter, texts).withColumn("frequency", F.expr(order))

    monkeypatch.setattr(GramFilter, "frequencies", override_frequencies)
    rng = random.Random(order)
    alphabets = [LETTERS[:3], LETTERS, LETTERS]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=n)) for n in [*range(20, 170)] * 8
    ]
    pairs = [
        (text, misspell(rng, text, rng.randint(1, len(text) // 6))) for text in texts
    ]
    assert_all_pairs_are_candidates(
        spark, [pair for pair in pairs if ratio(*pair) >= CUTOFF]
    )


def test_pairs_with_max_length_difference_are_candidates(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(LETTERS, k=n)) for n in [*range(4, 170), 900, 940, 3000]
    ]
    affixes = [
        "".join(chr(0x4E00 + n) for n in range(len(text) * 3 // 11)) for text in texts
    ]
    pairs = [
        (t, longer)
        for t, affix in zip(texts, affixes)
        for longer in (t + affix, affix + t)
    ]
    assert_all_pairs_are_candidates(spark, pairs)


@pytest.mark.parametrize("cutoff", [0.6, 0.8, CUTOFF, 0.95])
def test_evenly_spaced_insertions_preserve_a_shared_blocking_key(spark, cutoff):
    pairs = []
    for length, run_length in product(range(1, 170), (1, 2)):
        text = [chr(0x4E00 + n) for n in range(length)]
        longer = text.copy()
        num_runs = int(2 * length * (1 - cutoff) / cutoff + 1e-9) // run_length
        for n in range(num_runs, 0, -1):
            longer.insert(
                n * length // (num_runs + 1),
                (chr(0x5E00 + n) + chr(0x6E00 + n))[:run_length],
            )
        pairs.append(("".join(text), "".join(longer)))
    assert_all_pairs_are_candidates(spark, pairs, cutoff)


def test_unrelated_texts_rarely_share_a_blocking_key(spark):
    rng = random.Random(0)
    lengths = [27, 35, 45, 60, 80, 400]
    search = build_search(
        spark, [[random_words(rng, n) for _ in range(200)] for n in lengths]
    )
    key_rows = (
        search._keys(AT_CUTOFF)
        .groupBy("length", "id")
        .agg(F.collect_set("key"))
        .collect()
    )
    for length in lengths:
        key_sets = [set(row[-1]) for row in key_rows if row.length == length]
        overlaps = [
            not left.isdisjoint(right) for left, right in combinations(key_sets, 2)
        ]
        assert sum(overlaps) < 0.04 * len(overlaps)


def test_word_common_to_all_texts_is_not_a_blocking_key(spark):
    rng = random.Random(1)
    search = build_search(
        spark, [[f"Прикладная {random_words(rng, 36)}" for _ in range(300)]]
    )
    key_counts_df = search._keys(AT_CUTOFF).groupBy("key").count()
    assert key_counts_df.agg(F.max("count")).first()[0] < 30


def test_long_sample_spellings_produce_few_candidate_pairs(spark, sample_season):
    names_df = bachelor.program_spelling_map(spark, sample_season).where(
        "field = 'program'"
    )
    long_names_df = names_df.selectExpr("field", "value AS text").where(
        "length(text) > 32"
    )
    search = FuzzySearch.among(long_names_df, CUTOFF)
    num_pairs = search.count * (search.count - 1)
    key_groups = search._keys(AT_CUTOFF).groupBy("key")
    assert 0 < search.meetings(AT_CUTOFF, search.allowance).count() < 0.05 * num_pairs
    assert (
        key_groups.count().selectExpr("sum(count * (count - 1))").first()[0]
        < 6 * num_pairs
    )


@pytest.mark.parametrize("tile_rows", TILE_SIZES)
def test_spelling_map_matches_brute_force(spark, tile_rows):
    rng = random.Random(1)
    fields = {"a": make_vocabulary(1), "b": make_vocabulary(1)[::3]}
    frequencies = {
        (field, value): rng.randint(1, 4) for field in fields for value in fields[field]
    }
    expected = []
    for (field, value), count in frequencies.items():
        closest = brute_force_closest(value, fields[field])
        use_closest = frequencies.get((field, closest), 0) > count
        expected.append(
            (field, value, count, closest, closest if use_closest else value)
        )

    df = make_df(spark, USES_SCHEMA, [row[:3] for row in expected])
    assert to_multiset(spelling_map(df, CUTOFF, tile_rows)) == to_multiset(expected)


@pytest.mark.parametrize("tile_rows", TILE_SIZES)
def test_closest_match_search_matches_brute_force(spark, tile_rows):
    values = make_vocabulary(2)[::2]
    candidates = make_vocabulary(2)[::3]
    input_dfs = (
        make_df(spark, "t string", zip([*texts, None]))
        for texts in (values, candidates)
    )
    actual = as_dict(
        find_closest_matches(*input_dfs, CUTOFF, tile_rows), "text", "closest"
    )
    assert actual == {value: brute_force_closest(value, candidates) for value in values}


def test_near_duplicates_are_resolved_without_cutoff_search(spark, monkeypatch):
    monkeypatch.delattr(fuzzy, "cutoff_fingerprints")
    variants = [f"Прикладная ботаника горных склонов {n}" for n in range(900)]
    result_df = spelling_map(
        make_df(spark, USES_SCHEMA, [("f", value, 1) for value in variants]), CUTOFF
    )
    closest = as_dict(result_df, "value", "closest")
    assert [closest[v] for v in variants[::37]] == [
        brute_force_closest(v, variants) for v in variants[::37]
    ]


def brute_force_pairs(records):
    scored = (
        (a, b, x, y, ratio(x, y)) for a, x in records for b, y in records if a < b
    )
    return to_multiset(pair for pair in scored if pair[-1] >= CUTOFF)


@pytest.mark.parametrize("tile_rows", TILE_SIZES)
def test_similar_records_match_brute_force(spark, tile_rows):
    texts = make_vocabulary(3)[1:] + make_vocabulary(3)[40:41] * 40
    random.Random(3).shuffle(texts)
    records = [(f"{n:03}", text) for n, text in enumerate(texts)]
    result_df = similar_records(
        make_df(spark, "c string, t string", records), CUTOFF, tile_rows
    )
    assert to_multiset(result_df) == brute_force_pairs(records)


@pytest.mark.parametrize("typos", [2, 5])
def test_finds_all_similar_pairs_at_small_and_large_edit_distances(spark, typos):
    rng = random.Random(4)
    names = ["".join(rng.choices(LETTERS, k=42)) for _ in range(70)]
    texts = names + [misspell(rng, name, typos) for name in names]
    records = [(f"{n:03}", text) for n, text in enumerate(texts)]

    actual = to_multiset(
        similar_records(make_df(spark, "c string, t string", records), CUTOFF, 16)
    )
    assert actual == brute_force_pairs(records)
    assert actual.total() > 50


def test_finds_latin_homoglyphs_among_thousands_of_names(spark):
    rng = random.Random(5)
    names = [f"{random_words(rng, 12)} аео {random_words(rng, 9)}" for _ in range(4200)]
    expected = {(name, name.replace(" аео ", " aeo ")) for name in names[:100]}
    records = [
        (f"{n:04}", text) for n, text in enumerate(names + [b for _, b in expected])
    ]
    result_df = similar_records(make_df(spark, "c string, t string", records), CUTOFF)
    assert to_multiset(result_df.select("text_a", "text_b")) == to_multiset(expected)


def test_name_search_does_not_materialize_a_row_per_fingerprint(spark, monkeypatch):
    def materialize_spy(df, purpose, materialize=fuzzy.materialize):
        row_counts.append((df := materialize(df, purpose)).count())
        return df

    rng, row_counts = random.Random(6), []
    monkeypatch.setattr(fuzzy, "materialize", materialize_spy)
    names = [random_words(rng, 27) for _ in range(80)]
    texts = names + [misspell(rng, name, 2) for name in names]
    records = [(f"{n:03}", text) for n, text in enumerate(texts)]
    result_df = similar_records(
        make_df(spark, "c string, t string", records), CUTOFF, 16
    )
    assert to_multiset(result_df) == brute_force_pairs(records)
    assert sum(row_counts) < 4 * len(records)


@pytest.mark.parametrize("cutoff", [0.6, 0.8, CUTOFF, 0.95])
@pytest.mark.parametrize("sides", [(0,), (-1, 1)])
def test_tile_search_retains_all_similar_pairs_with_a_short_text(
    monkeypatch, cutoff, sides
):
    monkeypatch.setattr(masked_pairs, "_TEXTS_AT_ONCE", 64)
    monkeypatch.setattr(masked_pairs, "_PAIRS_HELD", 50)
    rng = random.Random(7)
    max_length = masked_pairs.max_short_text_length(cutoff)
    names = [
        "".join(rng.choices(LETTERS + "\0", k=n))
        for n in (0, 3, 5, max_length // 2, max_length)
    ]
    texts = list({misspell(rng, name, rng.randrange(5)): None for name in names * 25})
    side = rng.choices(sides, k=len(texts))
    tile = pa.record_batch({"id": range(len(texts)), "text": texts, "side": side})
    actual = pa.Table.from_batches(masked_pairs.find_similar_pairs([tile], cutoff))
    eligible = {
        (a, b) for a, b in permutations(range(len(texts)), 2) if side[a] == -side[b]
    }
    eligible = {
        (a, b) for a, b in eligible if min(len(texts[a]), len(texts[b])) <= max_length
    }
    similar = {(a, b) for a, b in eligible if ratio(texts[a], texts[b]) >= cutoff}
    assert set() < similar <= set(zip(*actual.to_pydict().values())) < eligible


def test_spelling_corrections_are_not_transitive(spark):
    actual = get_canonical_spellings(
        spark, {"abcdefghij": 1, "abcdefghix": 2, "abcdefghyx": 3}
    )
    assert (actual["abcdefghij"], actual["abcdefghix"]) == ("abcdefghix", "abcdefghyx")


def test_no_fallback_when_closest_match_is_less_frequent(spark):
    actual = get_canonical_spellings(
        spark, {"abcdefghij": 1, "abcdefghiX": 2, "abcdefghYX": 3}
    )
    assert actual["abcdefghiX"] == "abcdefghiX"


def test_apply_spelling_map_ignores_nulls_unmapped_values_and_other_fields(spark):
    schema = "field string, value string, canonical string"
    mapping_df = make_df(spark, schema, [("a", "x", "y"), ("b", "z", "y")])
    df = make_df(spark, "a string", [("x",), ("z",), (None,)])
    assert to_multiset(apply_spelling_map(df, mapping_df, "a")) == to_multiset(
        [("y",), ("z",), (None,)]
    )


def test_statuses_are_corrected_at_cutoff_even_if_meaning_changes(spark):
    expected = {
        "Оплачен": "Оплачен",
        "Оплачен частичн": "Оплачен частично",
        "Неоплачен": "Оплачен",
        "Не оплачен": "Не оплачен",
        "": "",
        None: None,
    }
    df = make_df(spark, "s string", [(status,) for status in expected])
    result_df = df.select(
        "s", correct_spelling(F.col("s"), PAYMENT_STATUSES, STATUS_CUTOFF)
    )
    assert dict(result_df.collect()) == expected
