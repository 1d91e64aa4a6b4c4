import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from matricula.llm import passages, queries, shared_keys, substring_dedup
from matricula.llm.arrays import index_in
from matricula.llm.compact_windows import compact_windows
from matricula.llm.passages import SubstringDedupConfig
from matricula.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_tokens,
    generate_words,
    runs,
    words,
)
from tests.support import to_multiset, get_executed_plan, get_final_plan, make_df


def find_wide_nodes(ranks, left, right, min_width):
    if right - left + 1 < min_width:
        return []
    root = min(range(left, right + 1), key=ranks.__getitem__)
    subtrees = [
        find_wide_nodes(ranks, *bounds, min_width)
        for bounds in ((left, root - 1), (root + 1, right))
    ]
    return [*subtrees[0], (left, root, right), *subtrees[1]]


def find_exact_repeats(docs, ngram_size):
    """Map each doc_id to the word positions covered by n-grams that also occur under a lower doc_id."""
    seen, repeats = set(), {}
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        ngram_hashes = list(map(hash, runs(words(text), ngram_size)))
        starts = [
            start for start, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ]
        repeats[doc_id] = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        seen.update(ngram_hashes)
    return repeats


def is_jaccard_similar(left, right, threshold_pct):
    return 100 * len(left & right) >= threshold_pct * len(left | right)


def get_removed_positions(docs, result_df):
    """Map each doc_id to its removed word positions, asserting that the output text agrees with the spans."""
    texts = dict(docs.select("doc_id", "text").collect())
    removed = {}
    for row in result_df.collect():
        text, positions = texts[row.doc_id], set()
        for start, end in reversed(row.spans):
            positions |= set(range(len(words(text[:start])), len(words(text[:end]))))
            text = text[:start] + text[end:]
        assert (row.text, row.removed_words) == (text, len(positions))
        assert bool(row.source_ids) == bool(positions)
        removed[row.doc_id] = positions
    return removed


@settings(deadline=None)
@given(st.lists(st.integers(1, 999), unique=True, max_size=60), st.integers(1, 9))
def test_compact_windows_match_wide_cartesian_tree_nodes(ranks, width):
    padded = [0, *ranks, 0]
    windows = compact_windows(np.array(padded, np.uint32), width)
    expected = find_wide_nodes(padded, 1, len(ranks), width)
    assert list(zip(windows.left, windows.first, windows.right)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=60), st.integers(1, 6))
def test_every_subsequence_is_in_one_window_despite_ties(ranks, width):
    padded = [0, *ranks, 0]
    windows = compact_windows(np.array(padded, np.uint32), width)
    covered = [
        (start, padded[min_index])
        for min_index, first, end in zip(windows.first, *windows.starts(width))
        for start in range(first, end)
    ]
    assert covered == [
        (start, min(run)) for start, run in enumerate(runs(padded, width)) if min(run)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(2, 14), min_size=1, max_size=30), min_size=2, max_size=4
    ),
    st.integers(1, 12),
    st.sampled_from([50, 80, 100]),
)
def test_candidate_verification_matches_brute_force(texts, width, threshold_pct):
    query, *sources = texts
    padded_query = [0] * width + query + [0] * width
    padded_sources = [1] * width + [
        value for source in sources for value in source + [1] * width
    ]
    source_sets = [set(run) for source in sources for run in runs(source, width)]
    expected = [
        start
        for start, run in enumerate(runs(query, width), width)
        if any(
            is_jaccard_similar(set(run), source_set, threshold_pct)
            for source_set in source_sets
        )
    ]
    query_array = np.array(padded_query, np.uint64)
    source_array = np.array(padded_sources, np.uint64)
    candidate_mask = np.ones(len(padded_query) - width + 1, bool)
    config = SubstringDedupConfig(width, 1, threshold_pct)
    starts, source_starts = passages._find_matching_runs(
        query_array,
        source_array,
        index_in(query_array, source_array),
        candidate_mask,
        config,
    )
    assert starts.tolist() == expected
    for start, source_start in zip(starts, source_starts):
        assert is_jaccard_similar(
            set(padded_query[start:][:width]),
            set(padded_sources[source_start:][:width]),
            threshold_pct,
        )


def to_list_array(rows):
    structs = pa.RecordBatch.from_pylist(rows).to_struct_array()
    return pa.ListArray.from_arrays([0, len(rows)], structs)


def split_into_chunks(texts):
    chunk_size = passages.SHINGLES_PER_CHUNK
    return [
        {
            "source": doc_id,
            "edition": 0,
            "piece": start // chunk_size,
            "shingles": text[start:][:chunk_size],
        }
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text), chunk_size)
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.integers(1, 12), st.sampled_from([50, 80, 100]))
def test_match_tile_finds_same_earliest_source_as_brute_force(
    seed, width, threshold_pct
):
    rng, key = random.Random(seed), 2
    texts = [rng.choices(range(2, 15), k=rng.randint(width, 90)) for _ in range(4)]
    all_runs = [
        (doc_id, start, set(run))
        for doc_id, text in enumerate(texts)
        for start, run in enumerate(runs(text, width))
    ]
    query_runs = [
        {"doc_id": doc_id, "edition": 0, "run": start} for doc_id, start, _ in all_runs
    ]
    chunks = to_list_array(split_into_chunks(texts))
    tile = {
        "shingle": [key],
        "runs": to_list_array(query_runs),
        "own_pieces": chunks,
        "pieces": chunks,
    }
    matches = passages.match_tile(
        pa.record_batch(tile), SubstringDedupConfig(width, 1, threshold_pct)
    ).to_pylist()
    assert {(row["doc_id"], row["run"]): row["source"] for row in matches} == {
        (doc_id, start): source_id
        for source_id, _, source_run in reversed(all_runs)
        if key in source_run
        for doc_id, start, run in all_runs
        if source_id < doc_id and is_jaccard_similar(run, source_run, threshold_pct)
    }


def test_removes_passages_from_all_but_first_document(spark):
    passage = generate_words(0, 120)
    docs = make_documents_df(
        spark,
        [
            generate_words(1, 30) + passage + generate_words(2, 30) + passage,
            generate_words(3, 10)
            + [word.replace("a", "A") for word in passage[20:70]]
            + generate_words(4, 10),
            generate_words(5, 10) + passage[20:69] + generate_words(6, 10),
            generate_words(7, 10)
            + replace_tokens(passage, {30, 90})
            + generate_words(8, 10),
            passage[:40] + ["inserted"] + passage[40:80] + generate_words(9, 5),
            replace_tokens(passage, set(range(0, 120, 10))),
            passage,
        ],
    )
    expected = [(), range(10, 60), (), range(10, 130), range(81), (), range(120)]
    result_df = remove_repeated_passages(docs)
    assert get_removed_positions(docs, result_df) == dict(enumerate(map(set, expected)))
    assert get_final_plan(result_df.filter("text != ''")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "rule",
    [
        SubstringDedupConfig(percent=100),
        SubstringDedupConfig(12, 3, 100, hashes=4, enough=4),
    ],
)
def test_detects_exact_duplicates_despite_earlier_partial_matches(spark, rule):
    rng, min_words = random.Random(2), rule.min_words
    pool = generate_words(0, 30 * min_words)

    def sample_excerpt(max_words):
        start = rng.randrange(len(pool))
        return pool[
            start : start + rng.randint(min_words // 2, max_words)
        ] + generate_words(rng.random(), 2)

    fragments = [
        sample_excerpt(min_words - 1)
        + sample_excerpt(min_words - 1)
        + sample_excerpt(min_words - 1)
        for _ in range(40)
    ]
    texts = fragments + [
        sample_excerpt(2 * min_words) + sample_excerpt(min_words + 2) for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "again " * 900,
        generate_words(1, 90_000),
        generate_words(1, 90_000)[-min_words:],
    ]
    docs = make_documents_df(spark, texts)
    result_df = remove_repeated_passages(docs.repartition(3), rule)
    assert get_removed_positions(docs, result_df) == find_exact_repeats(docs, min_words)


def test_detects_near_duplicates_regardless_of_common_phrase_rate(spark):
    rng = random.Random(3)
    rates = [0, 0.3, 0.6, 1] * 100
    originals = [generate_words(seed, 99) for seed in range(len(rates))]
    common_phrases = [
        phrase
        for text, rate in zip(originals, rates)
        for phrase in runs(text, 5)
        if rng.random() < rate
    ]
    rng.shuffle(common_phrases)
    earlier_texts = [
        [word for phrase in common_phrases[n::900] for word in phrase]
        for n in range(900)
    ]
    # Editing the middle word changes every 50-word window, so no exact match remains.
    docs = make_documents_df(
        spark,
        [
            *earlier_texts,
            *originals,
            *(replace_tokens(text, {49}) for text in originals),
        ],
    )
    removed_counts = [
        row.removed_words for row in sorted(remove_repeated_passages(docs).collect())
    ]
    detected_by_rate = Counter(
        rate for rate, count in zip(rates, removed_counts[-len(rates) :]) if count == 99
    )
    assert not any(removed_counts[: -len(rates)])
    assert all(detected_by_rate[rate] >= 98 for rate in rates), detected_by_rate


def test_detects_near_duplicate_when_source_repeats_middle_section(spark):
    originals = [generate_words(seed, 60) for seed in range(30)]
    sources = [
        text[18:42] + generate_words(100 + n, 3) + text
        for n, text in enumerate(originals)
    ]
    docs = make_documents_df(
        spark, [*sources, *(replace_tokens(text, {30}) for text in originals)]
    )
    removed = get_removed_positions(docs, remove_repeated_passages(docs))
    assert sum(positions == set(range(60)) for positions in removed.values()) >= 27


def find_near_repeats(texts, config):
    """Yield the word positions that must and may be removed from each text, found by brute force."""
    id_columns = {"doc_id": range(len(texts)), "edition": [0] * len(texts)}
    batch = pa.record_batch(id_columns | {"text": [" ".join(text) for text in texts]})
    min_hashes = defaultdict(set)
    for window in passages.compute_windows(batch, config).to_pylist():
        for start in range(window["first"], window["end"]):
            min_hashes[window["doc_id"], start].add(window["min_hash"])
    earlier_runs = []
    for doc_id, text in enumerate(texts):
        doc_runs = runs(list(map(hash, runs(text, config.shingle_words))), config.width)
        required, allowed = set(), set()
        for start, run in enumerate(doc_runs):
            shingles = set(run)
            positions = range(start, start + config.min_words)
            for source_shingles, source_hashes in earlier_runs:
                if is_jaccard_similar(shingles, source_shingles, config.percent):
                    allowed.update(positions)
                    num_matching_hashes = len(min_hashes[doc_id, start] & source_hashes)
                    if (
                        num_matching_hashes >= config.enough
                        and {run[0], run[-1]} <= source_shingles
                    ):
                        required.update(positions)
        earlier_runs += [
            (set(run), min_hashes[doc_id, start]) for start, run in enumerate(doc_runs)
        ]
        yield required, allowed


def test_detects_near_duplicates_despite_earlier_fragments_and_variants(spark):
    clusters = []
    for seed in range(30):
        text = generate_words(seed, 60)
        fragment = (
            generate_words(100 + seed, 10) + text[8:52] + generate_words(200 + seed, 10)
        )
        clusters.append([fragment, text, text, replace_tokens(text, {30})])
        text = generate_words(300 + seed, 60)
        clusters.append(
            [
                replace_tokens(text, {20}),
                text,
                replace_tokens(text, {35}),
                replace_tokens(text, {15, 40}),
            ]
        )
    for seed in range(400, 405):
        text = generate_words(seed, 52)
        variants = [
            replace_tokens(text, {6 + n % 12, 32 + n % 13}, f"v{n}-") for n in range(40)
        ]
        clusters.append([*variants, text, replace_tokens(text, {25})])
    docs = make_documents_df(spark, [text for cluster in clusters for text in cluster])
    removed = get_removed_positions(
        docs, remove_repeated_passages(docs, SubstringDedupConfig(percent=80))
    )
    bounds = [
        pair
        for cluster in clusters
        for pair in find_near_repeats(cluster, SubstringDedupConfig(percent=80))
    ]
    assert sum(bool(required) for required, _ in bounds) > 100
    assert [
        doc_id
        for doc_id, (required, allowed) in enumerate(bounds)
        if not required <= removed[doc_id] <= allowed
    ] == []


def make_templated_texts(count):
    """Yield texts from a synthetic 50-word template with six slots. Any two differ in at least two slots."""
    template = generate_words(7, 50)
    variant_ids = random.Random(7).sample(range(6**5), count)
    for variant_id in variant_ids:
        choices = [variant_id // 6**slot % 6 for slot in range(5)]
        slots = dict(zip(range(7, 43, 7), [*choices, sum(choices) % 6]))
        yield [
            f"slot{n}-{slots[n]}" if n in slots else word
            for n, word in enumerate(template)
        ]


def test_templated_texts_are_matched_without_quadratic_checkpoint_growth(
    spark, monkeypatch
):
    def checkpoint_spy(df, purpose, checkpoint=substring_dedup.checkpoint):
        row_counts[num_texts] += (df := checkpoint(df, purpose)).count()
        return df

    row_counts = Counter()
    for module in (substring_dedup, shared_keys):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    for num_texts in (500, 1000):
        texts = list(make_templated_texts(num_texts))
        # Change one slot, so each variant just meets the similarity threshold for a few of the texts.
        near_duplicates = [
            [*a[:7], b[7], *a[8:]] for a, b in zip(texts[-40:], texts) if a[7] != b[7]
        ]
        result_df = remove_repeated_passages(
            make_documents_df(spark, [*texts, *near_duplicates])
        )
        removed_counts = [row.removed_words for row in sorted(result_df.collect())]
        assert not any(removed_counts[:num_texts])
        assert removed_counts[num_texts:].count(50) >= 0.9 * len(near_duplicates)
    assert row_counts[1000] < 2.3 * row_counts[500], row_counts


def test_removes_all_exact_duplicates_from_sample_corpus_with_few_false_positives(
    spark, sample_season
):
    docs = queries.read_table(spark, sample_season, "documents")
    removed = get_removed_positions(
        docs, queries.repeated_passages(spark, sample_season)
    )
    required = find_exact_repeats(docs, 50)
    allowed = find_exact_repeats(docs, 5)
    assert sum(map(bool, required.values())) > 50
    for doc_id, positions in removed.items():
        assert required[doc_id] <= positions
        assert len(positions - allowed[doc_id]) <= 0.05 * len(positions)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    first = " ".join(generate_words(1, 60))
    second = " ".join(generate_words(2, 60))
    rows = [(1, first), (1, first), (1, second), (1, "x " + second), (None, first)]
    later_rows = [
        (2, "é " + first),
        (2, "é " + first),
        (2, second + " y"),
        (2, None),
        (2, "short"),
    ]
    schema = "doc_id long, text string, edition string, Spans int"
    result_df = remove_repeated_passages(
        make_df(spark, schema, [(*r, "e", 1) for r in rows + later_rows])
    )
    rows += [(2, "é "), (2, "é "), (2, "y"), (2, None), (2, "short")]
    assert result_df.columns == [
        "doc_id",
        "text",
        "edition",
        "Spans",
        "removed_words",
        "source_ids",
    ]
    assert to_multiset(result_df.select("doc_id", "text", "edition")) == to_multiset(
        (*row, "e") for row in rows
    )


def test_duplicate_documents_do_not_write_one_row_per_window(spark, monkeypatch):
    def parquet_spy(writer, path, *args, parquet=DataFrameWriter.parquet, **kwargs):
        parquet(writer, path, *args, **kwargs)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    row_counts = []
    docs = make_documents_df(spark, [generate_words(1, 3000)] * 10)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert to_multiset(remove_repeated_passages(docs).select("removed_words")) == {
        (0,): 1,
        (3000,): 9,
    }
    assert 0 < max(row_counts) < 1000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_small_files_with_large_rows_are_not_broadcast(spark, monkeypatch):
    def checkpoint_spy(df, purpose, checkpoint=substring_dedup.checkpoint):
        plans.append(get_executed_plan(df))
        return checkpoint(df, purpose)

    plans = []
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(substring_dedup, "checkpoint", checkpoint_spy)
    result_df = remove_repeated_passages(
        make_documents_df(spark, [generate_words(1, 60)] * 2)
    )
    plans.append(get_executed_plan(result_df))
    broadcast_joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and not any("edition" in join for join in broadcast_joins)
    assert to_multiset(result_df.select("removed_words")) == to_multiset([(0,), (60,)])
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_caps_arrow_batch_size_and_restores_session_config(
    spark, monkeypatch, set_options
):
    def checkpoint_spy(df, purpose, checkpoint=substring_dedup.checkpoint):
        observed_limits.add(spark.conf.get(config_key))
        return checkpoint(df, purpose)

    observed_limits = set()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_options({config_key: "256m"})
    monkeypatch.setattr(substring_dedup, "checkpoint", checkpoint_spy)
    remove_repeated_passages(make_documents_df(spark, [generate_words(1, 60)]))
    assert (observed_limits, spark.conf.get(config_key)) == ({str(2 << 20)}, "256m")
