import random
from itertools import combinations

import numpy as np
import pytest

from matricula.llm import queries, queries_sql
from matricula.llm.arrays import Ragged, hash64, prefix_sums
from matricula.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from matricula.llm.superminhash import compute_signatures
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_tokens,
    generate_words,
    runs,
    find_connected_components,
    words,
)
from tests.support import to_multiset, make_df, run_sql


def brute_force_groups(docs, shingle_size):
    tokens_by_id = {row.doc_id: words(row.text) for row in docs.collect()}
    shingles = {
        doc_id: set(runs(tokens, min(shingle_size, len(tokens))) if tokens else ())
        for doc_id, tokens in tokens_by_id.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0
        and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = find_connected_components(shingles, edges)
    return to_multiset(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def signature_without_early_stop(elements, num_hashes):
    signature = [num_hashes << 32] * num_hashes
    for element in elements:
        permutation = list(range(num_hashes))
        for rank in range(num_hashes):
            hash_value = int(hash64(np.array([element]), rank)[0])
            swap_index = rank + ((hash_value >> 32) * (num_hashes - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = prefix_sums(np.array([1, 0, 2, 9, 40, 200]))
    sets = Ragged(hash64(np.arange(offsets[-1], dtype=np.uint64)), offsets)
    assert compute_signatures(sets, 16).tolist() == [
        signature_without_early_stop(s, 16) for s in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = hash64(np.arange(3000 * 40, dtype=np.uint64)).reshape(3000, 40)
    left, right = (
        Ragged(x.ravel(), 30 * np.arange(3001))
        for x in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = (compute_signatures(left, 128) == compute_signatures(right, 128)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.25 / 128


def test_groups_match_brute_force_for_clusters_chains_and_ties(spark):
    rng = random.Random(1)
    base = generate_words(1, 150)
    passage = generate_words(2, 60)
    long_text = generate_words(3, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        # Variants of an omitted base document, with pairwise similarities on both sides of the threshold.
        *(
            replace_tokens(base, rng.sample(range(150), rng.randint(2, 3)), f"c{n}")
            for n in range(150)
        ),
        *(passage + generate_words(100 + n, rng.randint(5, 30)) for n in range(150)),
        *(long_text[start : start + 100] for start in range(0, 300, 8)),
        # Boundary cases: 80 of 100 shingles shared (at the threshold) and 79 of 100 (just below).
        *(
            generate_words(seed, 104)[:size]
            for seed, size in [(4, 104), (4, 84), (5, 104), (5, 83)]
        ),
        generate_words(6, 60_000),
        replace_tokens(generate_words(6, 60_000), {59_999}),
    ]
    rng.shuffle(texts)
    docs = make_documents_df(spark, texts)
    groups_df = find_near_duplicate_groups(
        docs.repartition(3), MinHashConfig(block_shingles=4000)
    )
    assert to_multiset(groups_df) == brute_force_groups(docs, 5)


def test_sample_corpus_groups_match_brute_force_and_sql(spark, sample_season):
    docs = queries.read_table(spark, sample_season, "documents")
    actual = to_multiset(queries.near_duplicates(spark, sample_season))
    assert actual == brute_force_groups(docs, 4)
    assert actual == to_multiset(run_sql(sample_season, queries_sql.NEAR_DUPLICATES)[1])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 80))
    expected_rows = [
        (1, text, 7, "x"),
        (3, None, 7, "x"),
        (4, "b", 7, "y"),
        (None, text, None, None),
    ]
    duplicate_rows = [(1, text, 7, "x"), (2, text + " more", 7, "x"), (4, "a", 7, "x")]
    docs = make_df(
        spark,
        "doc_id long, text string, kept int, row string",
        duplicate_rows + expected_rows,
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
