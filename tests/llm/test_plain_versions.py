"""Compare full results on the sample corpus with plain Python reference implementations."""

import struct
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matricula.llm import queries
from matricula.llm.multiset_hash import (
    LANES,
    multiset_fingerprint,
    fingerprint_similarity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    find_connected_components,
)
from tests.support import to_multiset, make_df

# The seed used by Spark's xxhash64.
SEED = 42


@pytest.fixture(scope="module")
def texts(spark, sample_season):
    return [
        row.text
        for row in queries.read_table(spark, sample_season, "documents").collect()
    ]


def test_embedding_groups_match_brute_force(spark, sample_season, tmp_path):
    sample_df = queries.read_table(spark, sample_season, "embeddings")
    embeddings = [row.embedding for row in sample_df.collect()]
    # The sample has no near-duplicate vectors, so derive some from the existing embeddings.
    vectors = np.vstack(
        [
            embeddings,
            np.array(embeddings[:50]) + 0.1 * np.array(embeddings[50:100]),
            embeddings[:5],
        ]
    )
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert to_multiset(
        queries.embedding_duplicates(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_shards_are_balanced_and_ordered_by_text_hash(spark, texts, tmp_path):
    encoded_texts = [(text or "").encode() for text in [*texts, None, ""]]
    make_documents_df(spark, [*texts, None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.balanced_shards(spark, str(tmp_path)).orderBy("shard", "slot").collect()
    )

    sort_keys = np.array(
        [xxh64_intdigest(text, SEED) for text in encoded_texts], np.uint64
    ).view(np.int64)
    expected = [
        (i, len(encoded_texts[i]) + 1, crc32(encoded_texts[i]))
        for i in sort_keys.argsort(kind="stable")
    ]
    assert [row[:3] for row in rows] == expected
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == queries.SHARDS
    assert abs(shard_sizes - shard_sizes.mean()).max() < max(map(len, encoded_texts))


def reference_fingerprint(text):
    lane_sums = np.zeros(LANES, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = sha256(paragraph.encode()).digest()
        seeds = (
            xxh64_intdigest(struct.pack("<i", lane), SEED) for lane in range(LANES)
        )
        lane_hashes = np.array(
            [xxh64_intdigest(digest, seed) for seed in seeds], np.uint64
        )
        lane_sums += lane_hashes.view(np.int64) >> 48
    return lane_sums


def test_fingerprints_and_cosine_similarity_match_reference(spark, texts):
    input_texts = [*texts[:100], *EDGE_CASE_TEXTS]
    suffix = "\nOne more paragraph."
    original_col, extended_col = (
        multiset_fingerprint(F.concat_ws("", "text", F.lit(end)))
        for end in ("", suffix)
    )
    rows = (
        make_documents_df(spark, input_texts)
        .select(
            "text", original_col, fingerprint_similarity(original_col, extended_col)
        )
        .collect()
    )
    for text, fingerprint, similarity in rows:
        original = reference_fingerprint(text)
        extended = reference_fingerprint((text or "") + suffix)
        assert fingerprint == original.tolist()
        norm_product = np.linalg.norm(original) * np.linalg.norm(extended)
        assert similarity == pytest.approx(original @ extended / (norm_product or 1))
