import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matricula.llm import shared_keys
from tests.support import to_multiset, get_final_plan, make_df


def explode_keys(docs):
    return docs.select("doc_id", F.explode("keys").alias("key"))


def make_corpus(num_docs):
    """Generate documents that each have hot key 0, a unique key and two random, possibly shared keys."""
    rng = random.Random(num_docs)
    return [
        (doc_id, [0, -doc_id - 1, *rng.choices(range(1, num_docs), k=2)])
        for doc_id in range(num_docs)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"SAMPLED_ONE_IN": 2, "HOT_FROM": 1},
        {"SAMPLED_ONE_IN": 1, "MOST_HOT_KEYS": 3},
    ],
)
def test_aggregates_are_exact_regardless_of_hot_key_settings(
    spark, monkeypatch, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(shared_keys, name, value)
    doc_ids_by_key = defaultdict(list)
    for doc_id, keys in make_corpus(300):
        for key in keys:
            doc_ids_by_key[key].append(doc_id)
    expected = [
        (doc_id, key, len(ids), min(ids))
        for key, ids in doc_ids_by_key.items()
        for doc_id in ids
    ]

    docs = make_df(spark, "doc_id long, keys array<long>", make_corpus(300))
    shared_df = shared_keys.find_rows_with_shared_key(
        docs, explode_keys, "key", earliest=F.min("doc_id")
    )
    result_df = shared_df.select("doc_id", "key", "holders", "earliest")
    assert to_multiset(result_df) == to_multiset(row for row in expected if row[2] > 1)


def test_hot_key_is_distributed_across_partitions(spark, set_options):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_df(spark, "doc_id long, keys array<long>", make_corpus(3000))
    files = shared_keys.find_rows_with_shared_key(
        docs, explode_keys, "key"
    ).inputFiles()
    checkpoint_df = spark.read.parquet(
        *(path for path in files if "shared-keys" in path)
    )
    counts_by_file = (
        checkpoint_df.filter("key = 0").groupBy("_metadata.file_path").count().collect()
    )
    assert sum(count for _, count in counts_by_file) == 3000
    assert max(count for _, count in counts_by_file) < 3000 / 6


def test_checkpoint_is_scanned_once_for_hot_and_cold_keys(spark, set_options):
    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    docs = make_df(spark, "doc_id long, keys array<long>", make_corpus(3000))
    shared_df = shared_keys.find_rows_with_shared_key(docs, explode_keys, "key")
    assert get_final_plan(shared_df).count("matricula-shared-keys") == 1
    assert to_multiset(shared_df.filter("key = 0").select("holders")) == to_multiset(
        [(3000,)] * 3000
    )
