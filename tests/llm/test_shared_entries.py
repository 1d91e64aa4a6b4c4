from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matricula.llm.shared_entries import ENTRIES_PER_SHARD, find_shared_entries
from tests.support import to_multiset

ENTRY_SCHEMA = "doc_id long, edition long, key long, place int"
ENTRY_DTYPE = np.dtype(
    [("doc_id", "i8"), ("edition", "i8"), ("key", "i8"), ("place", "i4")]
)
AGGREGATE_COLUMNS = [
    "holders",
    "top",
    "origin_doc_id",
    "origin_edition",
    "origin_place",
]
RESULT_SCHEMA = f"{ENTRY_SCHEMA}, {' long, '.join(AGGREGATE_COLUMNS)} int"


def run_shared_entries(spark, rows, expected=1):
    entries_df = spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(2)
    return find_shared_entries(
        entries_df,
        lambda batches: batches,
        ENTRY_DTYPE,
        "key",
        AGGREGATE_COLUMNS,
        F.lit(expected),
    )


def test_aggregates_hot_and_rare_keys_using_few_packed_rows(spark):
    rng, entries_by_key = Random(1), defaultdict(list)
    rows = [
        (doc_id, rng.choice([-(2**63), 2**63 - 1]), key, rng.randrange(50))
        for doc_id in range(-1500, 1500)
        for key in (
            -7,
            -7,
            10**15 + doc_id % 3,
            rng.randrange(5000),
            rng.getrandbits(63),
        )
    ]
    for doc_id, edition, key, position in rows:
        entries_by_key[key].append((doc_id, edition, position))
    aggregates = {
        key: (len(entries), max(entries)[0], *min(entries))
        for key, entries in entries_by_key.items()
    }
    expected = [
        (*row, *aggregates[row[2]]) for row in rows if aggregates[row[2]][0] > 1
    ]

    result = run_shared_entries(spark, rows)
    assert -7 in result.hot_totals["key"]
    assert result.parcels.count() <= result.shards**2 < len(expected) / 100
    assert to_multiset(
        result.each(lambda batch: [batch], RESULT_SCHEMA)
    ) == to_multiset(expected)

    def get_distinct_doc_keys(batch):
        return (
            pa.table(batch).group_by(["doc_id", "edition"]).aggregate([]).to_batches()
        )

    expected_doc_keys = to_multiset({row[:2] for row in expected})
    assert (
        to_multiset(result.by_text(get_distinct_doc_keys, "doc_id long, edition long"))
        == expected_doc_keys
    )


@pytest.mark.parametrize("count", [0, 12])
def test_shard_count_scales_with_entries_and_unique_keys_are_excluded(spark, count):
    result = run_shared_entries(
        spark, [(n, 0, n, 0) for n in range(count)], expected=ENTRIES_PER_SHARD
    )
    assert result.shards >= max(count, 1)
    assert result.by_text(lambda batch: [batch], RESULT_SCHEMA).isEmpty()
