import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matricula.llm import mixing, queries
from matricula.llm.mixing import mix_sources, mix_documents, pfair_schedule
from tests.support import to_multiset, make_df

SCHEMA = "doc_id long, source string, size long"


def assert_proportional_mix(pieces, weights, block_size):
    """Assert that pieces are contiguous and each source stays less than one block from its share.

    Return the total size of the mixture.
    """
    total_size, source_sizes = 0, Counter()
    for piece in sorted(pieces, key=lambda piece: piece.position):
        assert (piece.position, piece.slot) == (total_size, total_size // block_size)
        assert piece.release <= piece.slot < piece.deadline
        assert (
            0 <= piece.piece_start < piece.piece_start + piece.piece_size <= piece.size
        )
        total_size += piece.piece_size
        source_sizes[piece.source] += piece.piece_size
        assert all(
            abs(source_sizes[s] - share * total_size) < block_size
            for s, share in weights.items()
        )
    return total_size


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_pfair_schedule_keeps_lag_below_one_block(quotas):
    period, block_counts = sum(quotas), Counter()
    for n_slots, source in enumerate(pfair_schedule(quotas), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[n] * period - q * n_slots) < period
            for n, q in enumerate(quotas)
        )
    assert [block_counts[source] for source in range(len(quotas))] == quotas


@pytest.mark.parametrize("blocks", [None, 403])
def test_skewed_corpus_mixture_matches_target_weights(spark, blocks):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None, "unwanted"], [12, 3, 1, 1], k=1500)
    docs = make_df(
        spark, SCHEMA, [(n, s, rng.randint(1, 150)) for n, s in enumerate(sources)]
    )
    weights = {"web": 0.45, "books": 0.3, None: 0.25}
    input_weights = weights | {"absent": 0.5, "unwanted": 0}
    sizes = mixing.compute_source_sizes(docs, F.col("size"))
    n_blocks = blocks or mixing.max_blocks_without_repeats(sizes, input_weights, 100)
    pieces = mix_sources(docs, input_weights, F.col("size"), 100, n_blocks).collect()
    total_size = assert_proportional_mix(pieces, weights, 100)
    assert (
        max(Counter((p.doc_id, p.epoch, p.piece_start) for p in pieces).values()) == 1
    )
    if blocks:
        assert total_size == 100 * blocks
        assert {piece.source for piece in pieces if piece.epoch} == {None}
    else:
        limiting_source_size = sum(
            row.size for row in docs.collect() if row.source is None
        )
        assert total_size == limiting_source_size // 100 * 4 * 100
        assert not any(piece.epoch for piece in pieces)
    repartitioned_mixture = mix_sources(
        docs.repartition(7), input_weights, F.col("size"), 100, n_blocks
    )
    assert to_multiset(repartitioned_mixture) == to_multiset(pieces)


def test_interleaves_whole_documents_and_preserves_columns(spark):
    rows = [(None, "a", None, "x")] * 4 + [
        (1, "b", 0, "y"),
        (1, "b", -3, "y"),
        (2, "c", 1, "z"),
    ]
    docs = make_df(spark, f"{SCHEMA}, slot string", rows)
    mixed = mix_documents(docs, {"a": 2, "b": 1}, F.col("size"), 1).collect()
    assert [row.source for row in mixed] == list("aabaab")
    assert to_multiset(mixed) == to_multiset(rows[:6])


def test_epoch_count_can_exceed_max_array_size(spark):
    docs = make_df(spark, SCHEMA, [(1, "a", 1)])
    pieces = mix_sources(docs, {"a": 1}, F.col("size"), 4096, blocks=1 << 20).take(5)
    assert len({piece.epoch for piece in pieces}) == 5
    assert all(piece.position == piece.epoch for piece in pieces)


@pytest.mark.parametrize("epochs", [3, 4, 9, 10, 100])
def test_multistep_epoch_expansion_emits_each_epoch_once(spark, monkeypatch, epochs):
    monkeypatch.setattr(mixing, "EPOCHS_AT_ONCE", 3)
    docs = make_df(
        spark, SCHEMA, [(0, "tiny", 5), *((n, "web", 7) for n in range(1, 41))]
    )
    mixture = mix_sources(
        docs, {"tiny": 1, "web": 1}, F.col("size"), 5, blocks=2 * epochs
    )
    pieces = mixture.withColumn("task", F.spark_partition_id()).collect()
    assert assert_proportional_mix(pieces, {"tiny": 0.5, "web": 0.5}, 5) == 10 * epochs
    repeated_pieces = [piece for piece in pieces if piece.source == "tiny"]
    assert sorted(piece.epoch for piece in repeated_pieces) == list(range(epochs))
    assert max(Counter(piece.task for piece in repeated_pieces).values()) <= 33


@pytest.mark.parametrize("more", [[], [(400, "new", 3000)]])
def test_planned_mixture_covers_all_document_bytes(spark, more):
    rows = [(n, "web" if n % 4 else "books", 2000 + n) for n in range(400)] + more
    docs = make_df(spark, SCHEMA, rows)
    pieces = mix_sources(
        docs, **queries.build_mixture_args(docs, F.col("size"))
    ).collect()
    assert_proportional_mix(
        pieces,
        {piece.source: piece.weight for piece in pieces},
        queries.MIX_BLOCK_BYTES,
    )
    first_epoch_sizes = Counter()
    for piece in pieces:
        first_epoch_sizes[piece.doc_id] += piece.piece_size * (piece.epoch == 0)
    assert first_epoch_sizes == {doc_id: size for doc_id, _, size in rows}


def test_temperature_weights_stay_accurate_for_tiny_source():
    weights = mixing.temperature_weights({"note": 3_000, "web": 10**14}, 0.5)
    assert weights["web"] / weights["note"] == pytest.approx(
        (10**14 / 3_000) ** 0.5, rel=0.1
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "a", 1, note) for note in "stuvwxyz"]
    input_dfs = (
        make_df(spark, f"{SCHEMA}, note string", rows[::step]) for step in (1, -1)
    )
    forward_result, reversed_result = (
        mix_documents(docs, {"a": 1}, F.col("size"), 1).collect() for docs in input_dfs
    )
    assert forward_result == reversed_result


def test_empty_input_or_weights_return_no_rows(spark):
    assert (
        mix_sources(make_df(spark, SCHEMA, []), {"a": 1}, F.lit(1), 1, 5).collect()
        == []
    )
    assert (
        mix_sources(make_df(spark, SCHEMA, [(1, "a", 1)]), {}, F.lit(1), 1).collect()
        == []
    )


def test_rejects_weights_with_excessive_schedule_period(spark):
    docs = make_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 1)])
    with pytest.raises(ValueError, match="Round the weights"):
        mix_sources(docs, {"a": 2**0.5, "b": 1}, F.lit(1), 1)


def test_full_sample_corpus_is_scheduled_earliest_deadline_first(spark, sample_season):
    pieces = queries.source_mixture(spark, sample_season).collect()
    weights = {piece.source: piece.weight for piece in pieces}
    assert sum(weights.values()) == pytest.approx(1)
    assert assert_proportional_mix(pieces, weights, queries.MIX_BLOCK_BYTES) > 1_000_000

    docs = queries.read_table(spark, sample_season, "documents").collect()
    first_epoch_sizes = Counter()
    for piece in pieces:
        first_epoch_sizes[piece.doc_id] += piece.piece_size * (piece.epoch == 0)
    assert first_epoch_sizes == {row.doc_id: len(row.text.encode()) + 1 for row in docs}

    shares = {
        s: Fraction(weight).limit_denominator(10**6)
        for s, weight in sorted(weights.items())
    }
    block_counts = Counter()
    for slot, source in sorted({(piece.slot, piece.source) for piece in pieces}):
        eligible_sources = [
            s for s, share in shares.items() if block_counts[s] // share <= slot
        ]
        assert source == min(
            eligible_sources, key=lambda s: math.ceil((block_counts[s] + 1) / shares[s])
        )
        block_counts[source] += 1
