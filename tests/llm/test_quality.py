import string
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matricula.llm import queries
from matricula.llm.crf import NUM_BINS, ChainCrf
from matricula.llm.quality import train_quality_model
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df
from tests.support import as_dict, to_multiset, make_df

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def sample(spark, sample_season):
    docs, labels = (
        queries.read_table(spark, sample_season, t) for t in ("documents", "labels")
    )
    return docs, labels, train_quality_model(docs, labels)


def scores(model, docs):
    return as_dict(
        docs.withColumn("score", model.score(F.col("text"))), "doc_id", "score"
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bin_edges = np.tile(np.arange(NUM_BINS - 1) + 0.5, (2, 1))
    crf = ChainCrf(bin_edges, rng.normal(size=(3, 2, NUM_BINS)), coupling=0.8)
    bins = rng.integers(NUM_BINS, size=(10, 2))
    offsets = np.array([0, 1, 1, 7, 10])

    def compute_weight(chain, labels):
        log_weight = crf.coupling * sum(prev == curr for prev, curr in pairwise(labels))
        for position, (table, shift) in product(
            np.flatnonzero(labels), enumerate((-1, 0, 1))
        ):
            if 0 <= position + shift < len(chain):
                log_weight += crf.weights[table, [0, 1], chain[position + shift]].sum()
        return np.exp(log_weight)

    expected = []
    for chain in np.split(bins, offsets[1:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.array(
            [compute_weight(chain, labels) for labels in label_sequences]
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert crf.marginals(bins, offsets) == pytest.approx(expected)


def test_fit_recovers_label_transition_log_odds():
    rng = np.random.default_rng(1)
    labels = (np.cumsum(rng.random(20_000) < 0.1) % 2).astype(float)
    crf = ChainCrf.fit(
        np.zeros((len(labels), 1)), labels, np.arange(0, len(labels) + 1, 50), 0.01
    )
    assert crf.coupling == pytest.approx(np.log(0.9 / 0.1), abs=0.1)


def test_held_out_recall_meets_thresholds(spark, sample_season, sample):
    _, labels, _ = sample
    predictions_df = (
        queries.quality_scores(spark, sample_season)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality)) AS recall")
    )
    recall = as_dict(recall_df, "quality", "recall")
    assert recall[0] >= 0.9 and recall[1] >= 0.98


def test_flipping_labels_inverts_scores_regardless_of_partitioning(sample):
    docs, labels, model = sample
    baseline_scores = scores(model, docs)
    flipped_labels = labels.withColumn("quality", 1 - F.col("quality"))
    flipped_scores = scores(
        train_quality_model(docs.repartition(5), flipped_labels), docs.repartition(3)
    )
    assert {
        doc_id: 1 - score for doc_id, score in flipped_scores.items()
    } == pytest.approx(baseline_scores, abs=0.01)


def test_lines_are_scored_individually_and_weighted_by_length(spark, sample):
    docs, labels, model = sample
    high_quality_df = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
    )
    lines = [
        line for line in high_quality_df.first().text.split("\n") if len(line) > 100
    ][:4]
    # Insert a synthetic low-quality line.
    lines.insert(2, " ".join(f"{word}$$$ {word}###" for word in lines.pop().split()))
    text_col = F.col("text")
    mixed_df = make_documents_df(spark, ["\n\n".join(lines)])
    line_scores, score = mixed_df.select(
        model.line_scores(text_col), model.score(text_col)
    ).first()
    assert [line_score > 0.5 for line_score in line_scores] == [True, True, False, True]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(x.encode()) for x in lines])
    )


BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
]


def reference_features(lines):
    bigram_counts = Counter(
        bigram for line in lines for bigram in pairwise([None, *line.lower().split()])
    )
    for line in lines:
        words = line.lower().split()
        word_bytes, word_counts = b"".join(line.split()), Counter(words)
        yield [
            *(
                sum(byte in byte_class for byte in word_bytes) / len(word_bytes)
                for byte_class in BYTE_CLASSES
            ),
            len(words),
            len(word_bytes) / len(words),
            sum(len(word) <= 3 for word in words) / len(words),
            sum(prev == curr for prev, curr in pairwise(words)) / len(words),
            sum(word_counts[word] > 1 for word in words) / len(words),
            sum(bigram_counts[bigram] > 1 for bigram in pairwise([None, *words]))
            / len(words),
            line[:1].isupper(),
            line[-1] in b".!?",
        ]


def reference_score(crf, text):
    """Score a text with the standard forward-backward algorithm, one line at a time."""
    lines = [
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    ]
    if not lines:
        return 0
    features = np.array(list(reference_features(lines)), np.float32)
    bins = (features[:, :, None] > crf.edges).sum(axis=2)
    emissions = []
    for i in range(len(lines)):
        context = [
            (table, j)
            for table, j in enumerate((i - 1, i, i + 1))
            if 0 <= j < len(lines)
        ]
        weight_indices = (
            (table, *feature_bin)
            for table, j in context
            for feature_bin in enumerate(bins[j])
        )
        emissions.append(
            np.array([1, np.exp(sum(crf.weights[index] for index in weight_indices))])
        )

    def propagate_messages(emissions):
        message = np.ones(2)
        for emission in emissions:
            yield message
            message = (message * emission) @ np.exp(crf.coupling * np.eye(2))
            message /= message.sum()

    forward = list(propagate_messages(emissions))
    backward = list(propagate_messages(emissions[::-1]))[::-1]
    beliefs = np.array(emissions) * forward * backward
    return np.average(
        beliefs[:, 1] / beliefs.sum(axis=1), weights=list(map(len, lines))
    )


def test_sample_corpus_scores_match_reference(spark, sample_season, sample):
    docs = sample[0]
    crf = queries.fit_quality_classifier(spark, docs, sample_season).crf
    expected = {row.doc_id: reference_score(crf, row.text) for row in docs.collect()}
    actual = as_dict(queries.quality_scores(spark, sample_season), "doc_id", "score")
    assert actual == pytest.approx(expected, abs=1e-6)


def test_edge_case_texts_have_valid_scores(spark, sample):
    actual = scores(
        sample[2], make_documents_df(spark, [*EDGE_CASE_TEXTS, "line\n" * 20_000])
    )
    assert [actual[doc_id] for doc_id in range(3)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in actual.values())


def test_accepts_all_non_empty_texts_when_no_labels_are_usable(spark):
    rows = [
        (1, "a", 0.0),
        (1, "a", 0.0),
        (2, "b", 0.0),
        (None, "c", 0.0),
        (3, None, 1.0),
    ]
    docs = make_df(spark, "doc_id long, text string, score double", rows)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 1), (2, None), (None, 0), (3, 0), (9, 0), (2, 7)],
    )
    assert to_multiset(train_quality_model(docs, labels).accepted(docs)) == to_multiset(
        rows[:4]
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        train_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
        .accepted(docs)
        .collect()
        == []
    )
