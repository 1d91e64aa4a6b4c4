import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matricula.llm import queries
from matricula.llm.language_model import score_documents
from tests.llm.texts import EDGE_CASE_TEXTS, words
from tests.support import make_df

SCHEMA = "doc_id long, text string, score boolean"
# These sentinel tokens cannot collide with words, which never contain spaces.
START, END = " start", " end"


class ReferenceModel:
    """Reference n-gram model using the recursive form of interpolated Witten-Bell smoothing."""

    def __init__(self, texts, order, novelty=5.0):
        self.order = order
        self.novelty = novelty
        self.after = defaultdict(Counter)
        for history, token in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = Counter(
            {history: counts.total() for history, counts in self.after.items()}
        )

    def events(self, text):
        tokens = (START, *words(text), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, history, token):
        counts = self.after[history]
        total = self.totals[history]
        if not history:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_prob = self.probability(history[1:], token)
        backoff_weight = self.novelty * len(counts)
        return (
            (counts[token] + backoff_weight * backoff_prob) / (total + backoff_weight)
            if counts
            else backoff_prob
        )

    def figures(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            self.totals[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a b"], order=3)
    for history in [(START,), ("b", "a"), ("c", "c"), ("new", "a")]:
        tokens = ["a", "b", "c", END, "unknown"]
        assert sum(
            model.probability(history, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_across_blocks(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("abcdefgH", k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "unknown words a b",
        "a b c " * 20_000,
    ]
    rows = [
        (n, text, rng.choice([True, True, False, None])) for n, text in enumerate(texts)
    ]
    model = ReferenceModel(
        [text for _, text, is_training in rows if is_training], order
    )
    docs = make_df(spark, SCHEMA, rows).repartition(5)
    actual = sorted(
        score_documents(docs, F.col("score"), order, block_tokens=1000).collect()
    )
    assert [row[:2] for row in actual] == [
        (n, bool(is_training)) for n, _, is_training in rows
    ]
    for row, text in zip(actual, texts):
        assert row[2:] == pytest.approx(model.figures(text), rel=1e-9)


def test_two_level_count_aggregation_matches_reference_model(spark):
    rng = random.Random(1)
    vocabulary = ["the"] * 20 + [f"w{n}" for n in range(40)]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)
    ]
    rows = [(n, text, n % 4 > 0) for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    model = ReferenceModel(
        [text for _, text, is_training in rows if is_training], order=3
    )
    docs = make_df(spark, SCHEMA, rows).repartition(12)
    actual = sorted(
        score_documents(docs, F.col("score"), block_tokens=800, fan_in=3).collect()
    )
    expected = [pytest.approx(model.figures(text), rel=1e-9) for _, text, _ in rows]
    assert [row[2:] for row in actual] == expected


@pytest.mark.parametrize(
    "rows", [[], [(None, None, True)] * 2, [(1, "nothing was learned", False)] * 2]
)
def test_handles_minimal_or_empty_training_data(spark, rows):
    model = ReferenceModel(
        [text for _, text, is_training in rows if is_training], order=3
    )
    actual = score_documents(make_df(spark, SCHEMA, rows), F.col("score")).collect()
    assert [row[2:] for row in actual] == [
        pytest.approx(model.figures(r[1])) for r in rows
    ]


def test_sample_corpus_scoring_excludes_holdout_from_training(spark, sample_season):
    docs = queries.read_table(spark, sample_season, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    model = ReferenceModel(
        [text for n, text in texts.items() if n not in held_out_ids], order=3
    )
    actual = queries.language_model_scores(spark, sample_season).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n in held_out_ids) for n in sorted(texts)
    ]
    for row in (row for row in actual if row.held_out):
        assert row[2:7] == pytest.approx(model.figures(texts[row.doc_id]), rel=1e-9)
