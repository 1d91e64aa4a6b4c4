"""Score document quality with a conditional random field that labels each line good or bad."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, arrow_to_numpy, prefix_sums, concat_ranges
from matricula.llm.crf import ChainCrf
from matricula.llm.line_features import FEATURES, extract_line_features
from matricula.llm.words import split_record_batches, iter_text_slices

ACCEPT_THRESHOLD = 0.5

_SPLICE_FRAGMENT_LINES = 4
_SPLICED_CHAIN_LENGTH = 16


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, exposed as Spark column functions that depend only on the text."""

    crf: ChainCrf

    def score(self, text: Column) -> Column:
        """Return the expected fraction (0 to 1) of a text's bytes that are in good lines.

        A text that is null or has no words scores 0.
        """

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = []
            for lengths, good_probs in self._marginals(texts):
                total_bytes = np.maximum(lengths.sums(lengths.values), 1)
                scores.append(
                    np.minimum(
                        lengths.sums(lengths.values * good_probs) / total_bytes, 1
                    )
                )
            return pa.array(np.concatenate(scores))

        return score(text)

    def line_scores(self, text: Column) -> Column:
        """Return the probability that each non-blank line is good, in line order."""

        @F.arrow_udf("array<double>")
        def line_scores(texts: pa.Array) -> pa.Array:
            parts = (
                Ragged(good_probs, lengths.bounds)
                for lengths, good_probs in self._marginals(texts)
            )
            return pa.concat_arrays([part.to_lists() for part in parts])

        return line_scores(text)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to the rows whose text scores at least `ACCEPT_THRESHOLD`."""
        return docs.filter(self.score(F.col("text")) >= ACCEPT_THRESHOLD)

    def _marginals(self, texts: pa.Array) -> Iterator[tuple[Ragged, np.ndarray]]:
        for rows in iter_text_slices(texts):
            lines = extract_line_features(texts[rows])
            yield lines.lengths, self.crf.marginals(
                lines.features, lines.lengths.bounds
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_lines: int = 24,
    penalty: float = 3.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier to `labels`, which has a `doc_id` and a `quality` of 0 or 1.

    Training uses at most `sample_docs` labelled documents, sampled by a hash of their id, and at
    most `sample_lines` consecutive lines of each. Only those lines' features are collected to the
    driver. Lines inherit their document's label. Since such chains have no label transitions, the
    same lines are also spliced into mixed chains, so the model learns that quality can change
    within a text.

    Labels that are null, not 0 or 1, conflicting, or without a matching text are ignored.
    With no labels at all, every non-blank text scores 0.5.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("min(quality) = 1 AS good"),
            F.expr("min(quality) = max(quality) AS agreed"),
        )
        .filter("agreed")
        .select("doc_id", "good", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(matched_labels.orderBy("draw").limit(sample_docs))
    examples = (
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
    )

    def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            lines = extract_line_features(batch["text"])
            line_counts = np.minimum(lines.lengths.sizes, sample_lines)
            start_lines = arrow_to_numpy(batch["draw"]) % (
                lines.lengths.sizes - line_counts + 1
            )
            features = lines.features[
                concat_ranges(lines.lengths.bounds[:-1] + start_lines, line_counts)
            ]
            flat_features = Ragged(
                features.ravel(), prefix_sums(line_counts) * len(FEATURES)
            )
            yield batch.select(["draw", "good"]).append_column(
                "cells", flat_features.to_lists()
            )

    sample = examples.mapInArrow(
        sample_features, "draw long, good boolean, cells array<float>"
    )
    sample = sample.distinct().orderBy("draw", "cells").limit(sample_docs).toArrow()
    flat_features = Ragged.of_lists(sample["cells"])
    features = flat_features.values.reshape(-1, len(FEATURES))
    bounds = flat_features.bounds // len(FEATURES)
    line_labels = np.repeat(arrow_to_numpy(sample["good"]), np.diff(bounds)).astype(
        float
    )
    line_idx, bounds = _augment_with_spliced_chains(bounds, np.random.default_rng(seed))
    return QualityModel(
        ChainCrf.fit(features[line_idx], line_labels[line_idx], bounds, penalty)
    )


def _augment_with_spliced_chains(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and bounds of the given chains, then of chains of shuffled fragments."""
    total = bounds[-1]
    splits = np.union1d(
        bounds, np.flatnonzero(rng.random(total) < 1 / _SPLICE_FRAGMENT_LINES)
    )
    order = rng.permutation(len(splits) - 1)
    line_idx = np.append(
        np.arange(total), concat_ranges(splits[order], np.diff(splits)[order])
    )
    return line_idx, np.union1d(
        bounds, [*range(total, 2 * total, _SPLICED_CHAIN_LENGTH), 2 * total]
    )
