"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

A run has a smallest period q, is at least two periods long, and is maximal: no adjacent word
extends it. Runs never cross texts, so each partition is processed independently without a shuffle.
Words are delimited by space and U+0009 to U+000D. Comparison is exact and case-sensitive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, arrow_to_numpy, prefix_sums, build_struct_lists
from matricula.llm.maximal_pairs import find_runs
from matricula.llm.tables import packed, unpack_row
from matricula.llm.words import iter_text_slices

MIN_RUN_WORDS = 12

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"
_RESULT_SCHEMA = f"n_words long, runs array<{_RUN_SCHEMA}>, collapsed string"


def with_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add `n_words`, `runs` (of at least `min_words` words), `longest_run` and `collapsed_text`.

    A run is (start, length, period) in words, with a zero-based start. Runs may overlap and nest,
    and are sorted by start, then period. Ties for the longest run go to the first. The collapsed
    text drops every word that lies after the first period of any run, and joins the remaining words
    with single spaces.

    Null and blank texts have no runs, a null longest run, and collapse to an empty string. Texts
    are never truncated. Rows are processed independently, so null ids and duplicate rows are
    allowed, and empty input gives empty output. Only the `text` column is required.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")
    runs = F.col("found.runs")
    longest = F.get(
        runs, F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    )
    return unpack_row(
        packed(docs, found=_apply_periodic_runs_udf(F.col("text"), min_words)),
        n_words=F.col("found.n_words"),
        runs=runs,
        longest_run=longest,
        collapsed_text=F.col("found.collapsed"),
    )


def _apply_periodic_runs_udf(text: Column, min_words: int) -> Column:
    @F.arrow_udf(_RESULT_SCHEMA)
    def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _detect_periodic_runs(texts[rows], min_words)
                for rows in iter_text_slices(texts)
            ]
            yield pa.concat_arrays(results)

    return periodic_runs(text)


def _detect_periodic_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Detect runs in a batch of texts, concatenated into one stream with disjoint word ids."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = arrow_to_numpy(pc.binary_length(tokens.flatten())) > 0
    words = tokens.flatten().filter(is_word)
    bounds = prefix_sums(is_word)[tokens.offsets]
    word_ids = Ragged(arrow_to_numpy(pc.dictionary_encode(words).indices), bounds)
    disjoint_ids = Ragged(word_ids.values + word_ids.owners() * len(words), bounds)
    stream, offsets = disjoint_ids.spaced(1, filler=-1)
    stream[stream < 0] -= np.arange(len(texts) + 1)

    positions, periods, lengths = (
        np.array(find_runs(stream, min_words), np.int64).reshape(-1, 3).T
    )
    rows = np.searchsorted(offsets, positions, "right") - 1
    starts = positions - offsets[rows]

    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, bounds[rows] + starts + periods, 1)
    np.add.at(coverage_deltas, bounds[rows] + starts + lengths, -1)
    keep_mask = np.cumsum(coverage_deltas)[:-1] == 0
    collapsed_bounds = pa.array(prefix_sums(keep_mask)[bounds], pa.int32())
    collapsed_words = pa.ListArray.from_arrays(
        collapsed_bounds, words.filter(keep_mask)
    )
    result = {
        "n_words": word_ids.sizes,
        "runs": build_struct_lists(
            rows, len(texts), start=starts, length=lengths, period=periods
        ),
        "collapsed": pc.binary_join(collapsed_words, " "),
    }
    return pa.record_batch(result).to_struct_array()
