"""String similarity using the gestalt pattern matching ratio of Ratcliff and Metzener (1988).

Spark has no built-in equivalent, so these functions run in Python on the executors, in Arrow batches.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCH_CACHE_SIZE = 100_000
# At this combined length and above, `may_reach_similarity` is cheaper than an edit distance.
LONG_PAIR_THRESHOLD = 200


def ratio(candidate: str, value: str) -> float:
    """Return 2 * matched characters / total length. Case and argument order both matter."""
    return SequenceMatcher(None, candidate, value, autojunk=False).ratio()


def may_reach_similarity(candidate: str, value: str, min_score: float) -> bool:
    """Return False if a long pair's longest common subsequence rules out a `ratio` of `min_score`.

    Uses the bit-parallel LCS algorithm of Allison and Dix (1986). Short pairs always pass.
    """
    total_length = len(candidate) + len(value)
    if total_length < LONG_PAIR_THRESHOLD:
        return True
    position_masks = _char_position_masks(value)
    unmatched = full_mask = (1 << len(value)) - 1
    for char in candidate:
        matches = unmatched & position_masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (
        2 * (len(value) - (unmatched & full_mask).bit_count()) / total_length
        >= min_score
    )


def _char_position_masks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(text)
    }


def similarity(candidate: Column | str, value: Column | str, cutoff: float) -> Column:
    """Compute the `ratio` of two text columns. Pairs below `cutoff` may be scored as 0."""

    @F.pandas_udf("double")
    def similarity_udf(candidates: pd.Series, values: pd.Series) -> pd.Series:
        pairs = zip(candidates, values)
        return pd.Series(
            [
                ratio(*pair) if may_reach_similarity(*pair, cutoff) else 0.0
                for pair in pairs
            ]
        )

    return similarity_udf(candidate, value)


def find_closest_term(value: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return a struct with the `closest` term in a fixed vocabulary and its `similarity` to the value.

    Ties go to the lexicographically greater term. Both fields are null for a null value.
    """

    @F.pandas_udf("similarity double, closest string")
    def closest_term_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=_MATCH_CACHE_SIZE)
        def find_best_match(text: str) -> tuple[float, str]:
            return max((ratio(term, text), term) for term in vocabulary)

        for values in batches:
            codes, unique_values = pd.factorize(values)
            matches = pd.DataFrame(
                map(find_best_match, unique_values), columns=["similarity", "closest"]
            )
            yield matches.reindex(codes).reset_index(drop=True)

    return closest_term_udf(value)


def correct_spelling(value: Column, vocabulary: Sequence[str], cutoff: float) -> Column:
    """Replace the value with the closest vocabulary term if their similarity reaches `cutoff`.

    Exact matches never leave the JVM, and each task scores a given misspelling once. This is cheaper
    than a join on a heavily skewed column, where a few values account for nearly every row.
    """
    match = find_closest_term(F.when(~value.isin(*vocabulary), value), vocabulary)
    return F.when(match["similarity"] >= cutoff, match["closest"]).otherwise(value)


def select_best_candidates(
    batches: Iterable[pd.DataFrame], cutoff: float
) -> Iterator[pd.DataFrame]:
    """Reduce (id, text, other_text, ceiling) rows to (id, similarity, closest), for `mapInPandas`.

    Rows must be grouped by id and sorted by descending `ceiling`, an upper bound on the similarity.
    Candidates that cannot reach the current best score are skipped. Ties go to the lexicographically
    greater text. A result below `cutoff` only means that no candidate reaches it.
    """
    columns = ["id", "similarity", "closest"]
    current_id, best = None, (-1.0, "")
    for batch in batches:
        results = []
        rows = zip(batch["id"], batch["text"], batch["other_text"], batch["ceiling"])
        for text_id, text, candidate, upper_bound in rows:
            if text_id != current_id:
                if current_id is not None:
                    results.append((current_id, *best))
                current_id, best = text_id, (-1.0, "")
            if (upper_bound, candidate) > best and may_reach_similarity(
                candidate, text, max(cutoff, best[0])
            ):
                best = max(best, (ratio(candidate, text), candidate))
        if results:
            yield pd.DataFrame(results, columns=columns)
    if current_id is not None:
        yield pd.DataFrame([(current_id, *best)], columns=columns)
