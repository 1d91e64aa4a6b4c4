"""Find the periodic runs (maximal repetitions) of a sequence from its maximal pairs.

A maximal pair is two positions that start the same `depth` words, with different words before and
after the two occurrences. If the positions are at most `depth` apart, the occurrences are adjacent
or overlap, and together form a maximal repetition whose period is that distance.

Right-maximal pairs come from different children of one LCP interval. Grouping each interval's
positions by preceding word yields the pairs that are also left-maximal without enumerating the
rest (Abouelhoda, Kurtz and Ohlebusch, 2004). The position lists are sorted, so only pairs that are
close enough are generated (Brodal, Lyngsø, Pedersen and Stoye, 1999).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np

from matricula.llm.arrays import run_starts

# The positions in an LCP interval, grouped by preceding word and sorted in ascending order.
PositionsByLeftWord = dict[int, list[int]]


def find_runs(word_ids: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """Return sorted (start, period, length) for all runs of at least `min_length` and two periods.

    The first and last values of `word_ids` must be unique sentinels. Unique sentinels may also
    appear inside the sequence to separate texts.
    """
    min_depth = (min_length + 1) // 2
    suffixes = _sort_repeated_suffixes(word_ids, min_depth)
    words = word_ids.tolist()
    lcp = _lcp_array(words, suffixes, min_depth)
    periods: dict[tuple[int, int], int] = {}
    for start, distance, depth in _adjacent_or_overlapping_pairs(
        words, suffixes.tolist(), lcp
    ):
        # Multiples of a run's period yield pairs with the same extent, so keep the smallest.
        if (length := distance + depth) >= min_length:
            periods[start, length] = min(
                distance, periods.get((start, length), distance)
            )
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def _sort_repeated_suffixes(word_ids: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array, restricted to suffixes whose first `depth` words occur repeatedly.

    Uses prefix doubling. A suffix is dropped from the sort once its prefix is unique, which in
    prose takes only a few words.
    """
    rank = np.zeros(len(word_ids), np.int64)
    tied = np.arange(len(word_ids))
    keys = word_ids
    prefix_length = 1
    repeated = tied[:0]
    while len(tied):
        order = np.argsort(keys)
        tied, is_group_start, indices = (
            tied[order],
            run_starts(keys[order]),
            np.arange(len(tied)),
        )
        prev_group_start = np.maximum.accumulate(indices * run_starts(rank[tied]))
        rank[tied] += np.maximum.accumulate(indices * is_group_start) - prev_group_start
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if prefix_length == depth:
            repeated = tied
        step = (
            min(prefix_length, depth - prefix_length)
            if prefix_length < depth
            else prefix_length
        )
        keys = rank[tied] * len(word_ids) + rank[tied + step]
        prefix_length = prefix_length + step
    return repeated[np.argsort(rank[repeated])]


def _lcp_array(words: list[int], suffixes: np.ndarray, min_depth: int) -> list[int]:
    """Return each suffix's longest common prefix length with the next, or 0 if below `min_depth`.

    Suffixes are visited in text order so that each comparison resumes where the previous one
    stopped (Kasai et al., 2001).
    """
    positions = suffixes.tolist()
    lcp = [0] * len(suffixes)
    match_end = 0
    for index in np.argsort(suffixes[:-1]).tolist():
        position = positions[index]
        next_position = positions[index + 1]
        match_length = match_end - position if match_end - position >= min_depth else 0
        while words[position + match_length] == words[next_position + match_length]:
            match_length += 1
        match_end = position + match_length
        if match_length >= min_depth:
            lcp[index] = match_length
    return lcp


def _adjacent_or_overlapping_pairs(
    words: list[int], suffixes: list[int], lcp: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, depth) for each adjacent or overlapping maximal pair.

    LCP intervals are traversed bottom-up. The smaller child is always merged into the larger, so
    each position moves at most log n times.
    """
    interval_stack: list[tuple[int, int, PositionsByLeftWord]] = []
    for position, next_depth in zip(suffixes, lcp):
        size = 1
        groups = {words[position - 1]: [position]}
        while interval_stack and interval_stack[-1][0] >= next_depth:
            depth, other_size, other_groups = interval_stack.pop()
            if other_size > size:
                groups, other_groups = other_groups, groups
            yield from _pairs_between(words, other_groups, groups, depth)
            for left_word, positions in other_groups.items():
                merged_positions = groups.setdefault(left_word, [])
                for other_position in positions:
                    insort(merged_positions, other_position)
            size += other_size
        if next_depth:
            interval_stack.append((next_depth, size, groups))


def _pairs_between(
    words: list[int],
    smaller: PositionsByLeftWord,
    larger: PositionsByLeftWord,
    depth: int,
) -> Iterator[tuple[int, int, int]]:
    for left_word, positions in smaller.items():
        for position in positions:
            low, high = position - depth, position + depth
            # A phrase may have thousands of distinct preceding words, but only nearby ones matter.
            candidate_words = (
                larger
                if len(larger) <= 2 * depth
                else larger.keys() & words[max(low - 1, 0) : high]
            )
            for other_word in candidate_words:
                if other_word != left_word:
                    other_positions = larger[other_word]
                    for other_position in other_positions[
                        bisect_left(other_positions, low) : bisect_right(
                            other_positions, high
                        )
                    ]:
                        yield min(position, other_position), abs(
                            position - other_position
                        ), depth
