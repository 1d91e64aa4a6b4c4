"""Compact windows (Peng, Wang and Deng, "Near-duplicate sequence search at scale", 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree's span, and
its children are the minima on either side. Every subsequence within that span that contains the
node has it as its min-hash, so a single window represents them all. Only nodes spanning at least
`width` tokens are needed, which is about two per `width` tokens.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Windows:
    """Cartesian tree nodes, each spanning `left` to `right` with its minimum at `first` to `last`.

    All four positions are inclusive. `first` and `last` differ when a token repeats within a short
    distance, so a long run of the same token collapses into a single node.
    """

    left: np.ndarray
    first: np.ndarray
    last: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for subsequences of `width`."""
        min_start = np.maximum(self.left, self.first - width + 1)
        return min_start, np.minimum(self.last, self.right - width + 1) + 1


def compact_windows(hashes: np.ndarray, width: int) -> Windows:
    """Return the tree nodes spanning at least `width` tokens for a batch of texts, in order.

    `hashes` holds the positive token hashes, with a zero sentinel before and after each text.
    Narrower nodes are never built: a token qualifies if and only if it is the minimum of some
    `width` consecutive tokens, and its span is bounded by its ancestors, which also qualify.
    """
    minima = sliding_extreme(np.minimum, np.pad(hashes, width - 1), width)
    positions = np.flatnonzero(hashes == sliding_extreme(np.maximum, minima, width))
    is_node_start = np.ones(len(positions), bool)
    is_node_start[1:] = (hashes[positions[1:]] != hashes[positions[:-1]]) | (
        np.diff(positions) > width
    )
    first = positions[is_node_start]
    last = positions[np.roll(is_node_start, -1)]
    node_hashes = hashes[first]
    prev_smaller = _nearest_smaller(node_hashes, -1)
    next_smaller = _nearest_smaller(node_hashes, 1)
    is_token = node_hashes > 0
    return Windows(
        last[prev_smaller[is_token]] + 1,
        first[is_token],
        last[is_token],
        first[next_smaller[is_token]] - 1,
    )


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of each positive value's nearest smaller one in `direction` by pointer jumping."""
    nearest = np.arange(len(values)) + direction
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
