"""A linear-chain conditional random field with binary labels (good and bad).

See Lafferty, McCallum and Pereira, "Conditional random fields", 2001. The score of a label sequence
is the sum of the unary scores (`evidence`) of the items labelled good, plus a transition weight
(`coupling`) for each adjacent pair with the same label. With two labels, each forward and backward
message is a single log-odds value. Sequences are concatenated in one array, delimited by `bounds`,
and processed as a batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NUM_BINS = 16

# An item's unary score uses the features of the previous, current and next items.
_SHIFTS = (1, 0, -1)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights[neighbour, feature, bin]`. `edges` splits each feature into `NUM_BINS`."""

    edges: np.ndarray
    weights: np.ndarray
    coupling: float

    @staticmethod
    def fit(
        features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, l2_penalty: float
    ) -> "ChainCrf":
        """Maximise the log-likelihood minus `l2_penalty` times half the squared parameter norm.

        The parameters are the differences between adjacent bin weights, so sparse bins are smoothed
        towards their neighbours. Empty input gives all-zero weights.
        """
        shape = (len(_SHIFTS), features.shape[1], NUM_BINS)
        if not len(labels):
            return ChainCrf(np.zeros((shape[1], NUM_BINS - 1)), np.zeros(shape), 0.0)
        edges = np.array([_quantile_edges(column) for column in features.T])
        bins = _bin_features(features, edges)
        chains = _Chains(bounds)
        same_label = (labels == np.roll(labels, 1))[chains.linked]

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            coupling = parameters[0]
            weights = parameters[1:].reshape(shape).cumsum(axis=2)
            unary_scores = chains.evidence(weights, bins)
            forward, backward = chains.messages(unary_scores, coupling)
            left_odds = np.roll(forward, 1)[chains.linked]
            right_odds = backward[chains.linked]
            log_partition = np.logaddexp(
                forward, coupling * np.roll(chains.linked, -1)
            ).sum()
            nll = log_partition - unary_scores @ labels - coupling * same_label.sum()

            same_label_odds = (
                coupling
                + np.logaddexp(left_odds + right_odds, 0)
                - np.logaddexp(left_odds, right_odds)
            )
            residuals = _sigmoid(forward + backward - unary_scores) - labels
            weight_gradients = chains.slopes(residuals, bins)[:, :, ::-1].cumsum(
                axis=2
            )[:, :, ::-1]
            gradient = np.append(
                (_sigmoid(same_label_odds) - same_label).sum(), weight_gradients
            )
            return (
                nll + l2_penalty * parameters @ parameters / 2,
                gradient + l2_penalty * parameters,
            )

        solution = minimise_lbfgs(loss, np.zeros(1 + np.prod(shape)))
        return ChainCrf(
            edges, solution[1:].reshape(shape).cumsum(axis=2), float(solution[0])
        )

    def evidence(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's unary score: its log-odds of being good, ignoring adjacent labels."""
        return _Chains(bounds).evidence(
            self.weights, _bin_features(features, self.edges)
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its entire sequence."""
        unary_scores = self.evidence(features, bounds)
        forward, backward = _Chains(bounds).messages(unary_scores, self.coupling)
        return _sigmoid(forward + backward - unary_scores)


class _Chains:
    def __init__(self, bounds: np.ndarray):
        sizes = np.diff(bounds)
        longest_first = np.argsort(-sizes)
        self.firsts = bounds[longest_first]
        self.lasts = bounds[longest_first + 1] - 1
        self.longer_than = len(sizes) - np.bincount(sizes).cumsum()
        # `linked` marks items with a predecessor; `present` holds the same mask for each of `_SHIFTS`.
        self.linked = ~np.isin(np.arange(bounds[-1]), bounds)
        self.present = (self.linked, True, np.roll(self.linked, -1))

    def evidence(self, weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
        feature_indices = np.arange(len(bins))[:, None]
        return sum(
            np.roll(table[feature_indices, bins].sum(axis=0), shift) * mask
            for table, shift, mask in zip(weights, _SHIFTS, self.present)
        )

    def slopes(self, residuals: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the gradient of `residuals @ evidence` with respect to the weights."""
        shifted_residuals = [
            np.roll(residuals * mask, -shift)
            for shift, mask in zip(_SHIFTS, self.present)
        ]
        return np.array(
            [
                [np.bincount(row, shifted, NUM_BINS) for row in bins]
                for shifted in shifted_residuals
            ]
        )

    def messages(
        self, unary_scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward. Return each item's log-odds given its inclusive prefix and suffix."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
                log_odds, coupling
            )

        forward = unary_scores.copy()
        backward = unary_scores.copy()
        for step, num_active in enumerate(self.longer_than[1:], 1):
            forward_idx = self.firsts[:num_active] + step
            backward_idx = self.lasts[:num_active] - step
            forward[forward_idx] += propagate(forward[forward_idx - 1])
            backward[backward_idx] += propagate(backward[backward_idx + 1])
        return forward, backward


def _quantile_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges from quantiles of all values and, to resolve the tails, of distinct values."""
    probabilities = np.arange(1, NUM_BINS) / NUM_BINS
    value_edges = np.quantile(values, probabilities[1::2])
    distinct_edges = np.quantile(np.unique(values), probabilities[::2])
    return np.sort(np.append(value_edges, distinct_edges))


def _bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    `loss` must return both the value and the gradient.
    """
    value, gradient = loss(x)
    history = []
    for _ in range(max_iter):
        if (norm := np.linalg.norm(gradient)) < 1e-5:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= norm
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := loss(x + direction))[0] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if trial[0] >= value:
            break
        history = [*history[-19:], (direction, trial[1] - gradient)]
        x, (value, gradient) = x + direction, trial
    return x
