"""N-gram counting and a backoff automaton for a block of documents.

The automaton follows Allauzen, Mohri and Roark, "Generalized algorithms for constructing
statistical language models", 2003. It has a state for each observed history, an arc for each
observed n-gram, and a failure arc from each history to its suffix with one fewer word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from matricula.llm.arrays import GOLDEN_RATIO_64, Ragged, factorize, hash64, prefix_sums

# Word hashes reserved for document boundaries. START is only used as history, never predicted.
START, END = 1, 2

_ROOT = 0
_LANE_TOKENS = 128


def add_boundary_tokens(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each document in `START` and `END`, and return the token ids and vocabulary.

    The vocabulary is sorted by descending frequency.
    """
    positions = np.column_stack([words.bounds[:-1], words.bounds[1:]]).ravel()
    tokens, vocabulary = factorize(
        np.insert(words.values, positions, [START, END] * len(words))
    )
    frequency_order = np.argsort(-np.bincount(tokens), kind="stable")
    return np.argsort(frequency_order)[tokens], vocabulary[frequency_order]


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of a single order in one block.

    `keys` holds hashes that are consistent across blocks, and `counts` holds occurrence counts in
    this block's training documents. Each n-gram is a `history` followed by a `word`, and its
    `suffix` is the n-gram without its first word. `history` and `suffix` index into the
    (n-1)-grams.
    """

    keys: np.ndarray
    counts: np.ndarray
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


def count_ngrams(
    tokens: Ragged, vocabulary: np.ndarray, is_training_doc: np.ndarray, order: int
) -> list[NGrams]:
    """Count n-grams of length 1 to `order`. N-grams never cross document boundaries."""
    token_ids = tokens.values
    vocab_size = len(vocabulary)
    is_training_token = np.repeat(is_training_doc, tokens.sizes)
    zeros = np.zeros(vocab_size, np.int32)
    counts = np.bincount(token_ids[is_training_token], minlength=vocab_size)
    levels = [NGrams(hash64(vocabulary), counts, zeros, np.arange(vocab_size), zeros)]
    # Id of the n-gram ending at each position, or -1 if too close to the start of the document.
    ngram_ids = token_ids
    bits = vocab_size.bit_length()
    for _ in range(1, order):
        history_ids = np.roll(ngram_ids, 1)
        history_ids[tokens.bounds[:-1]] = -1
        positions = np.flatnonzero(history_ids >= 0)
        codes, pairs = factorize(
            history_ids[positions].astype(np.int64) << bits | token_ids[positions]
        )
        history = (pairs >> bits).astype(np.int32)
        word = (pairs & (1 << bits) - 1).astype(np.int32)
        suffix = np.empty(len(pairs), np.int32)
        suffix[codes] = ngram_ids[positions]
        keys = hash64(levels[-1].keys[history] * GOLDEN_RATIO_64 + vocabulary[word])
        counts = np.bincount(codes[is_training_token[positions]], minlength=len(pairs))
        levels.append(NGrams(keys, counts, history, word, suffix))
        ngram_ids = np.full(len(token_ids), -1, np.int32)
        ngram_ids[positions] = codes
    return levels


class BackoffAutomaton:
    """The subset of the corpus-wide backoff automaton reachable from one block's tokens.

    For each order, `counts` holds the corpus-wide training counts of the block's n-grams, and
    `follower_counts` holds the number of distinct words observed after each. Uses Witten-Bell
    smoothing: a history seen c times with t distinct followers has backoff weight
    `backoff_scale` * t / (c + `backoff_scale` * t). `unigram_probs` holds the probability of each
    word given the empty history.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        follower_counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        backoff_scale: float,
    ):
        state_offsets = 1 + prefix_sums(
            np.array([len(ngrams.keys) for ngrams in levels])
        )
        words = levels[0].word
        targets = np.where(
            (counts[0] > 0) & (len(levels) > 1), state_offsets[0] + words, _ROOT
        )
        arcs = [(words, targets, unigram_probs)]
        failure_arcs = [(np.array([_ROOT]), np.ones(1))]
        probs = unigram_probs
        backoff_states = np.full(len(words), _ROOT)
        for prev_level, ngrams in enumerate(levels[1:]):
            count = counts[prev_level + 1]
            backoff_mass = backoff_scale * np.maximum(follower_counts[prev_level], 1)
            total = counts[prev_level] + backoff_mass
            failure_arcs.append((backoff_states, backoff_mass / total))
            probs = count + backoff_mass[ngrams.history] * probs[ngrams.suffix]
            probs /= total[ngrams.history]

            backoff_states = state_offsets[prev_level] + ngrams.suffix
            observed = np.flatnonzero(count)
            is_max_order = prev_level + 2 == len(levels)
            targets = (
                backoff_states[observed]
                if is_max_order
                else state_offsets[prev_level + 1] + observed
            )
            labels = (
                state_offsets[prev_level] + ngrams.history[observed]
            ) << 32 | ngrams.word[observed]
            arcs.append((labels, targets, probs[observed]))

        labels, self._targets, weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, failure_weights = map(np.concatenate, zip(*failure_arcs))
        self._arcs = pd.Index(labels)
        self._weights = np.log10(weights)
        self._failure_weights = np.log10(failure_weights)
        self._memory = len(levels) - 1

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over `tokens` and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep for vectorization. A state depends
        only on the last `order - 1` tokens, so starting each lane that many tokens early gives the
        same states as a sequential scan.
        """
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, num_lanes * _LANE_TOKENS - len(tokens)))
        log_probs = np.zeros((self._memory + _LANE_TOKENS, num_lanes))
        states = np.full(num_lanes, _ROOT)
        for step, step_log_probs in enumerate(log_probs):
            words = padded[step::_LANE_TOKENS]
            pending = np.arange(num_lanes)
            while len(pending):
                state = states[pending]
                arc = self._arcs.get_indexer(state << 32 | words[pending])
                needs_backoff = arc < 0
                step_log_probs[pending] += np.where(
                    needs_backoff, self._failure_weights[state], self._weights[arc]
                )
                states[pending] = np.where(
                    needs_backoff, self._failure_targets[state], self._targets[arc]
                )
                pending = pending[needs_backoff]
        return log_probs[self._memory :].T.ravel()[: len(tokens)]
