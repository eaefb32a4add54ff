"""A backoff n-gram model as a weighted automaton with failure arcs.

Each n-gram is an arc from its history state to its own state. If a state has no arc for the next
word, its failure arc drops the oldest word from the history and applies the backoff weight. States
are identified by hashes, so any shard of a model can be built independently.

Smoothing is interpolated absolute discounting, backing off to add-one-half unigrams::

    P(w | h) = max(c(hw) - 1, 0) / c(h) + backoff(h) * P(w | h without its oldest word)

With a discount of one, a singleton n-gram has a discounted count of zero, so it needs no arc.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from riskscope.llm.support.arrays import GOLDEN_RATIO_64, mix64

DISCOUNT = 1
EMPTY_HISTORY = np.uint64(0)

# Index of the root state, stored as an extra last element in every per-state array.
_ROOT = -1
_TOKENS_PER_LANE = 64


class Arcs(NamedTuple):
    """N-gram arrays: history, last word, count and total discounted count of outgoing arcs."""

    history: np.ndarray
    word: np.ndarray
    count: np.ndarray
    kept: np.ndarray


def next_state_hash(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Return the hash of the state reached from ``history`` by consuming ``word``."""
    return mix64(history * GOLDEN_RATIO_64 + word)


class Automaton:
    """Arcs compiled for traversal. They must include the history and suffix of every n-gram."""

    def __init__(self, arcs: Arcs, order: int, tokens: int, vocab_size: int):
        self.order = order
        self.names = np.append(next_state_hash(arcs.history, arcs.word), EMPTY_HISTORY)
        self.index = pd.Index(self.names[:-1])
        self.failure = np.full(len(self.names), _ROOT)
        backoff = np.append(1 - arcs.kept / arcs.count, 1)
        probability = (np.append(arcs.count, 0) + 0.5) / (
            tokens + 0.5 * (vocab_size + 1)
        )

        # Skip target states with no outgoing arcs, since backing off from them has no penalty.
        self.target = np.append(
            np.where(arcs.kept > 0, np.arange(len(arcs.kept)), _ROOT), _ROOT
        )
        source = self.index.get_indexer(arcs.history)
        level_mask = arcs.history == EMPTY_HISTORY
        for _ in range(1, order):
            level_mask = np.append(level_mask, False)[source]
            states = np.flatnonzero(level_mask)
            parents = source[states]
            suffixes = self._arc(self.failure[parents], arcs.word[states])
            discounted_prob = (arcs.count[states] - DISCOUNT) / arcs.count[parents]
            probability[states] = (
                discounted_prob + backoff[parents] * probability[suffixes]
            )
            self.failure[states] = suffixes
            self.target[states] = np.where(
                arcs.kept[states] > 0, states, self.target[suffixes]
            )
        self.weight = np.log10(probability)
        self.failure_weight = np.log10(backoff)

    def without_context(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unigram log10 probability and whether it was seen in training."""
        arc = self.index.get_indexer(next_state_hash(EMPTY_HISTORY, words))
        return self.weight[arc], arc != _ROOT

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words.

        A state depends on at most ``order - 1`` words, so the stream is split into short lanes
        for vectorised processing. Each lane starts that many words early to recover its state.
        """
        overlap = self.order - 1
        n_lanes = -(-len(words) // _TOKENS_PER_LANE)
        padded = np.pad(words, (overlap, n_lanes * _TOKENS_PER_LANE - len(words)))
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((overlap + _TOKENS_PER_LANE, n_lanes))
        for step in range(overlap + _TOKENS_PER_LANE):
            states, weights[step] = self._step(
                states, padded[step::_TOKENS_PER_LANE][:n_lanes]
            )
        return weights[overlap:].T.reshape(-1)[: len(words)]

    def _step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per lane, backing off until an arc matches or the root is reached."""
        arc = self._arc(states, words)
        weights = np.zeros(len(states))
        unmatched = np.flatnonzero((arc == _ROOT) & (states != _ROOT))
        states = states[unmatched]
        while len(unmatched):
            weights[unmatched] += self.failure_weight[states]
            states = self.failure[states]
            arc[unmatched] = next_arc = self._arc(states, words[unmatched])
            needs_backoff = (next_arc == _ROOT) & (states != _ROOT)
            unmatched = unmatched[needs_backoff]
            states = states[needs_backoff]
        return self.target[arc], weights + self.weight[arc]

    def _arc(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.index.get_indexer(next_state_hash(self.names[states], words))
