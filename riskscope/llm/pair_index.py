"""Apply byte-pair merges to a batch of words using an index of pair occurrences.

The index maps each mergeable pair's rank to its positions across all words. Merges are applied in
ascending rank order, to all occurrences at once, and only pairs adjacent to a merge are reindexed.
The work is linear in the number of symbols, regardless of word length.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from riskscope.errors import SettingsError
from riskscope.llm.support.arrays import Ragged, run_bounds

# Sentinel for "no symbol". As an index, it points to the extra last element, which marks the
# boundary at both ends of every word.
_NONE = -1


class Merges:
    """BPE merge rules in rank order, stored as rows of (left, right, merged) symbols."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        self.pairs = pd.Index(_pair_keys(rules[:, 0], rules[:, 1]))
        ranks = np.arange(len(rules))
        creation_rank = np.full(rules.max(initial=0) + 1, -1)
        creation_rank[rules[:, 2]] = ranks
        in_order = creation_rank[rules[:, :2]].max(axis=1) < ranks
        if not (in_order & (creation_rank[rules[:, 2]] == ranks)).all():
            raise SettingsError(
                "each merge must make a new token from tokens made before it"
            )

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of each word, lowest rank first and then left to right."""
        count = len(words.values)
        symbols = np.append(words.values, _NONE).astype(np.int32)
        next_pos = np.arange(1, count + 2, dtype="i4")
        prev_pos = np.arange(-1, count, dtype="i4")
        next_pos[words.bounds - 1] = prev_pos[words.bounds] = _NONE

        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(pos: np.ndarray) -> None:
            ranks = self.pairs.get_indexer(
                _pair_keys(symbols[pos], symbols[next_pos[pos]])
            )
            entries = np.sort((ranks << 32 | pos)[ranks >= 0])
            ranks = entries >> 32
            pos = entries.astype(np.int32)
            bounds = run_bounds(ranks)
            for rank, (start, end) in zip(
                ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
            ):
                if rank not in positions_by_rank:
                    positions_by_rank[rank] = []
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(pos[start:end])

        index_pairs(np.arange(count))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self.rules[rank].tolist()
            pos = np.concatenate(positions_by_rank.pop(rank), dtype=np.intp)
            pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
            if len(pos) == 0:
                continue
            if left == right:
                pos = _drop_overlapping_pairs(np.sort(pos), next_pos)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merged, _NONE
            next_pos[pos] = successors = next_pos[right_pos]
            prev_pos[successors] = pos
            predecessors = prev_pos[pos]
            index_pairs(
                np.concatenate([pos, predecessors[symbols[predecessors] != merged]])
            )
        return Ragged(symbols[:-1], words.bounds).where(symbols[:-1] != _NONE)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(pos: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting from the left."""
    indices = np.arange(len(pos))
    is_run_start = np.append(True, next_pos[pos[:-1]] != pos[1:])
    return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
