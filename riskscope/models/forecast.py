"""Predict the first two levels of a boosted tree so that one pass can aggregate three levels.

A periodic full scan sums the residuals (label minus probability) for every pair of bins, and a small
sample tracks how the probabilities have drifted since. The estimates only determine which exact
histograms are computed speculatively: a misprediction costs an extra pass but never changes a tree.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark import RDD, cloudpickle

from riskscope.models.binning import CandidateSplits, goes_right

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for tracking probability drift.
SAMPLE_ROWS = 40_000

# Above either limit, the pairwise histograms cost more than speculation saves.
MAX_FEATURES = 32
MAX_BINS = 1_200

# The (split index, side) pairs from the root to a node, where side 1 is the right child.
type Path = tuple[tuple[int, int], ...]


class HistogramForecast:
    """Estimates histograms of a root and its children. ``rows`` is the blocks' total row count."""

    def __init__(self, blocks: RDD, rows: int, splits: CandidateSplits):
        stride = -(-rows // SAMPLE_ROWS)
        self.cuts = splits
        self.starts = np.cumsum([0, *splits.widths])
        self.bins = np.hstack(blocks.map(lambda block: block[0][:, ::stride]).collect())
        self.margins = self.surveyed_margins = np.zeros(self.bins.shape[1])
        self.counts = self.misses = self.expected_root = None
        # Observed amount, per bin, by which the sample overestimates the mean probability increase.
        self.bias = np.zeros(self.starts[-1])

    def survey(self, blocks: RDD) -> None:
        """Recompute pairwise residual sums and reset the bias. Block margins must be up to date."""
        if len(self.cuts.widths) > MAX_FEATURES or self.starts[-1] > MAX_BINS:
            return
        if self.counts is None:
            self.counts = self._by_pair(blocks.map(lambda block: (block[0], None)))
        residuals = blocks.map(
            lambda block: (block[0], block[1] - _probability(block[2]))
        )
        self.misses, self.surveyed_margins = self._by_pair(residuals), self.margins
        self.bias[:] = 0

    def advance(self, root: np.ndarray, margin_updates: np.ndarray) -> None:
        """Update the bias and the sampled rows' margins after fitting a tree.

        ``root`` is the tree's exact root histogram, in the format returned by :meth:`tally`.
        """
        if self.expected_root is not None:
            errors = root - self.expected_root * [0, 1]
            for feature, (start, end) in enumerate(pairwise(self.starts)):
                split_ids = np.flatnonzero(self.cuts.feature == feature)
                bin_errors = np.tile(
                    errors[-1] - errors[split_ids].sum(axis=0), (end - start, 1)
                )
                bin_errors[self.cuts.first_bin[split_ids]] = errors[split_ids]
                self.bias[start:end] += bin_errors[:, 1] / bin_errors[:, 0].clip(1)
        self.margins = self.margins + margin_updates

    def tally(self, path: Path) -> np.ndarray | None:
        """Estimate the row count and residual sum of each split's first bin, then of the node.

        Return None if no estimate is available.
        """
        if self.misses is None or len(path) > 1:
            return None
        splits, offsets = self.cuts, self.starts
        feature = 0
        bin_mask = np.ones(splits.widths[0], bool)
        for split, side in path:
            feature = splits.feature[split]
            all_bins = np.arange(splits.widths[feature])
            bin_mask = goes_right(
                all_bins, splits.first_bin[split], splits.span[split]
            ) == bool(side)
        node_bins = offsets[feature] + np.flatnonzero(bin_mask)
        counts = self.counts[node_bins].sum(axis=0)
        residuals = self.misses[node_bins].sum(axis=0)

        rows = np.flatnonzero(bin_mask[self.bins[feature]])
        row_drift = _probability(self.margins[rows]) - _probability(
            self.surveyed_margins[rows]
        )
        # Centre the drift, since a shift shared by the whole node favours no split.
        row_drift -= row_drift.sum() / max(len(rows), 1)
        for start, width, bins in zip(
            offsets, splits.widths, self.bins.take(rows, axis=1)
        ):
            bin_slice = slice(start, start + width)
            drift = np.bincount(bins, row_drift, width) / np.bincount(
                bins, minlength=width
            ).clip(1)
            drift -= self.bias[bin_slice]
            residuals[bin_slice] -= counts[bin_slice] * (
                drift - np.average(drift, weights=counts[bin_slice])
            )
        bin_stats = np.column_stack([counts, residuals])
        node_stats = bin_stats[: offsets[1]].sum(axis=0)
        histogram = np.vstack(
            [bin_stats[offsets[splits.feature] + splits.first_bin], node_stats]
        )
        if not path:
            self.expected_root = histogram
        return histogram

    def _by_pair(self, weighted_blocks: RDD) -> np.ndarray:
        partial_sums = weighted_blocks.mapPartitions(
            partial(_pair_sums, self.cuts.widths)
        )
        upper = partial_sums.treeReduce(np.add)
        return upper + np.triu(upper, 1).T


def _probability(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins)) / 2


def _pair_sums(widths: Sequence[int], blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
    """Sum weights by bin pair into an upper-triangular matrix. Count rows if weights are None."""
    offsets = np.cumsum([0, *widths])
    sums = np.zeros((offsets[-1], offsets[-1]))
    dtype = np.min_scalar_type(max(widths) ** 2)
    for bins, weights in blocks:
        feature_bins = bins.astype(dtype)
        for i, j in combinations_with_replacement(range(len(widths)), 2):
            cells = sums[offsets[i] : offsets[i + 1], offsets[j] : offsets[j + 1]]
            pair_keys = feature_bins[i] * widths[j] + feature_bins[j]
            cells += np.bincount(pair_keys, weights, cells.size).reshape(cells.shape)
    yield sums
