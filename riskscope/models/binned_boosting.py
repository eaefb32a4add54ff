"""Histogram-based gradient boosting that grows the same trees as MLlib at a lower cost per row.

Each pass is one Spark job that aggregates row counts and residual sums per node and bin. Histograms
are computed speculatively for the nodes a tree is predicted to have, so most trees need one pass
and none needs more than one per level. Every split is chosen from exact sums over all rows.
Features with few bins are bundled into joint histograms and marginalised afterwards.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from riskscope.models.binning import (
    CandidateSplits,
    bin_packed,
    goes_right,
    compute_split_gains,
)
from riskscope.models.boosting import BoostedTrees, Node
from riskscope.models.encoder import Encoder
from riskscope.models.forecast import HistogramForecast, Path
from riskscope.models.packed_rows import PackedRows
from riskscope.settings import Settings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_ROWS = 2_000_000
BLOCK_ROWS = 65_536

# A joint histogram with this many bins fits in a core's L1 cache.
MAX_JOINT_BINS = 4_096

# The forecast is refreshed from a full scan before the second tree, then at this interval.
TREES_PER_FORECAST_REFRESH = 33

# Number of trees between updates of the cached margins.
TREES_PER_REFRESH = 8

# Multiples of this sum without rounding error, so equal-gain splits tie and the first is chosen.
_QUANTISATION_STEP = 2.0**-32

# Above this many sums per pass, merge them on the executors before collecting to the driver.
_MAX_COLLECTED_SUMS = 4_000_000


def fit(
    packed: PackedRows,
    rows: int,
    encoder: Encoder,
    cuts: CandidateSplits,
    settings: Settings,
) -> BoostedTrees:
    """Fit gradient-boosted trees with log loss, without subsampling rows or candidate splits.

    Margins are half the log-odds. The first tree fits labels of -1 and 1 and has full weight.
    Rows may be in any order, and blocks keep their existing partitioning.
    """
    binned = bin_packed(packed, encoder, cuts)
    blocks = binned.map(lambda block: (*block, np.zeros(len(block[1]))))
    cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    trees = []
    pending = []
    try:
        forecast = HistogramForecast(blocks, rows, cuts)
        depth = settings.boosting_depth
        for _ in range(settings.boosting_trees):
            if len(pending) == TREES_PER_REFRESH:
                blocks, pending = (
                    blocks.map(partial(_update_margins, cuts, pending)),
                    [],
                )
                cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if len(trees) % TREES_PER_FORECAST_REFRESH == 1 and depth > 1:
                forecast.survey(blocks.map(partial(_update_margins, cuts, pending)))
            scale, weight = (4.0, settings.learning_rate) if trees else (2.0, 1.0)
            splits, node_totals, root_histogram = _grow_tree(
                blocks, cuts, pending, scale, depth, forecast
            )
            deltas = {
                node: weight * (total / cover)
                for node, (cover, total) in node_totals.items()
            }
            pending.append((splits, deltas))
            forecast.advance(
                root_histogram / [1, scale], _steps(cuts, splits, deltas, forecast.bins)
            )
            trees.append(_build_node(cuts, splits, node_totals, deltas))
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return BoostedTrees(encoder, tuple(trees))


def _grow_tree(
    blocks: RDD,
    cuts: CandidateSplits,
    pending: Sequence[tuple],
    scale: float,
    depth: int,
    forecast: HistogramForecast,
) -> tuple[dict[int, int], dict[int, np.ndarray], np.ndarray]:
    """Grow one tree and return its chosen splits, per-node totals and root histogram.

    Totals are (row count, residual sum) pairs. The children of node n are 2n and 2n + 1.
    """
    exact_histograms = {}
    while True:
        splits, node_totals, unresolved = _grow_speculative_tree(
            cuts, depth, exact_histograms, forecast
        )
        if not unresolved:
            return splits, node_totals, exact_histograms[()]
        leaves = _group_unresolved_leaves(splits, unresolved)
        # Skip the largest leaf under each resolved ancestor: histogram subtraction recovers it.
        largest = {
            ancestor: max(leaves[ancestor], key=lambda leaf: node_totals[leaf][0])
            for ancestor in leaves
            if ancestor
        }
        wanted = [
            leaf
            for ancestor in leaves
            for leaf in leaves[ancestor]
            if leaf != largest.get(ancestor)
        ]
        num_sums = blocks.getNumPartitions() * len(wanted) * len(cuts.slot)
        partials = blocks.mapPartitions(
            partial(_compute_histograms, cuts, pending, scale, splits, wanted)
        )
        merged = partials.treeReduce(
            np.add, depth=1 if num_sums <= _MAX_COLLECTED_SUMS else 3
        )
        histograms = dict(zip(wanted, merged, strict=True))
        for ancestor, skipped in largest.items():
            histograms[skipped] = exact_histograms[
                _path_to_node(splits, ancestor)
            ] - sum(histograms.get(leaf, 0) for leaf in leaves[ancestor])
        for node in sorted(unresolved, reverse=True):
            if node in splits:
                histograms[node] = histograms[2 * node] + histograms[2 * node + 1]
            exact_histograms[_path_to_node(splits, node)] = histograms[node]


def _grow_speculative_tree(
    cuts: CandidateSplits,
    depth: int,
    exact_histograms: Mapping[Path, np.ndarray],
    forecast: HistogramForecast,
) -> tuple[dict[int, int], dict[int, np.ndarray], set[int]]:
    """Grow a tree from exact histograms, falling back to the forecast where they are missing.

    Returns the splits, per-node totals and unresolved nodes (those without an exact histogram).
    """
    splits = {}
    node_totals = {}
    unresolved = set()
    stack = [1]
    while stack:
        node = stack.pop()
        level = node.bit_length()
        path = _path_to_node(splits, node)
        if (histogram := exact_histograms.get(path)) is None:
            unresolved.add(node)
            if level == depth or (histogram := forecast.tally(path)) is None:
                continue
        total = (
            histogram[-1]
            if node in unresolved
            else node_totals.setdefault(node, histogram[-1])
        )
        gains, right = compute_split_gains(histogram[:-1], cuts.span, total)
        if gains.any():
            splits[node] = best = int(gains.argmax())
            node_totals[2 * node], node_totals[2 * node + 1] = (
                total - right[best],
                right[best],
            )
            if level < depth:
                stack += [2 * node, 2 * node + 1]
    return splits, node_totals, unresolved


def _group_unresolved_leaves(
    splits: Mapping[int, int], unresolved: set[int]
) -> dict[int, list[int]]:
    """Group unresolved leaves by their nearest resolved ancestor, or 0 if there is none."""
    leaves = defaultdict(list)
    for leaf in sorted(unresolved - splits.keys()):
        ancestor = leaf
        while ancestor in unresolved:
            ancestor //= 2
        leaves[ancestor].append(leaf)
    return leaves


def _path_to_node(splits: Mapping[int, int], node: int) -> Path:
    return (
        ()
        if node == 1
        else (*_path_to_node(splits, node // 2), (splits[node // 2], node % 2))
    )


def _compute_histograms(
    cuts: CandidateSplits,
    pending: Sequence[tuple],
    scale: float,
    splits: Mapping[int, int],
    wanted: Sequence[int],
    blocks: Iterator[tuple],
) -> Iterator[np.ndarray]:
    """Yield one partition's histograms of row counts and residual sums for the ``wanted`` leaves.

    Each histogram has an entry for the first bin of each candidate split, then the leaf total.
    """
    starts = np.cumsum([0, *cuts.widths])
    bundles = _bundle_features(cuts.widths)
    sums = np.zeros((2, len(wanted), starts[-1] + 1))
    joint_histograms = [
        np.zeros((2, len(wanted) * math.prod(bundle.values()))) for bundle in bundles
    ]
    for block in blocks:
        leaf_idx = _leaf_indices(cuts, splits, wanted, block[0])
        if leaf_idx.max() == len(wanted):
            row_idx = np.flatnonzero(leaf_idx < len(wanted))
            leaf_idx, *block = (
                array.take(row_idx, axis=-1) for array in (leaf_idx, *block)
            )
        bins, labels, margins = _update_margins(cuts, pending, block)
        signs = 2.0 * labels - 1
        residuals = (
            np.rint(
                scale / _QUANTISATION_STEP * signs / (1 + np.exp(2 * signs * margins))
            )
            * _QUANTISATION_STEP
        )
        for bundle, (counts, totals) in zip(bundles, joint_histograms, strict=True):
            joint_idx = _joint_bin_index(
                leaf_idx.astype(np.min_scalar_type(len(counts))), bundle, bins
            )
            counts += np.bincount(joint_idx, minlength=len(counts))
            totals += np.bincount(joint_idx, residuals, len(totals))
    for bundle, histogram in zip(bundles, joint_histograms, strict=True):
        for feature, width in bundle.items():
            by_bin = histogram.reshape(2, len(wanted), width, -1)
            sums[..., starts[feature] : starts[feature + 1]] = by_bin.sum(axis=3)
            histogram = by_bin.sum(axis=2)
    sums[..., -1] = sums[..., : starts[1]].sum(axis=2)
    yield np.moveaxis(sums, 0, 2)[
        :, np.append(starts[cuts.feature] + cuts.first_bin, -1)
    ]


def _bundle_features(widths: Sequence[int]) -> list[dict[int, int]]:
    """Pack features into ``{feature: width}`` joint-histogram bundles by first-fit decreasing."""
    bundles = []
    for feature, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
        eligible = [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * width <= MAX_JOINT_BINS
        ]
        if eligible:
            eligible[0][feature] = width
        else:
            bundles.append({feature: width})
    return bundles


def _joint_bin_index(
    leaf_idx: np.ndarray, bundle: Mapping[int, int], bins: np.ndarray
) -> np.ndarray:
    """Encode each row's leaf and bundled bins as a mixed-radix index, leaf most significant."""
    joint_idx = leaf_idx
    for feature, width in bundle.items():
        joint_idx = joint_idx * width + bins[feature]
    return joint_idx.astype(np.intp)


def _leaf_indices(
    cuts: CandidateSplits,
    splits: Mapping[int, int],
    nodes: Sequence[int],
    bins: np.ndarray,
) -> np.ndarray:
    """Return the index of each row's leaf in ``nodes``, or ``len(nodes)`` if it is absent."""
    *indices, sentinel = np.arange(len(nodes) + 1, dtype=np.min_scalar_type(len(nodes)))
    idx_by_node = dict(zip(nodes, indices, strict=True))
    for node in sorted(splits, reverse=True):
        left = idx_by_node.pop(2 * node, sentinel)
        right = idx_by_node.pop(2 * node + 1, sentinel)
        # Select the child with XOR to avoid a branch per row.
        idx_by_node[node] = left ^ (
            _right_child_mask(cuts, splits[node], bins) * (left ^ right)
        )
    return np.broadcast_to(idx_by_node[1], bins.shape[1])


def _steps(
    cuts: CandidateSplits, splits: Mapping, deltas: Mapping, bins: np.ndarray
) -> np.ndarray:
    """Return one tree's contribution to each row's margin."""
    return np.array(list(deltas.values())).take(
        _leaf_indices(cuts, splits, list(deltas), bins)
    )


def _update_margins(
    cuts: CandidateSplits, trees: Sequence[tuple], block: Sequence[np.ndarray]
) -> tuple:
    """Return the block with the contributions of ``trees`` added to its margins."""
    bins, labels, margins = block
    for splits, deltas in trees:
        margins = margins + _steps(cuts, splits, deltas, bins)
    return bins, labels, margins


def _right_child_mask(cuts: CandidateSplits, cut: int, bins: np.ndarray) -> np.ndarray:
    return goes_right(bins[cuts.feature[cut]], cuts.first_bin[cut], cuts.span[cut])


def _build_node(
    cuts: CandidateSplits,
    splits: Mapping,
    node_totals: Mapping,
    deltas: Mapping,
    node: int = 1,
) -> Node:
    cover = int(node_totals[node][0])
    cut = splits.get(node)
    if cut is None:
        return Node(cover, 2 * float(deltas[node]))
    children = (
        _build_node(cuts, splits, node_totals, deltas, 2 * node + side)
        for side in (0, 1)
    )
    return Node(cover, 0.0, int(cuts.slot[cut]), float(cuts.value[cut]), *children)
