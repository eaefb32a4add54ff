"""Random forest trained on binned rows, for datasets too large for MLlib's implementation.

Each Spark job grows all trees by one level. Tasks compute histograms for the candidate splits of
each active node, a shuffle aggregates them by tree, and only the best splits are collected.
Bootstrap weights are regenerated from the seed on each pass, so no state is stored per row and tree.
"""

import math
import sys
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.errors import SizeError
from riskscope.models import binning
from riskscope.models.binning import CandidateSplits, goes_right, compute_split_gains
from riskscope.models.encoder import Encoder
from riskscope.schema import SCORE
from riskscope.session import core_count, ensure_min_partitions
from riskscope.settings import Settings
from riskscope.sources import storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_ROWS = 1_000_000
TREES_PER_TASK = 25


class Tree(NamedTuple):
    """A tree as arrays indexed by node. The right child is ``left + 1``; leaves have ``slot`` -1."""

    slot: np.ndarray
    split_value: np.ndarray
    left: np.ndarray
    positive_share: np.ndarray


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """Random forest that scores a row by averaging its leaf's positive rate across all trees."""

    family: ClassVar[str] = "forest"

    encoder: Encoder
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoder: Encoder,
        splits: CandidateSplits,
        settings: Settings,
    ) -> Self:
        """Train each tree on its own bootstrap sample of all rows, splitting on Gini impurity."""
        sc = train_df.sparkSession.sparkContext
        num_cores = core_count(train_df.sparkSession)
        binned = binning.build_binned_blocks(
            train_df, encoder, splits, 2 * PARTITION_ROWS
        )
        blocks = binned.zipWithUniqueId().persist(StorageLevel.MEMORY_AND_DISK_DESER)
        grower = _TreeGrower(splits, len(encoder.slots), settings.seed % 2**64)
        num_trees = settings.forest_trees
        num_groups = math.ceil(
            max(num_trees / TREES_PER_TASK, num_cores / blocks.getNumPartitions())
        )
        try:
            root_stats = blocks.map(partial(grower.root_tallies, num_trees)).treeReduce(
                np.add
            )
            trees = {
                tree_id: (np.empty(0, int), root_stats[[tree_id]])
                for tree_id in range(num_trees)
            }
            for _ in range(settings.forest_depth):
                broadcasts = [
                    sc.broadcast(list(trees.items())[i::num_groups])
                    for i in range(num_groups)
                ]
                block_histograms = [
                    blocks.flatMap(partial(grower.tallies, group))
                    for group in broadcasts
                ]
                histograms = sc.union(block_histograms).reduceByKey(_merged, num_cores)
                for tree_id, (best_splits, child_stats) in histograms.map(
                    grower.best_cuts
                ).collect():
                    node_splits, node_stats = trees[tree_id]
                    trees[tree_id] = np.append(node_splits, best_splits), np.vstack(
                        [node_stats, child_stats]
                    )
                for group in broadcasts:
                    group.destroy()
                if (
                    sum(len(node_stats) for _, node_stats in trees.values())
                    > settings.max_model_entries
                ):
                    raise SizeError(
                        "the forest has too many nodes; see max_model_entries"
                    )
        finally:
            blocks.unpersist()
        return cls(
            encoder, tuple(_finalise_tree(splits, *tree) for tree in trees.values())
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_probability``."""
        routes = self._routes

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            values = np.column_stack([field.to_numpy() for field in batch.flatten()])
            row_offsets = np.arange(len(values)) * values.shape[1]
            votes = np.zeros(len(values))
            for feature, low, high, left, positive_rate, depth in routes.value:
                nodes = np.zeros(len(values), np.intp)
                for _ in range(depth):
                    value = values.take(row_offsets + feature.take(nodes))
                    is_right = (value > low.take(nodes)) & (value <= high.take(nodes))
                    nodes = left.take(nodes) + is_right
                votes += positive_rate.take(nodes)
            return pa.array(votes / len(routes.value))

        features = F.struct(*binning.imputed_features(self.encoder))
        return ensure_min_partitions(rows).withColumn(
            SCORE, predict_probability(features)
        )

    def dump(self, spark: SparkSession, folder: str) -> dict:
        """Write one Parquet row per tree under ``folder`` and return the model metadata."""
        rows = [
            {"number": tree_id, **tree._asdict()}
            for tree_id, tree in enumerate(self.trees)
        ]
        trees_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        trees_df.write.parquet(storage.join(folder, "trees"), "overwrite")
        return {"slots": self.encoder.to_document(), "trees": "trees"}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Load a model saved by :meth:`dump`."""
        table = spark.read.parquet(storage.join(folder, document["trees"])).toArrow()
        rows = zip(*table.sort_by("number").select(Tree._fields).columns, strict=True)
        trees = tuple(Tree(*(cell.values.to_numpy() for cell in row)) for row in rows)
        return cls(Encoder.from_document(document["slots"]), trees)

    @cached_property
    def _routes(self) -> Broadcast:
        """Broadcast of the feature range each node routes right. Leaves point to themselves."""
        features, category_indices = np.array(binning.slot_sources(self.encoder)).T
        routes = []
        for slot, split_value, left, positive_rate in self.trees:
            category_index = category_indices[slot]
            is_leaf = slot < 0
            low = np.where(
                is_leaf,
                np.inf,
                np.where(category_index, category_index - 1, split_value),
            )
            next_node = np.where(is_leaf, np.arange(len(slot)), left)
            level, depth = np.zeros(1, int), 0
            while len(level := left[level[~is_leaf[level]]]):
                level = np.append(level, level + 1)
                depth = depth + 1
            high = np.where(category_index, category_index, np.inf)
            routes.append((features[slot], low, high, next_node, positive_rate, depth))
        return SparkSession.active().sparkContext.broadcast(routes)


class _TreeGrower(NamedTuple):
    """Executor-side logic for growing a tree whose nodes are numbered in breadth-first order.

    A partial tree consists of ``node_splits``, the splits chosen so far (-1 for a leaf), and
    ``node_stats``, the row and positive counts of all nodes. Nodes past the end of ``node_splits``
    are active, meaning they have yet to be evaluated.
    """

    cuts: CandidateSplits
    slots: int
    seed: int

    def bootstrap(self, tree_id: int, block: int, rows: int) -> np.ndarray:
        """Draw a tree's Poisson(1) bootstrap count for each row in a block."""
        cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
        bucket_sizes = np.diff(np.rint(cdf * 2**16).astype(int), prepend=0)
        draws = np.random.default_rng([self.seed, tree_id, block, 1]).integers(
            0, 2**16, rows, "u2"
        )
        return np.arange(12, dtype="u1").repeat(bucket_sizes).take(draws)

    def offers(
        self, tree_id: int, first_active: int, node_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each impure active node with the candidate splits on a random subset of slots."""
        nodes = np.flatnonzero(
            (0 < node_stats[:, 1]) & (node_stats[:, 1] < node_stats[:, 0])
        )
        rng = np.random.default_rng([self.seed, tree_id, first_active, 2])
        sampled = np.empty((len(nodes), math.ceil(math.sqrt(self.slots))), int)
        # Floyd's algorithm for sampling without replacement, vectorised across nodes.
        for step, max_slot in enumerate(
            range(self.slots - sampled.shape[1], self.slots)
        ):
            draw = rng.integers(max_slot + 1, size=len(nodes))
            sampled[:, step] = np.where(
                (sampled[:, :step] == draw[:, None]).any(axis=1), max_slot, draw
            )
        slots = np.sort(sampled).ravel()
        starts, ends = np.searchsorted(self.cuts.slot, [slots, slots + 1])
        sizes = ends - starts
        candidates = np.arange(sizes.sum()) + (ends - sizes.cumsum()).repeat(sizes)
        return nodes.repeat(sampled.shape[1]).repeat(sizes), candidates

    def root_tallies(self, trees: int, block_with_id: tuple) -> np.ndarray:
        """Count the rows and positives a block contributes to each tree's bootstrap sample."""
        (_, labels), block_id = block_with_id
        samples = (
            self.bootstrap(tree_id, block_id, len(labels)) for tree_id in range(trees)
        )
        return np.array(
            [(counts.sum(), (counts * labels).sum()) for counts in samples], float
        )

    def tallies(
        self, tree_group: Broadcast, block_with_id: tuple
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each tree's active nodes and the block's class counts per candidate split."""
        (bins, labels), block_id = block_with_id
        bin_label_keys = list(2 * bins + labels)
        widths = self.cuts.widths
        for tree_id, (node_splits, node_stats) in tree_group.value:
            first_active = len(node_splits)
            nodes, candidates = self.offers(
                tree_id, first_active, node_stats[first_active:]
            )
            counts = self.bootstrap(tree_id, block_id, len(labels))
            rows_by_node = self._members(node_splits, bins, np.flatnonzero(counts > 0))
            features = self.cuts.feature[candidates]
            split_keys = 2 * self.cuts.first_bin[candidates, None] + [0, 1]
            class_counts = np.zeros(split_keys.shape, np.int64)
            cached_node = None
            starts = np.flatnonzero(np.diff(nodes * len(widths) + features, prepend=-1))
            runs = (
                nodes[starts],
                features[starts],
                starts,
                np.append(starts[1:], len(nodes)),
            )
            for node, feature, start, end in zip(
                *(array.tolist() for array in runs), strict=False
            ):
                rows = rows_by_node[node]
                if cached_node != node:
                    cached_node = node
                    weights = counts.take(rows).astype(float)
                histogram = np.bincount(
                    bin_label_keys[feature].take(rows), weights, 2 * widths[feature]
                )
                class_counts[start:end] = histogram.take(split_keys[start:end])
            downcast_counts = class_counts.astype(
                np.min_scalar_type(class_counts.max(initial=0))
            )
            yield tree_id, (first_active, node_stats[first_active:], downcast_counts)

    def best_cuts(
        self, tree_histogram: tuple
    ) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
        """Return each active node's best split (-1 if no gain is positive) and the child stats."""
        tree_id, (first_active, node_stats, class_counts) = tree_histogram
        nodes, candidates = self.offers(tree_id, first_active, node_stats)
        bin_stats = np.column_stack([class_counts.sum(axis=1), class_counts[:, 1]])
        gains, right_stats = compute_split_gains(
            bin_stats, self.cuts.span[candidates], node_stats[nodes]
        )
        best = np.lexsort((-gains, nodes))[np.flatnonzero(np.diff(nodes, prepend=-1))]
        best = best[gains[best] > 0]
        best_splits = np.full(len(node_stats), -1)
        best_splits[nodes[best]] = candidates[best]
        child_stats = np.hstack(
            [node_stats[nodes[best]] - right_stats[best], right_stats[best]]
        ).reshape(-1, 2)
        return tree_id, (best_splits, child_stats)

    def _members(
        self, node_splits: np.ndarray, bins: np.ndarray, rows: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices of the rows that reach each active node."""
        queue = deque([rows])
        for split in node_splits.tolist():
            rows = queue.popleft()
            if split >= 0:
                feature_bins = bins[self.cuts.feature[split]].take(rows)
                is_right = goes_right(
                    feature_bins, self.cuts.first_bin[split], self.cuts.span[split]
                )
                queue += rows.compress(~is_right), rows.compress(is_right)
        return list(queue)


def _merged(one: tuple, other: tuple) -> tuple:
    return *one[:-1], np.add(one[-1], other[-1], dtype=np.int64)


def _finalise_tree(
    splits: CandidateSplits, node_splits: np.ndarray, node_stats: np.ndarray
) -> Tree:
    split_ids = np.append(node_splits, np.full(len(node_stats) - len(node_splits), -1))
    slot = np.append(splits.slot, -1)[split_ids]
    value = np.append(splits.value, 0.0)[split_ids]
    left = np.where(split_ids >= 0, 2 * np.cumsum(split_ids >= 0) - 1, -1)
    return Tree(slot, value, left, node_stats[:, 1] / np.maximum(node_stats[:, 0], 1))
