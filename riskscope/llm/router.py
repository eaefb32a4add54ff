"""Learned partitioning of a vector space, fitted on a sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network then learns to predict which partitions contain a vector's neighbours (Dong, Indyk,
Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from riskscope.llm.support.arrays import concat_ranges, run_bounds

_NEIGHBOURS = 10
_MAX_IMBALANCE = 0.1
_REFINEMENT_ROUNDS = 40
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01

# Standardised inputs are clipped to this magnitude to limit the effect of outliers.
_CLIP = 50


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that routes vectors to partitions."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, ...]

    def standardise(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and scale vectors using the training sample's statistics, then clip them."""
        return np.clip((vectors - self.centre) / self.scale, -_CLIP, _CLIP)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits scoring how likely each partition is to contain a vector's neighbours."""
        return _forward(self.layers, self.standardise(vectors))[1]

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of a sample, and train a router on the result."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    deviations = np.abs(sample - centre).mean(axis=1)
    scale = float(np.quantile(deviations, 0.9) or deviations.max() or 1)
    points = Router(centre, scale, ()).standardise(sample).astype(np.float32)
    graph = build_knn_graph(points, min(_NEIGHBOURS + 1, len(points)))
    labels = balanced_partition(points, graph, n_partitions, rng)
    neighbour_counts = _count_pairs(
        np.arange(len(points))[:, None], labels[graph], len(points), n_partitions
    )
    layers = _train(points, (neighbour_counts / graph.shape[1]).astype(np.float32), rng)
    return Router(centre, scale, layers)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, usually including itself."""
    half_squared_norms = (points**2).sum(axis=1) / 2
    batches = np.array_split(points, -(-len(points) // _BATCH_SIZE))
    neighbours = [
        np.argpartition(half_squared_norms - batch @ points.T, k - 1)[:, :k].copy()
        for batch in batches
    ]
    return np.concatenate(neighbours)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, keeping sizes balanced and the edge cut small.

    Starts with recursive bisection along the principal direction. Nodes then move to the partition
    containing most of their neighbours, highest gain first, subject to the partition size limits.
    """
    n_nodes = len(points)
    nodes = np.arange(len(points))
    labels = _bisect_recursively(points, n_partitions)
    mean_size = n_nodes / n_partitions
    min_size = int(mean_size * (1 - _MAX_IMBALANCE))
    max_size = int(np.ceil(mean_size * (1 + _MAX_IMBALANCE)))
    edges = np.stack([np.repeat(nodes, graph.shape[1]), graph.reshape(-1)])
    edges = edges[:, edges[0] != edges[1]]
    src, dst = np.concatenate([edges, edges[::-1]], axis=1)
    for _ in range(_REFINEMENT_ROUNDS):
        edge_counts = _count_pairs(src, labels[dst], n_nodes, n_partitions)
        sizes = np.bincount(labels, minlength=n_partitions)
        targets = (edge_counts * (sizes < max_size)).argmax(axis=1)
        gain = edge_counts[nodes, targets] - edge_counts[nodes, labels]
        # Move only a random half per round, or neighbours would keep swapping partitions.
        candidates = np.flatnonzero((gain > 0) & (rng.random(n_nodes) < 0.5))
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        candidates = candidates[
            _rank_within_group(targets[candidates])
            < (max_size - sizes)[targets[candidates]]
        ]
        candidates = candidates[
            _rank_within_group(labels[candidates])
            < (sizes - min_size)[labels[candidates]]
        ]
        labels[candidates] = targets[candidates]
    return labels


def _bisect_recursively(points: np.ndarray, n_partitions: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1 and len(points) > 1:
        centred = points - points.mean(axis=0)
        direction = centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(10):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        order = np.argsort(centred @ direction, kind="stable")
        n_left_partitions = n_partitions // 2
        left, right = np.split(order, [len(points) * n_left_partitions // n_partitions])
        labels[left] = _bisect_recursively(points[left], n_left_partitions)
        labels[right] = n_left_partitions + _bisect_recursively(
            points[right], n_partitions - n_left_partitions
        )
    return labels


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    flat_indices = (rows * n_columns + columns).reshape(-1)
    return np.bincount(flat_indices, minlength=n_rows * n_columns).reshape(
        n_rows, n_columns
    )


def _rank_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = concat_ranges(0, np.diff(run_bounds(groups[order])))
    return ranks


def _forward(layers, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train(points: np.ndarray, targets: np.ndarray, rng: np.random.Generator):
    """Minimise cross-entropy with Adam, using per-partition neighbour fractions as soft labels."""
    n_inputs = points.shape[1]
    n_outputs = targets.shape[1]
    layers = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, _HIDDEN_UNITS)).astype(np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, n_outputs), np.float32),
        np.zeros(n_outputs, np.float32),
    ]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_SIZE)
        hidden, logits = _forward(layers, points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / _BATCH_SIZE
        d_hidden = (d_logits @ layers[2].T) * (hidden > 0)
        gradients = (
            points[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, m, v, gradient in zip(
            layers, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return tuple(layers)
