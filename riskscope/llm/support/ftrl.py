"""Logistic regression on hashed features, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Blocks of examples are trained in parallel from the same state, and Spark averages their states
after each round (McDonald, Hall and Mann, "Distributed Training Strategies", 2010).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskscope.errors import SettingsError
from riskscope.llm.support import tasks
from riskscope.llm.support.arrays import Ragged, run_bounds

_INTERCEPT = 0
_UPDATES_PER_PASS = 64
_STRIPES = 16


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style feature matrix with one row per text. Every row includes the intercept."""

    features: Ragged
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        products = weights[self.features.values] * self.values
        return np.add.reduceat(products, self.features.bounds[:-1], dtype=np.float64)


type Featuriser = Callable[[pa.Array | pa.ChunkedArray], SparseRows]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Features are hashed into ``2 ** hash_bits`` weights."""

    hash_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01
    rounds: int = 2
    passes: int = 2
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not 8 <= self.hash_bits <= 24:
            raise SettingsError("hash_bits must be from 8 to 24")
        if (
            min(self.alpha, self.beta, self.rounds, self.passes) <= 0
            or min(self.l1, self.l2) < 0
        ):
            raise SettingsError(
                "rates and counts must be positive, and penalties not negative"
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative linearised loss."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, states: np.ndarray, rows: SparseRows, targets: np.ndarray) -> None:
        """Apply mini-batch updates in place to ``states``: ``z`` and ``n`` per target column."""
        num_rows = len(rows.features)
        bounds = rows.features.bounds
        batch_size = -(-num_rows // _UPDATES_PER_PASS)
        batches = []
        for start in range(0, num_rows, batch_size):
            offsets = bounds[start : start + batch_size + 1]
            entries = slice(offsets[0], offsets[-1])
            active_ids, local_ids = np.unique(
                rows.features.values[entries], return_inverse=True
            )
            batch = SparseRows(
                Ragged(local_ids, offsets - offsets[0]), rows.values[entries]
            )
            batches.append((active_ids, batch, targets[start : start + batch_size]))
        for column, (z, n) in enumerate(states):
            for active_ids, batch, batch_targets in batches * self.passes:
                old_n = n[active_ids]
                weights = self.weights(z[active_ids], old_n)
                errors = sigmoid(batch.dot(weights)) - batch_targets[:, column]
                terms = np.repeat(errors, batch.features.lengths) * batch.values
                gradient = np.bincount(batch.features.values, terms)
                n[active_ids] = new_n = old_n + gradient**2
                z[active_ids] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def count_features(feature_hashes: Sequence[Ragged], hash_bits: int) -> SparseRows:
    """Build sparse term-frequency rows, using the top bits of each unsigned hash as its index.

    Each value is the square root of the feature's relative frequency in its text, so every row
    has unit L2 norm apart from the intercept, regardless of text length.
    """
    num_rows = len(feature_hashes[0])
    dtype = np.uint32 if num_rows << hash_bits < 1 << 32 else np.uint64
    prefixes = np.arange(num_rows + 1, dtype=dtype) << hash_bits
    keys = [prefixes[:-1] | _INTERCEPT]
    for part in feature_hashes:
        features = (part.values >> (8 * part.values.itemsize - hash_bits)).astype(
            dtype, copy=False
        )
        keys.append(np.repeat(prefixes[:-1], part.lengths) | features)
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    features = Ragged(
        (keys & (1 << hash_bits) - 1).astype(np.intp), np.searchsorted(keys, prefixes)
    )
    totals = np.repeat(
        np.diff(runs[features.bounds]).astype(np.float32), features.lengths
    )
    values = np.sqrt(np.diff(runs).astype(np.float32) / totals)
    values[features.bounds[:-1]] = 1
    return SparseRows(features, values)


def train(
    examples: DataFrame, featurise: Featuriser, targets: np.ndarray, config: FtrlConfig
):
    """Fit one classifier per column of ``targets``, whose rows are the 0/1 targets of each class.

    ``examples`` has the columns ``text`` and ``label`` (a class index). Returns one row of weights
    per classifier. The weights depend only on the examples, not on row order or the cluster.
    """
    spark = examples.sparkSession
    tasks.ship_package(spark)
    states = np.zeros((targets.shape[1], 2, 1 << config.hash_bits), np.float32)
    num_blocks = -(-tasks.estimate_text_bytes(examples) // config.block_bytes)
    for round_number in range(config.rounds if num_blocks and len(states) else 0):
        states = _train_round(
            examples, num_blocks, round_number, states, featurise, targets, config
        )
    return config.weights(states[:, 0], states[:, 1])


def _train_round(
    examples: DataFrame,
    num_blocks: int,
    seed: int,
    states: np.ndarray,
    featurise: Featuriser,
    targets: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    broadcast_states = examples.sparkSession.sparkContext.broadcast(states)

    def train_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("turn")
        state = broadcast_states.value.copy()
        config.update(state, featurise(rows["text"]), targets[rows["label"].to_numpy()])
        stripes = [stripe.tobytes() for stripe in state.reshape(_STRIPES, -1)]
        block_ids = np.full(_STRIPES, key[0].as_py())
        return pa.table(
            {"stripe": np.arange(_STRIPES), "block": block_ids, "state": stripes}
        )

    def average(stripes: pa.Table) -> pa.Table:
        values = Ragged.of_binary(stripes.sort_by("block")["state"], np.float32).values
        mean = values.reshape(len(stripes), -1).mean(axis=0)
        return pa.table({"stripe": stripes["stripe"][:1], "state": [mean.tobytes()]})

    sort_key = tasks.hash_uniform(*examples.columns, seed=seed)
    bucketed = examples.withColumns(
        {"turn": sort_key, "block": (sort_key * num_blocks).cast("long")}
    )
    trained = bucketed.groupBy("block").applyInArrow(
        train_block, "stripe long, block long, state binary"
    )
    mean = (
        trained.groupBy("stripe")
        .applyInArrow(average, "stripe long, state binary")
        .collect()
    )
    broadcast_states.destroy()
    state_bytes = b"".join(row.state for row in sorted(mean))
    return np.frombuffer(state_bytes, np.float32).reshape(states.shape)
