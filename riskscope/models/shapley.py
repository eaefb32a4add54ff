"""Exact path-dependent Tree SHAP (Lundberg, Erion and Lee, 2018) for boosted trees.

Shapley values are additive over leaves, and a leaf's contribution to the slots on its path depends
only on which path conditions a row satisfies. Each leaf therefore has a small precomputed table
indexed by a bitmask of those conditions, and explaining a row takes one lookup per leaf. Rows are
processed in Arrow batches without a shuffle.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import comb, fsum, inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError, SizeError
from riskscope.models.boosting import BoostedTrees, Node
from riskscope.models.linear import LogisticModel
from riskscope.models.training import Model
from riskscope.operators.attribution import SLOT_VALUES, sum_slots_by_feature
from riskscope.settings import DEFAULTS, Settings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of condition results cached per batch. Each takes one byte per row.
_MAX_CACHED_CONDITIONS = 2_000


class PathCondition(NamedTuple):
    """The condition ``low < value <= high`` on a slot, met by a fraction ``share`` of the cover."""

    low: float = -inf
    high: float = inf
    share: float = 1.0


type Path = dict[int, PathCondition]


def base_value(model: BoostedTrees) -> float:
    """Return the expected log-odds, computed from the cover-weighted mean of the leaf values."""
    leaves = _iter_leaf_paths(model)
    return fsum(
        value * prod(cond.share for cond in path.values()) for value, path in leaves
    )


def with_slot_contributions(
    df: DataFrame, model: BoostedTrees, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``slot_values``: the contribution, in log-odds, of each of ``model.tested_slots``."""
    tested_slots = model.tested_slots
    leaves = [(value, path) for value, path in _iter_leaf_paths(model) if path]
    # Lookup tables are serialised with every task, and double in size with each slot on the path.
    if sum(len(path) << len(path) for _, path in leaves) > settings.max_model_entries:
        raise SizeError(
            "the trees are too deep for tabulated explanations; see max_model_entries"
        )
    index_by_slot = {slot: index for index, slot in enumerate(tested_slots)}
    lookups = [
        (
            [(index_by_slot[slot], cond.low, cond.high) for slot, cond in path.items()],
            _build_contribution_table(value, path),
        )
        for value, path in leaves
    ]
    num_slots = len(tested_slots)
    read_slots = model.encoder.slot_reader(tested_slots)

    @F.arrow_udf("array<double>")
    def explain(codes: pa.Array) -> pa.Array:
        values = list(read_slots(codes).values())
        contributions = _lookup_contributions(lookups, values, len(codes))
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * num_slots, contributions.T.ravel()
        )

    codes = F.struct(
        *map(model.encoder.code, dict.fromkeys(model.encoder.slot_features))
    )
    return df.withColumn(SLOT_VALUES, explain(codes))


def with_contributions(
    df: DataFrame, model: Model, features: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each feature column with its contribution and add ``base_value``.

    The contributions and ``base_value`` sum to the log-odds.
    """
    if isinstance(model, LogisticModel):
        return model.with_contributions(df, features)
    if not isinstance(model, BoostedTrees):
        raise SettingsError(
            f"the scores of a {model.family} model cannot be split by feature"
        )
    slot_features = [model.encoder.slots[slot].feature for slot in model.tested_slots]
    contributions_df = sum_slots_by_feature(
        with_slot_contributions(df, model, settings), slot_features, features
    )
    return contributions_df.withColumn("base_value", F.lit(base_value(model)))


def _lookup_contributions(
    lookups: Sequence[tuple], values: Sequence[np.ndarray], num_rows: int
) -> np.ndarray:
    """Return contributions with shape (slots, rows), caching conditions shared between leaves."""
    contributions = np.zeros((len(values), num_rows))

    @lru_cache(_MAX_CACHED_CONDITIONS)
    def evaluate_condition(index: int, low: float, high: float) -> np.ndarray:
        return ((values[index] > low) & (values[index] <= high)).view(np.uint8)

    for conditions, table in lookups:
        bitmask = np.zeros(num_rows, np.min_scalar_type(table.shape[1] - 1))
        for condition in reversed(conditions):
            bitmask += bitmask + evaluate_condition(*condition)
        table_indices = bitmask.astype(np.intp)
        for (index, _, _), slot_table in zip(conditions, table, strict=True):
            contributions[index] += slot_table.take(table_indices)
    return contributions


def _iter_leaf_paths(model: BoostedTrees) -> Iterator[tuple[float, Path]]:
    """Yield each leaf's value and path, merging splits on the same slot into one condition."""

    def traverse(node: Node, path: Path) -> Iterator[tuple[float, Path]]:
        if node.slot is None:
            yield node.value, path
            return
        low, high, share = path.get(node.slot, PathCondition())
        left = PathCondition(
            low, min(high, node.split_value), share * node.left.cover / node.cover
        )
        right = PathCondition(
            max(low, node.split_value), high, share * node.right.cover / node.cover
        )
        yield from traverse(node.left, path | {node.slot: left})
        yield from traverse(node.right, path | {node.slot: right})

    for tree in model.trees:
        yield from traverse(tree, {})


def _build_contribution_table(leaf_value: float, path: Path) -> np.ndarray:
    """Precompute a leaf's contributions for every combination of satisfied path conditions.

    ``table[i, p]`` is the contribution to the i-th slot on the path, where bit j of p is set if
    condition j is satisfied.

    A coalition reaches the leaf with weight ``satisfied[j]`` for each member j and ``shares[j]``
    for each other slot. Summed over all coalitions of one size, those products are the coefficients
    of the polynomial ``prod(shares[j] + satisfied[j] * t)``, which avoids enumerating coalitions.
    """
    depth = len(path)
    shares = [cond.share for cond in path.values()]
    satisfied = (np.arange(1 << depth) >> np.arange(depth)[:, None]) & 1
    shapley_weights = np.array(
        [1 / (depth * comb(depth - 1, size)) for size in range(depth)]
    )
    table = np.empty(satisfied.shape)
    for i in range(depth):
        coefficients = np.zeros(satisfied.shape)
        coefficients[0] = 1
        for j in range(depth):
            if j != i:
                member_terms = coefficients[:-1] * satisfied[j]
                coefficients *= shares[j]
                coefficients[1:] += member_terms
        table[i] = (
            leaf_value * (satisfied[i] - shares[i]) * (shapley_weights @ coefficients)
        )
    return table
