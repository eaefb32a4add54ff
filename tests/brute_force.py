"""Brute-force reference implementations of the models, used to verify results in tests."""

import math
import statistics
from collections import Counter
from itertools import combinations

import numpy as np

from riskscope.models.boosting import BoostedTrees, Node
from riskscope.schema import FEATURES, TARGET, TEXT_FEATURES


def is_present(value) -> bool:
    return value is not None and (isinstance(value, str) or math.isfinite(value))


def design_matrix(train: list[dict], rows: list[dict]) -> np.ndarray:
    """Encode rows as an intercept plus standardised and one-hot features, fitted on ``train``."""
    columns = [np.ones(len(rows))]
    for name in FEATURES:
        observed = [row[name] for row in train if is_present(row.get(name))]
        if not observed:
            continue
        if name in TEXT_FEATURES:
            counts = Counter(observed)
            fill_value = min(counts, key=lambda category: (-counts[category], category))
        else:
            fill_value = statistics.median(observed)
        train_values, values = (
            np.array(
                [
                    row[name] if is_present(row.get(name)) else fill_value
                    for row in dataset
                ]
            )
            for dataset in (train, rows)
        )
        if name in TEXT_FEATURES:
            columns += [values == category for category in counts]
        else:
            columns.append((values - train_values.mean()) / (train_values.std() or 1))
    return np.column_stack(columns)


def logistic_weights(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression. The first column is the unpenalised intercept."""
    ridge = np.diag([0] + [penalty] * (inputs.shape[1] - 1))
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probs - targets) + ridge @ weights
        weights -= np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + ridge, gradient
        )
    return weights


def logistic_scores(train: list[dict], rows: list[dict]) -> np.ndarray:
    """Fit regularised logistic regression on ``train`` and predict probabilities for ``rows``."""
    labels = np.array([row[TARGET] for row in train])
    weights = logistic_weights(design_matrix(train, train), labels, penalty=1.0)
    return 1 / (1 + np.exp(-design_matrix(train, rows) @ weights))


def slot_values(model: BoostedTrees, row: dict) -> list[float]:
    """Encode a raw row as a feature vector with one value per encoder slot."""

    def encode_slot(slot) -> float:
        raw = row.get(slot.feature)
        if not is_present(raw):
            return slot.fill_value
        return raw if slot.category is None else float(raw == slot.category)

    return [encode_slot(slot) for slot in model.encoder.slots]


def expected_tree_value(node: Node, values: list[float], known_slots) -> float:
    """Return a tree's expected output, conditioned on the row's values in ``known_slots``."""
    if node.slot is None:
        return node.value
    if node.slot in known_slots:
        child = node.left if values[node.slot] <= node.split_value else node.right
        return expected_tree_value(child, values, known_slots)
    children = (node.left, node.right)
    return (
        sum(
            child.cover * expected_tree_value(child, values, known_slots)
            for child in children
        )
        / node.cover
    )


def tree_score(model: BoostedTrees, row: dict) -> float:
    """Compute a row's predicted probability by traversing every tree."""
    values = slot_values(model, row)
    log_odds = sum(
        expected_tree_value(tree, values, range(len(values))) for tree in model.trees
    )
    return 1 / (1 + math.exp(-log_odds))


def shapley_values(model: BoostedTrees, row: dict) -> list[float]:
    """Compute the Shapley value of each slot used in a split by enumerating all coalitions."""
    values = slot_values(model, row)
    slots = model.tested_slots

    def log_odds(known_slots) -> float:
        return sum(
            expected_tree_value(tree, values, known_slots) for tree in model.trees
        )

    return [
        sum(
            (log_odds({*coalition, slot}) - log_odds(coalition))
            / math.comb(len(slots) - 1, size)
            for size in range(len(slots))
            for coalition in combinations(set(slots) - {slot}, size)
        )
        / len(slots)
        for slot in slots
    ]
