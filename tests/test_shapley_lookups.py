"""Tests for batched SHAP contribution lookups across multiple leaves."""

import numpy as np
import pytest

from riskscope.models import shapley


@pytest.mark.parametrize("depth", [3, 9])
def test_conditions_shared_by_leaves_are_evaluated_once(depth):
    comparisons = []

    class SpyArray(np.ndarray):
        def __gt__(self, bound):
            comparisons.append(bound)
            return np.asarray(self) > bound

    patterns = np.arange(1 << depth)
    values = [(patterns >> index & 1).view(SpyArray) for index in range(depth)]
    table = np.outer(np.arange(1.0, depth + 1), patterns)
    leaf = [(index, 0.5, np.inf) for index in range(depth)], table
    assert np.array_equal(
        shapley._lookup_contributions([leaf] * 4, values, len(patterns)), 4 * table
    )
    assert len(comparisons) == depth
