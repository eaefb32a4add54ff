"""Job results are unchanged after all executor state is lost."""

import pytest

from riskscope import catalog
from tests.support import assert_same_table, simulate_executor_loss

JOBS = catalog.jobs()


@pytest.mark.parametrize(
    "name", ["risk_bands", "roc_curve", "subgroup_ranking", "snapshot_upsert"]
)
def test_result_can_be_recomputed_after_executor_loss(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    before = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result.toArrow(), before)
