"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from riskscope import catalog
from riskscope.operators import ranges
from riskscope.sources.tables import read_cases

JOBS = catalog.jobs()


def explain_job(spark, data_dir: str, name: str) -> str:
    execution = JOBS[name](spark, data_dir)._jdf.queryExecution()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return execution.explainString(mode)


@pytest.mark.parametrize(
    "name",
    [
        "candidate_shortfalls",
        "equal_count_bands",
        "error_table",
        "feature_effects",
        "local_explanations",
        "monthly_performance",
        "predictions",
        "roc_curve",
        "score_distribution",
        "score_drift",
        "subgroup_disparity",
        "subgroup_metrics",
        "threshold_sweep",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, odd_dir, name):
    plan = explain_job(spark, odd_dir, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|InArrow", plan
    )


def test_scan_pushes_down_filters_and_prunes_columns(spark, odd_dir):
    plan = explain_job(spark, odd_dir, "threshold_sweep")
    pushed_filters = re.search("PushedFilters: (.*)", plan).group(1)
    assert "GreaterThanOrEqual(snapshot_date,2026-01-01)" in pushed_filters
    assert "In(actual_target, [0,1])" in pushed_filters
    assert not re.search("ReadSchema: .*(employee_id|scored_at)", plan)


@pytest.mark.parametrize(
    "name", ["predictions", "tree_shap", "standard_scale", "assemble_features"]
)
def test_applying_fitted_model_does_not_shuffle(spark, odd_dir, name):
    assert not re.search(r"\) Exchange", explain_job(spark, odd_dir, name))


@pytest.mark.parametrize(
    "name", ["roc_curve", "subgroup_metrics", "subgroup_calibration"]
)
def test_score_log_is_joined_and_aggregated_only_once(spark, odd_dir, name):
    plan = explain_job(spark, odd_dir, name)
    assert "Scan parquet" not in plan
    assert not re.search(r"hashpartitioning\(.*predicted_probability", plan)


def test_range_boundary_sample_is_bounded(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 8)
    cases = read_cases(spark, odd_dir)
    assert (
        len(
            ranges.sample_range_boundaries(cases, [cases.score_id], cases.count(), 1000)
        )
        < 8
    )
