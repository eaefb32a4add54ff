"""Tests for the validation checks that fail a job, using input that targets each rule."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskscope.errors import ContractError, LockError, SettingsError
from riskscope.operators import contracts, locks, metrics, splits
from riskscope.operators.features import FeatureSet
from riskscope.schema import FEATURES, POST_OUTCOME_COLUMNS, SNAPSHOT_SCHEMA, TARGET
from riskscope.settings import DEFAULTS, Period, Settings
from riskscope.sources.local import local_frame
from tests.support import (
    NAN,
    TEST_DAY,
    VALIDATION_DAY,
    column,
    lock,
    scored_frame,
    snapshot,
    table_frame,
)


@pytest.mark.parametrize(
    "rule, rows",
    [
        ("non_empty", []),
        ("unique_id", [snapshot("A"), snapshot("A", **{TARGET: 2})]),
        ("unique_id", [snapshot(None), snapshot(None)]),
        ("binary_target", [snapshot("A", **{TARGET: 2}, engagement_score=None)]),
        ("engagement_range", [snapshot("A", engagement_score=100.1)]),
        ("engagement_range", [snapshot("A", engagement_score=NAN)]),
        ("engagement_range", [snapshot("A", engagement_score=None)]),
    ],
)
def test_data_contract_reports_first_violated_rule(spark, rule, rows):
    with pytest.raises(ContractError) as exc_info:
        contracts.enforce_data_contract(table_frame(spark, "employee_snapshots", rows))
    assert exc_info.value.rule == rule


def test_valid_snapshots_pass_without_grouping_by_id(spark, monkeypatch):
    df = table_frame(spark, "employee_snapshots", map(snapshot, ["A", "a", "", None]))
    monkeypatch.setattr(contracts, "data_contract", None)
    assert contracts.enforce_data_contract(df) is df


def test_id_hash_collisions_are_not_duplicates(spark, monkeypatch):
    df = table_frame(spark, "employee_snapshots", [snapshot("A"), snapshot("B")])
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert contracts.enforce_data_contract(df) is df


def test_only_required_columns_must_be_present(spark):
    df = table_frame(spark, "employee_snapshots", [snapshot("A"), snapshot("a")])
    contracts.enforce_data_contract(df.drop("age"))
    invalid_df = df.drop("location", TARGET)
    with pytest.raises(ContractError, match=f"lacks {TARGET}, location"):
        contracts.enforce_data_contract(invalid_df)
    assert column(contracts.data_contract(invalid_df), "violations", "rule_no") == [
        2,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "rule, labels, scores",
    [
        ("non_empty", [], []),
        ("null_labels", [0, None], [0.1, 0.2]),
        ("non_binary_labels", [0, 2, 1], [0.1, 0.2, 0.3]),
        ("non_finite_scores", [0, 1], [0.1, NAN]),
        ("out_of_range_scores", [0, 1], [0.2, 1.2]),
        ("both_classes", [1, 1], [0.0, 1.0]),
    ],
)
def test_score_contract_reports_first_violated_rule(spark, rule, labels, scores):
    with pytest.raises(ContractError) as exc_info:
        contracts.enforce_score_contract(
            scored_frame(spark, labels, scores), "id", True
        )
    assert exc_info.value.rule == rule


def test_score_contract_allows_single_class_by_default(spark):
    contracts.enforce_score_contract(scored_frame(spark, [1, 1], [0.0, 1.0]), "id")


@pytest.mark.parametrize(
    "changes",
    [
        {"train_end": date(2026, 1, 1)},
        {"test_start": date(2026, 3, 31)},
        {"test_end": date(2026, 3, 1)},
        {"threshold_grid": ()},
        {"bands": 1},
        {"boosting_trees": 0},
        {"learning_rate": 0.0},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(SettingsError):
        Settings(**changes)


def test_splits_must_be_non_empty_and_chronological(spark):
    rows = [snapshot("A"), snapshot("B", snapshot_date=TEST_DAY)]
    df = table_frame(spark, "employee_snapshots", rows)
    with pytest.raises(ContractError, match="validation split has no rows"):
        splits.enforce_split_separation(df, DEFAULTS.periods)
    with pytest.raises(ContractError, match="split_overlap"):
        splits.enforce_split_separation(
            df, [DEFAULTS.test, Period("past", None, VALIDATION_DAY)]
        )
    summaries = splits.enforce_split_separation(df, [DEFAULTS.train, DEFAULTS.test])
    assert [split.row_count for split in summaries.values()] == [1, 1]


def test_period_includes_entire_end_date(spark):
    timestamps = [(datetime(2025, 12, 31, 23, 59),), (datetime(2026, 1, 1),), (None,)]
    df = local_frame(spark, timestamps, "snapshot_date timestamp_ntz")
    assigned_df = df.withColumn("split", splits.assign_split(DEFAULTS.periods))
    assert column(assigned_df, "split", "snapshot_date") == [
        "unassigned",
        "train",
        "validation",
    ]


def test_new_column_passes_denylist_but_not_policy_allowlist(spark):
    schema = (
        table_frame(spark, "employee_snapshots", [])
        .selectExpr("*", "1 AS badge")
        .schema
    )
    entries = [{"column_name": name, "policy": "ALLOWED"} for name in FEATURES]
    assert FeatureSet.of(schema).names == (*FEATURES, "badge")
    policy_df = table_frame(spark, "feature_policy", entries)
    assert FeatureSet.allowed_by(schema, policy_df).names == FEATURES
    assert set(POST_OUTCOME_COLUMNS) < set(FeatureSet.of(SNAPSHOT_SCHEMA).excluded)


@pytest.mark.parametrize(
    "flaw",
    [
        {"status": "DRAFT"},
        {"status": None},
        {"test_used_for_selection": True},
        {"test_used_for_selection": None},
        {"operating_threshold": NAN},
        {"operating_threshold": 12.5},
    ],
)
def test_current_lock_skips_invalid_locks(spark, flaw):
    invalid = lock(3, locked_at=datetime(2026, 6, 1), **flaw)
    current = locks.current_lock(
        table_frame(spark, "model_locks", [lock(1), lock(2), invalid])
    )
    assert current.model_id == 2
    with pytest.raises(LockError):
        locks.current_lock(table_frame(spark, "model_locks", [invalid]))


@pytest.mark.parametrize(
    "label, score, fault",
    [(2, 0.5, "0 or 1, not 2"), (None, 0.5, "not null"), (1, NAN, "not NaN")],
)
def test_score_assertions_fail_only_when_invalid_row_is_read(
    spark, label, score, fault
):
    df = contracts.with_score_assertions(
        scored_frame(spark, [0, label], [0.1, score]).checkpoint()
    )
    assert metrics.threshold_metrics(df.where("id = 0"), 0.5).first().true_negative == 1
    with pytest.raises(PySparkException, match=fault):
        metrics.threshold_metrics(df, 0.5).collect()
