"""Tests for workforce scoring, prediction explanations and risk changes after record corrections."""

import math
from dataclasses import replace
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from riskscope.errors import ChecksumError, ContractError, LockError
from riskscope.jobs.risk_change_report import risk_change_report
from riskscope.jobs.workforce_scoring_run import workforce_scoring_run
from riskscope.models import store
from riskscope.models.training import Trainer
from riskscope.plans import saved_model
from riskscope.schema import EMPLOYEE_ID, FEATURES, LABEL, SCORE, TARGET
from riskscope.settings import DEFAULTS
from tests import brute_force
from tests.support import (
    column,
    lock,
    records,
    read_stored_rows,
    make_snapshots,
    write_table,
)


def contributions(model, row: dict) -> dict[str, float]:
    sums = dict.fromkeys(FEATURES, 0.0)
    for slot, value in zip(model.tested_slots, brute_force.shapley_values(model, row)):
        sums[model.encoder.slots[slot].feature] += value
    return sums


@pytest.fixture(scope="module")
def scoring_run(spark, study_dir, tmp_path_factory) -> tuple:
    output_dir = tmp_path_factory.mktemp("scoring")
    settings = replace(DEFAULTS, boosting_trees=3)
    risk_df = workforce_scoring_run(spark, study_dir, str(output_dir), settings)
    return output_dir, records(risk_df, "month_start", "risk_rank")


def test_each_month_is_ranked_and_flagged_at_locked_threshold(spark, scoring_run):
    output_dir, risk_rows = scoring_run
    model = store.load_model(spark, str(output_dir / "model"))
    employees = {row[EMPLOYEE_ID]: row for row in make_snapshots(1800)}
    for month, month_rows in groupby(risk_rows, lambda row: row["month_start"]):
        month_rows = list(month_rows)
        assert month_rows == sorted(
            month_rows, key=lambda row: (-row[SCORE], row[EMPLOYEE_ID])
        )
        ranks_and_bands = [(row["risk_rank"], row["risk_band"]) for row in month_rows]
        assert ranks_and_bands == [(n + 1, n // 10 + 1) for n in range(100)]
        assert (
            spark.read.parquet(f"{output_dir}/risk_lists/month_start={month}").count()
            == 100
        )

    assert (
        len(risk_rows) == 300
        and 0 < sum(row["predicted_class"] for row in risk_rows) < 300
    )
    for row in risk_rows[::7]:
        employee = employees[row[EMPLOYEE_ID]]
        assert (row[LABEL], row["month_start"]) == (
            employee[TARGET],
            employee["snapshot_date"],
        )
        assert (row["lock_model_id"], row["operating_threshold"]) == (7, 0.2)
        assert row[SCORE] == approx(brute_force.tree_score(model, employee))
        assert row["predicted_class"] == (row[SCORE] >= 0.2)
        shap_values = contributions(model, employee)
        ranked_features = sorted(
            FEATURES, key=lambda name: (-abs(round(shap_values[name], 12)), name)
        )
        assert row["reasons"] == ranked_features[: 5 * row["predicted_class"]]


def test_saved_model_scores_renamed_columns_without_refitting(
    spark, study_dir, scoring_run, tmp_path, monkeypatch
):
    output_dir, risk_rows = scoring_run
    column_mapping = {EMPLOYEE_ID: "member", "snapshot_date": "as_of", TARGET: "left"}
    table = pq.read_table(f"{study_dir}/employee_snapshots.parquet").rename_columns(
        column_mapping
    )
    pq.write_table(table, tmp_path / "employee_snapshots.parquet")
    settings = replace(
        DEFAULTS, id_column="member", date_column="as_of", label_column="left"
    )
    monkeypatch.delattr(Trainer, "fit")

    options = {"output_dir": str(output_dir), "model_dir": str(output_dir / "model")}
    rescored_df = workforce_scoring_run(
        spark, str(tmp_path), settings=settings, **options
    )
    assert records(rescored_df, "month_start", "risk_rank") == risk_rows
    with pytest.raises(ContractError, match="lacks member"):
        workforce_scoring_run(spark, study_dir, settings=settings, **options)


@pytest.mark.parametrize("source, threshold", [("model", 0.2), ("settings", 0.125)])
def test_predictions_use_configured_threshold_source(
    spark, study_dir, scoring_run, source, threshold
):
    settings = replace(DEFAULTS, threshold_source=source)
    model_dir = str(scoring_run[0] / "model")
    predictions_df = saved_model.predictions(spark, study_dir, settings, model_dir)
    assert set(column(predictions_df, "operating_threshold")) == {threshold}


def test_scoring_requires_valid_lock_and_model_checksum(
    spark, study_dir, scoring_run, tmp_path
):
    with pytest.raises(LockError):
        workforce_scoring_run(
            spark, write_table(tmp_path, "model_locks", [lock(1, status=None)])
        )

    model_dir = str(tmp_path / "model")
    store.save_model(
        spark, store.load_model(spark, str(scoring_run[0] / "model")), model_dir
    )
    with pytest.raises(LockError, match="without a locked threshold"):
        workforce_scoring_run(spark, study_dir, model_dir=model_dir)
    # Simulate tampering by adding a dummy file to the saved model.
    (tmp_path / "model" / "files" / "extra").write_text("other")
    with pytest.raises(ChecksumError):
        workforce_scoring_run(spark, study_dir, model_dir=model_dir)


def test_corrections_update_scores_flags_and_contributions(spark, odd_dir, tmp_path):
    model = store.load_serving_trees(spark, odd_dir)
    employees = {
        row[EMPLOYEE_ID]: row for row in read_stored_rows(odd_dir, "employee_snapshots")
    }
    updates = read_stored_rows(odd_dir, "snapshot_updates")
    latest_updates = {}
    rejected_ids = set()
    for row in sorted(updates, key=lambda row: (row["updated_at"], row["update_id"])):
        engagement = (
            math.nan if row["engagement_score"] is None else row["engagement_score"]
        )
        if (
            row[EMPLOYEE_ID] is not None
            and row[TARGET] in (None, 0, 1)
            and 0 <= engagement <= 100
        ):
            latest_updates[row[EMPLOYEE_ID]] = row
        else:
            rejected_ids.add(row["update_id"])

    expected = []
    for emp_id in sorted(latest_updates.keys() & employees.keys()):
        before, after = (
            brute_force.tree_score(model, rows[emp_id])
            for rows in (employees, latest_updates)
        )
        old_shap, new_shap = (
            contributions(model, rows[emp_id]) for rows in (employees, latest_updates)
        )
        deltas = {
            name: round(new_shap[name] - old_shap[name], 10)
            for name in sorted(FEATURES)
        }
        top_feature = max(deltas, key=lambda name: abs(deltas[name]))
        flag_change = ["unchanged", "raised", "cleared"][
            (after >= 0.125) - (before >= 0.125)
        ]
        reason = (
            (top_feature, deltas[top_feature]) if deltas[top_feature] else (None, None)
        )
        expected.append(
            approx(
                (
                    emp_id,
                    latest_updates[emp_id]["update_id"],
                    before,
                    after,
                    flag_change,
                    *reason,
                )
            )
        )

    actual = (
        risk_change_report(spark, odd_dir, str(tmp_path)).orderBy(EMPLOYEE_ID).collect()
    )
    assert list(map(tuple, actual)) == expected
    assert len({row.flag_change for row in actual}) > 1
    assert column(
        spark.read.parquet(str(tmp_path / "quarantine")), "update_id"
    ) == sorted(rejected_ids)
