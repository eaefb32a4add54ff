"""Tests for the model training jobs: results, written outputs and precondition checks."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import ContractError, LockError, SettingsError
from riskscope.jobs import full_study_run as full_study
from riskscope.jobs.baseline_evaluation import baseline_evaluation
from riskscope.jobs.calibration_analysis import calibration_analysis
from riskscope.jobs.candidate_comparison import candidate_comparison
from riskscope.jobs.error_analysis_report import error_analysis_report
from riskscope.jobs.feature_importance_report import feature_importance_report
from riskscope.jobs.final_evaluation import final_evaluation
from riskscope.jobs.persist_final_model import persist_final_model
from riskscope.jobs.risk_analysis_report import risk_analysis_report
from riskscope.jobs.shap_report import shap_report
from riskscope.jobs.subgroup_analysis_report import subgroup_analysis_report
from riskscope.jobs.threshold_analysis import threshold_analysis
from riskscope.jobs.threshold_selection import threshold_selection
from riskscope.models import store
from riskscope.plans import saved_model, training
from riskscope.schema import EMPLOYEE_ID, FEATURES, LABEL, SCORE, TARGET
from tests.support import (
    SMALL_MODELS,
    TEST_DAY,
    TRAIN_DAY,
    VALIDATION_DAY,
    column,
    lock,
    pairwise_auc,
    records,
    snapshot,
    reference_average_precision,
    make_snapshots,
    write_table,
    read_output_csv,
)

VALIDATION_JOBS = [
    baseline_evaluation,
    calibration_analysis,
    candidate_comparison,
    error_analysis_report,
    feature_importance_report,
    risk_analysis_report,
    shap_report,
    subgroup_analysis_report,
    threshold_analysis,
    threshold_selection,
    full_study.full_study_run,
]


@pytest.fixture(scope="module")
def scores(spark, study_dir) -> dict:
    """Return labels and scores for each model family and period, ordered by employee ID."""
    results = {}
    queries = {
        "logistic": training.logistic_regression,
        "boosting": training.gradient_boosting,
    }
    for family, query in queries.items():
        scored = query(spark, study_dir, SMALL_MODELS)
        for period in (SMALL_MODELS.validation, SMALL_MODELS.test):
            pdf = scored.where(period.holds()).orderBy(EMPLOYEE_ID).toPandas()
            results[family, period.name] = pdf[LABEL].to_numpy(), pdf[SCORE].to_numpy()
    return results


def f1_at(labels, scores, threshold: float) -> float:
    predicted_positive = scores >= threshold
    return (
        2 * labels[predicted_positive].sum() / (predicted_positive.sum() + labels.sum())
    )


def best_threshold(labels, scores) -> float:
    def ranking_key(threshold: float) -> tuple:
        flagged_labels = labels[scores >= threshold]
        precision = flagged_labels.sum() / max(len(flagged_labels), 1)
        return (
            f1_at(labels, scores, threshold),
            precision,
            flagged_labels.sum(),
            threshold,
        )

    return max(SMALL_MODELS.threshold_grid, key=ranking_key)


@pytest.mark.parametrize(
    "job", [*VALIDATION_JOBS, final_evaluation, persist_final_model]
)
def test_job_raises_on_data_contract_violation(spark, tmp_path, job):
    write_table(tmp_path, "model_locks", [lock(1)])
    data_dir = write_table(
        tmp_path, "employee_snapshots", [snapshot("A"), snapshot("A")]
    )
    with pytest.raises(ContractError, match="unique_id"):
        job(spark, data_dir)


@pytest.mark.parametrize(
    "job, rule, day",
    [
        (threshold_analysis, "empty_split", TEST_DAY),
        (final_evaluation, "empty_split", VALIDATION_DAY),
        (baseline_evaluation, "both_classes", VALIDATION_DAY),
        (candidate_comparison, "both_classes", VALIDATION_DAY),
        (final_evaluation, "both_classes", TEST_DAY),
    ],
)
def test_job_raises_on_empty_or_single_class_period(spark, tmp_path, job, rule, day):
    rows = [snapshot(f"{label}", **{TARGET: label}) for label in (0, 1)]
    rows.append(snapshot("later", snapshot_date=day, **{TARGET: 0}))
    write_table(tmp_path, "model_locks", [lock(1)])
    with pytest.raises(ContractError, match=rule):
        job(spark, write_table(tmp_path, "employee_snapshots", rows))


@pytest.mark.parametrize("job", [final_evaluation, persist_final_model])
def test_holdout_jobs_require_valid_lock(spark, tmp_path, job):
    data_dir = write_table(
        tmp_path, "model_locks", [lock(1, test_used_for_selection=True)]
    )
    with pytest.raises(LockError):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_baselines(spark, study_dir, scores, tmp_path):
    logistic, prevalence = records(
        baseline_evaluation(spark, study_dir, str(tmp_path)), "model"
    )
    labels, predicted = scores["logistic", "validation"]
    assert (prevalence["roc_auc"], prevalence["pr_auc"]) == approx((0.5, labels.mean()))
    assert logistic["roc_auc"] == approx(pairwise_auc(labels, predicted))
    assert logistic["f1"] == approx(f1_at(labels, predicted, 0.5))

    overview = json.loads((tmp_path / "overview.json").read_text())
    assert overview["features"] == {"numeric": 14, "categorical": 5}
    assert overview["splits"]["validation"] == {
        "rows": 300,
        "prevalence": approx(labels.mean()),
    }
    percentiles = column(
        read_output_csv(spark, tmp_path, "logistic_score_percentiles"), "value"
    )
    assert percentiles == approx(
        np.percentile(predicted, [0, 25, 50, 75, 90, 95, 99, 100])
    )


def test_every_candidate_beats_prevalence_baseline(spark, study_dir, scores):
    comparison = candidate_comparison(spark, study_dir, SMALL_MODELS)
    by_model = {row.model: row for row in comparison.collect()}
    baseline = by_model.pop("prevalence")
    assert (baseline.train_rows, baseline.row_count, baseline.roc_auc) == (
        1200,
        300,
        0.5,
    )
    assert [row.pr_auc > baseline.pr_auc for row in by_model.values()] == [True] * 3
    assert by_model["boosting"].pr_auc == approx(
        reference_average_precision(*scores["boosting", "validation"])
    )


def test_calibration_analysis(spark, study_dir, scores):
    pdf = calibration_analysis(spark, study_dir, settings=SMALL_MODELS).toPandas()
    assert len(pdf) == 20
    for family, bins in pdf.groupby("model"):
        labels, predicted = scores[family, "validation"]
        gaps = (
            (labels - predicted)[np.argsort(predicted, kind="stable")]
            .reshape(10, -1)
            .mean(1)
        )
        assert list(bins.calibration_gap) == approx(gaps, abs=1e-8)
        assert list(bins.weighted_absolute_calibration_error) == approx(
            [np.abs(gaps).mean()] * 10
        )


def test_threshold_analysis(spark, study_dir, scores):
    rows = threshold_analysis(spark, study_dir, SMALL_MODELS).collect()
    assert len(rows) == 24
    for row in rows:
        assert row.f1 == approx(f1_at(*scores[row.model, "validation"], row.threshold))


def test_error_analysis_report(spark, study_dir, scores, tmp_path):
    errors = error_analysis_report(spark, study_dir, str(tmp_path), SMALL_MODELS)
    labels, predicted = scores["boosting", "validation"]
    threshold = best_threshold(labels, predicted)
    correct = (predicted >= threshold) == labels
    assert set(column(errors, "operating_threshold")) == {threshold}
    assert column(errors, "prediction_correct", EMPLOYEE_ID) == list(correct)
    assert (
        read_output_csv(spark, tmp_path, "error_counts").first().error_count
        == (~correct).sum()
    )
    assert read_output_csv(spark, tmp_path, "representative_errors").count() == 15


def test_risk_analysis_report(spark, study_dir, scores, tmp_path):
    deciles = risk_analysis_report(spark, study_dir, str(tmp_path), SMALL_MODELS)
    labels, predicted = scores["boosting", "validation"]
    ranked = labels[np.argsort(-predicted, kind="stable")]
    assert column(deciles, "positive_cases", "risk_band") == list(
        ranked.reshape(10, -1).sum(1)
    )
    top_k = column(
        read_output_csv(spark, tmp_path, "validation_top_risk"), "positive_cases"
    )
    assert top_k == [ranked[:k].sum() for k in (15, 30, 60)]


def test_subgroup_analysis_report(spark, study_dir, scores):
    groups = subgroup_analysis_report(spark, study_dir, settings=SMALL_MODELS)
    overall = groups.where("group_value = 'Only site'").first()
    assert overall.roc_auc == approx(pairwise_auc(*scores["boosting", "validation"]))
    assert overall.operating_threshold == best_threshold(
        *scores["boosting", "validation"]
    )
    assert column(groups.where("group_column = 'job_level'"), "group_value") == [
        None,
        "G1",
        "G2",
    ]


def test_feature_importance_report(spark, study_dir, scores):
    ranked = records(
        feature_importance_report(spark, study_dir, settings=SMALL_MODELS), "rank"
    )
    labels, predicted = scores["boosting", "validation"]
    assert [row["rank"] for row in ranked] == list(range(1, 20))
    assert ranked[0]["feature"] == "engagement_score"
    assert ranked[0]["baseline_pr_auc"] == approx(
        reference_average_precision(labels, predicted)
    )
    assert ranked[0]["baseline_roc_auc"] == approx(pairwise_auc(labels, predicted))


def test_shap_values_reconstruct_each_score(spark, study_dir, scores, tmp_path):
    shap_df = shap_report(spark, study_dir, str(tmp_path), SMALL_MODELS)
    pdf = shap_df.orderBy(EMPLOYEE_ID).toPandas()
    log_odds = pdf.base_value + pdf[list(FEATURES)].sum(axis=1)
    assert list(1 / (1 + np.exp(-log_odds))) == approx(
        scores["boosting", "validation"][1]
    )
    ranking = column(
        read_output_csv(spark, tmp_path, "validation_shap_summary"), "feature", "rank"
    )
    assert ranking[0] == "engagement_score"
    assert (
        read_output_csv(spark, tmp_path, "validation_shap_examples").count()
        == 3 * 2 * 5
    )


def test_final_evaluation_uses_lock_from_threshold_selection(
    spark, study_dir, scores, tmp_path
):
    choices = records(
        threshold_selection(spark, study_dir, str(tmp_path), SMALL_MODELS), "model"
    )
    for choice in choices:
        assert choice["threshold"] == best_threshold(
            *scores[choice["model"], "validation"]
        )
    boosting, logistic = choices
    best = boosting if boosting["f1"] > logistic["f1"] else logistic
    assert [choice for choice in choices if choice["selected"]] == [best]

    lock_path = str(tmp_path / "lock")
    metrics = final_evaluation(
        spark, study_dir, str(tmp_path), SMALL_MODELS, lock_path
    ).first()
    labels, predicted = scores[best["model"], "test"]
    assert (metrics.threshold, metrics.train_rows) == (best["threshold"], 1200)
    assert metrics.roc_auc == approx(pairwise_auc(labels, predicted))
    assert metrics.f1 == approx(f1_at(labels, predicted, metrics.threshold))
    expected_totals = {
        ("test_predictions", "predicted_class"): metrics.predicted_positive_count,
        ("test_confusion_matrix", "record_count"): 300,
        ("test_risk_deciles", "positive_cases"): labels.sum(),
        ("test_top_risk", "record_count"): 15 + 30 + 60,
    }
    for (output_name, column_name), total in expected_totals.items():
        assert (
            sum(column(read_output_csv(spark, tmp_path, output_name), column_name))
            == total
        )


def test_final_model_is_saved_with_metadata(spark, study_dir, scores, tmp_path):
    summary = persist_final_model(spark, study_dir, str(tmp_path), SMALL_MODELS).first()
    metadata = json.loads((tmp_path / "model_metadata.json").read_text())
    labels, predicted = scores["boosting", "test"]

    assert (summary.lock_model_id, summary.feature_list) == (7, list(FEATURES))
    assert (summary.train_rows, summary.validation_rows, summary.test_rows) == (
        1200,
        300,
        300,
    )
    assert summary.test_roc_auc == approx(pairwise_auc(labels, predicted))
    assert summary.model_sha256 == store.read_checksum(spark, str(tmp_path / "model"))
    assert metadata["parameters"]["trees"] == SMALL_MODELS.boosting_trees
    assert (metadata["random_seed"], metadata["prediction_horizon_days"]) == (42, 90)
    assert metadata["training_fingerprint"].startswith("1200-")
    reloaded = saved_model.predictions(
        spark, study_dir, model_dir=str(tmp_path / "model")
    )
    assert column(reloaded, SCORE, EMPLOYEE_ID) == approx(predicted)


def test_interrupted_study_resumes_from_lock(
    spark, study_dir, scores, tmp_path, monkeypatch
):
    output = tmp_path / "out"

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_study, "write_test_results", interrupt)
        full_study.full_study_run(spark, study_dir, str(output), SMALL_MODELS)
    original_lock = (output / "lock.json").read_text()
    assert not (output / "test_predictions").exists()

    monkeypatch.setattr(full_study.Study, "fit", interrupt)
    result = full_study.full_study_run(
        spark, study_dir, str(output), SMALL_MODELS
    ).first()
    assert (output / "lock.json").read_text() == original_lock
    assert result.threshold == best_threshold(*scores[result.model, "validation"])
    assert result.test_roc_auc == approx(pairwise_auc(*scores[result.model, "test"]))
    assert (
        read_output_csv(spark, output, "validation_errors").count()
        == result.validation_rows
        == 300
    )
    assert store.load_model(spark, str(output / "model")).family == result.model
    with pytest.raises(SettingsError, match="other settings"):
        full_study.full_study_run(
            spark, study_dir, str(output), replace(SMALL_MODELS, seed=1)
        )


@pytest.mark.parametrize(
    "day, refused",
    [(TRAIN_DAY, "train"), (VALIDATION_DAY, "validation"), (TEST_DAY, None)],
)
def test_resume_requires_same_train_and_validation_rows(
    spark, tmp_path, monkeypatch, day, refused
):
    def interrupt(*args):
        raise InterruptedError

    monkeypatch.setattr(full_study.Study, "fit", interrupt)
    data_dir = write_table(tmp_path, "employee_snapshots", make_snapshots(90))
    with pytest.raises(InterruptedError):
        full_study.full_study_run(spark, data_dir, str(tmp_path / "out"))

    late_row = snapshot("late", snapshot_date=day, **{TARGET: 1})
    write_table(tmp_path, "employee_snapshots", [late_row])
    raises_contract_error = pytest.raises(ContractError, match=f"other {refused} rows")
    with raises_contract_error if refused else pytest.raises(InterruptedError):
        full_study.full_study_run(spark, data_dir, str(tmp_path / "out"))


def test_holdout_rows_do_not_affect_threshold_selection(spark, study_dir, tmp_path):
    modified_rows = [
        (
            row | {TARGET: 1 - row[TARGET], "age": 99}
            if row["snapshot_date"] >= TEST_DAY
            else row
        )
        for row in make_snapshots(1800)
    ]
    selections = [
        records(threshold_selection(spark, data_dir, settings=SMALL_MODELS), "model")
        for data_dir in (
            study_dir,
            write_table(tmp_path, "employee_snapshots", modified_rows),
        )
    ]
    assert selections[0] == selections[1]
