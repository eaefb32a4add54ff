"""Models match reference implementations, avoid data leakage, and can be saved and reloaded."""

import math
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pytest import approx

from riskscope.errors import (
    ChecksumError,
    ContractError,
    ConvergenceError,
    SettingsError,
)
from riskscope.models import store
from riskscope.models.boosting import BoostedTrees
from riskscope.models.encoder import VECTOR_COLUMN
from riskscope.models.training import FAMILIES, Trainer
from riskscope.operators.features import FeatureSet
from riskscope.operators.metrics import ranking_metrics
from riskscope.plans import bands, saved_model, training
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_SCHEMA, TARGET
from riskscope.settings import DEFAULTS
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import labelled, read_snapshots
from tests import brute_force
from tests.support import (
    SMALL_MODELS,
    TEST_DAY,
    VALIDATION_DAY,
    column,
    pairwise_auc,
    records,
    generated_data_dir,
    snapshot,
    reference_average_precision,
    read_stored_rows,
    make_snapshots,
    write_table,
)


def labelled_until(data_dir: str, cutoff_date: date) -> list[dict]:
    rows = read_stored_rows(data_dir, "employee_snapshots")
    return [
        row
        for row in rows
        if row[TARGET] is not None and (row["snapshot_date"] or date.max) <= cutoff_date
    ]


def make_trainer(spark, data_dir: str, settings=SMALL_MODELS) -> Trainer:
    train_df = labelled(read_snapshots(spark, data_dir), settings.train)
    return Trainer.of(train_df, EMPLOYEE_ID, FeatureSet.of(SNAPSHOT_SCHEMA), settings)


@pytest.fixture(scope="module")
def fitted(spark, study_dir) -> dict:
    return make_trainer(spark, study_dir).fit(FAMILIES)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write snapshots whose departments and locations one-hot encode to over 600 features."""
    high_cardinality_rows = [
        row | {"department": f"D{index % 401}", "location": f"L{index % 211}"}
        for index, row in enumerate(make_snapshots(1800))
    ]
    return write_table(
        tmp_path_factory.mktemp("wide"), "employee_snapshots", high_cardinality_rows
    )


@pytest.mark.parametrize("tables", ["odd", "generated", "wide"])
def test_logistic_regression_matches_reference(spark, odd_dir, wide_dir, tables):
    data_dir = {
        "odd": odd_dir,
        "generated": generated_data_dir("sf0.001"),
        "wide": wide_dir,
    }[tables]
    all_rows = read_stored_rows(data_dir, "employee_snapshots")
    expected = brute_force.logistic_scores(
        labelled_until(data_dir, DEFAULTS.train_end), all_rows
    )
    actual = dict(
        training.logistic_regression(spark, data_dir)
        .select(EMPLOYEE_ID, SCORE)
        .collect()
    )
    assert len(actual) == len(all_rows)
    assert [actual[row[EMPLOYEE_ID]] for row in all_rows] == approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "query", [training.logistic_regression, bands.sigmoid_recalibration]
)
def test_fit_raises_convergence_error_at_iteration_limit(spark, odd_dir, query):
    with pytest.raises(ConvergenceError, match="did not converge in 2 passes"):
        query(spark, odd_dir, replace(DEFAULTS, logistic_iterations=2))


def test_boosted_tree_scores_match_mllib(spark, study_dir):
    trainer = make_trainer(spark, study_dir)
    labelled_df = labelled(read_snapshots(spark, study_dir))
    vectors_df = trainer.encoder.with_sparse_vector(labelled_df)
    mllib_model = GBTClassifier(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, maxIter=5, maxDepth=3
    ).fit(vectors_df)
    converted_model = BoostedTrees.from_mllib(spark, mllib_model, trainer.encoder)

    scored_df = converted_model.score(mllib_model.transform(vectors_df))
    pairs = scored_df.select(SCORE, vector_to_array("probability")[1]).collect()
    assert [actual for actual, _ in pairs] == approx(
        [expected for _, expected in pairs], abs=1e-12
    )
    assert {tree.cover for tree in converted_model.trees} == {labelled_df.count()}
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*/mllib-trees-*")
    )


def assert_holdout_quality(holdout_df: DataFrame, least_auc: float) -> None:
    metrics = ranking_metrics(holdout_df).first()
    assert metrics.roc_auc > least_auc
    prevalence = metrics.positive_cases / metrics.row_count
    assert metrics.average_predicted_probability == approx(prevalence, abs=0.04)


def test_full_size_random_forest_generalises_to_holdout(spark):
    scored_df = training.random_forest(spark, generated_data_dir("sf0.01"))
    holdout_df = scored_df.where(DEFAULTS.validation.holds()).where(
        f"{LABEL} IS NOT NULL"
    )
    assert_holdout_quality(checkpoint(holdout_df), least_auc=0.6)


def test_training_ignores_future_rows_leaky_columns_and_file_layout(
    spark, study_dir, fitted, tmp_path
):
    modified_rows = [
        (
            row | {"final_pay_indicator": row[TARGET]}
            if row["snapshot_date"] <= DEFAULTS.train_end
            else row | {TARGET: 1 - row[TARGET], "age": 99, "department": "Elsewhere"}
        )
        for row in reversed(make_snapshots(1800))
    ]
    for file_index in range(3):
        write_table(tmp_path, "employee_snapshots", modified_rows[file_index::3])
    refitted = make_trainer(spark, str(tmp_path)).fit(FAMILIES)

    snapshots_df = read_snapshots(spark, study_dir)
    for family in FAMILIES:
        before, after = (
            column(models[family].score(snapshots_df), SCORE, EMPLOYEE_ID)
            for models in (fitted, refitted)
        )
        assert after == approx(before, abs=1e-9), family


@pytest.mark.parametrize(
    "query", [training.logistic_regression, training.gradient_boosting]
)
def test_training_rejects_single_class_data(spark, tmp_path, query):
    rows = [
        snapshot("A", **{TARGET: 0}),
        snapshot("B", snapshot_date=TEST_DAY, **{TARGET: 1}),
    ]
    with pytest.raises(ContractError, match="fewer than two classes"):
        query(spark, write_table(tmp_path, "employee_snapshots", rows))


@pytest.mark.parametrize("family", FAMILIES)
def test_reloaded_model_produces_identical_scores(
    spark, odd_dir, fitted, tmp_path, family
):
    digest = store.save_model(spark, fitted[family], str(tmp_path))
    loaded_model = store.load_model(spark, str(tmp_path))
    snapshots_df = read_snapshots(spark, odd_dir)
    assert len(bytes.fromhex(digest)) == 32
    assert column(loaded_model.score(snapshots_df), SCORE, EMPLOYEE_ID) == column(
        fitted[family].score(snapshots_df), SCORE, EMPLOYEE_ID
    )


@pytest.mark.parametrize(
    "name", ["model.json", "extra.json", "_extra", "deeper/.extra"]
)
def test_load_rejects_tampered_model(spark, fitted, tmp_path, name):
    store.save_model(spark, fitted["prevalence"], str(tmp_path))
    # Write dummy content to simulate a corrupted or replaced file.
    (tmp_path / "files" / name).parent.mkdir(exist_ok=True)
    (tmp_path / "files" / name).write_text(
        '{"family": "prevalence", "positive_share": 0.9}'
    )
    with pytest.raises(ChecksumError):
        store.load_model(spark, str(tmp_path))


def test_load_rejects_model_without_checksum(spark, tmp_path):
    with pytest.raises(ChecksumError, match="no checksum"):
        store.load_model(spark, str(tmp_path))


def test_model_roundtrip_saves_model_for_downstream_jobs(spark, study_dir, tmp_path):
    comparison_df = training.model_roundtrip(
        spark, study_dir, str(tmp_path), SMALL_MODELS
    )
    rows = records(comparison_df, EMPLOYEE_ID)
    model_dir = str(tmp_path / "model")
    assert {row["model_sha256"] for row in rows} == {
        Path(model_dir, "sha256.txt").read_text()
    }
    predictions_df = saved_model.predictions(spark, study_dir, model_dir=model_dir)
    downstream_scores = column(predictions_df, SCORE, EMPLOYEE_ID)
    assert [row["fitted_probability"] for row in rows] == downstream_scores
    assert [row["reloaded_probability"] for row in rows] == downstream_scores


@pytest.mark.parametrize("family", ["logistic", "boosting"])
def test_batch_score_supports_logistic_and_boosting(
    spark, study_dir, fitted, tmp_path, family
):
    store.save_model(spark, fitted[family], str(tmp_path))
    scores = saved_model.batch_score(
        spark, study_dir, model_dir=str(tmp_path)
    ).toPandas()
    assert len(scores) == 1800
    assert list(1 / (1 + np.exp(-scores.log_odds))) == approx(list(scores[SCORE]))


def test_tree_shap_requires_boosting_model(spark, study_dir, fitted, tmp_path):
    store.save_model(spark, fitted["logistic"], str(tmp_path))
    with pytest.raises(SettingsError, match="needs a boosting model"):
        saved_model.tree_shap(spark, study_dir, model_dir=str(tmp_path))


def test_rolling_backtest_fits_one_model_per_month(spark, odd_dir):
    folds = records(training.rolling_backtest(spark, odd_dir), "month_start")
    assert [fold["month_start"].month for fold in folds] == [10, 11, 12, 1, 2, 3]
    for fold in folds:
        month_start = fold["month_start"]
        train_rows = labelled_until(odd_dir, month_start - timedelta(days=91))
        eval_rows = [
            row
            for row in labelled_until(odd_dir, DEFAULTS.validation_end)
            if row["snapshot_date"].replace(day=1) == month_start
        ]
        labels = [row[TARGET] for row in eval_rows]
        scores = brute_force.logistic_scores(train_rows, eval_rows)
        assert (fold["train_rows"], fold["row_count"]) == (
            len(train_rows),
            len(eval_rows),
        )
        assert fold["brier_score"] == approx(np.mean((scores - labels) ** 2))
        assert fold["roc_auc"] == approx(pairwise_auc(labels, scores))
        assert fold["pr_auc"] == approx(reference_average_precision(labels, scores))


def test_backtest_month_without_training_data_has_null_metrics(spark, study_dir):
    folds = training.rolling_backtest(
        spark, study_dir, replace(DEFAULTS, horizon_days=400)
    )
    assert column(folds, "train_rows") == [0, 0, 0, 0, 0, 100]
    assert [auc is None for auc in column(folds, "roc_auc", "month_start")] == [
        True
    ] * 5 + [False]


def test_sigmoid_recalibration_matches_reference_platt_scaling(spark, odd_dir):
    deduplicated_scores = {
        row["score_id"]: row for row in read_stored_rows(odd_dir, "model_scores")
    }.values()
    labelled_scores = [
        row
        for row in deduplicated_scores
        if row[LABEL] in (0, 1) and row[SCORE] is not None
    ]

    def get_inputs_and_labels(
        model_id: int, snapshot_date: date
    ) -> tuple[np.ndarray, np.ndarray]:
        model_rows = [
            row
            for row in labelled_scores
            if (row["model_id"], row["snapshot_date"]) == (model_id, snapshot_date)
            and 0 <= row[SCORE] <= 1
        ]
        clipped = [min(max(row[SCORE], 1e-6), 1 - 1e-6) for row in model_rows]
        inputs = [(1, math.log(score / (1 - score))) for score in clipped]
        return np.array(inputs), np.array([row[LABEL] for row in model_rows])

    calibrators = records(bands.sigmoid_recalibration(spark, odd_dir), "model_id")
    eligible_model_ids = [
        n for n in (1, 2, 9) if len(get_inputs_and_labels(n, VALIDATION_DAY)[1]) >= 50
    ]
    assert [calibrator["model_id"] for calibrator in calibrators] == eligible_model_ids
    for calibrator in calibrators:
        inputs, labels = get_inputs_and_labels(calibrator["model_id"], VALIDATION_DAY)
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        weights = brute_force.logistic_weights(inputs, targets, penalty=0.0)
        assert [calibrator["intercept"], calibrator["slope"]] == approx(
            weights, abs=1e-8
        )
        inputs, labels = get_inputs_and_labels(calibrator["model_id"], TEST_DAY)
        squared_errors = (1 / (1 + np.exp(-inputs @ weights)) - labels) ** 2
        assert (calibrator["test_rows"], calibrator["brier_after"]) == approx(
            (len(labels), squared_errors.mean())
        )
