"""Jobs that fit one model family on the labelled training set and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.models import backtest, store
from riskscope.models.training import Model, Trainer
from riskscope.operators.features import FeatureSet
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_DATE, TARGET
from riskscope.session import repartition_evenly
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import labelled, read_snapshots


def prevalence_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every employee with the training attrition rate, as a baseline for other models."""
    snapshots = read_snapshots(spark, data_dir, settings)
    return _score_snapshots(_build_trainer(snapshots, settings).prevalence(), snapshots)


def logistic_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a regularised logistic regression and score every employee."""
    snapshots = read_snapshots(spark, data_dir, settings)
    return _score_snapshots(_build_trainer(snapshots, settings).logistic(), snapshots)


def random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a random forest and score every employee."""
    snapshots = read_snapshots(spark, data_dir, settings)
    return _score_snapshots(_build_trainer(snapshots, settings).forest(), snapshots)


def gradient_boosting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit gradient-boosted trees and score every employee."""
    snapshots = read_snapshots(spark, data_dir, settings)
    return _score_snapshots(_build_trainer(snapshots, settings).boosting(), snapshots)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save boosted trees, load the verified copy, and score the test period with both."""
    snapshots = read_snapshots(spark, data_dir, settings)
    model = _build_trainer(snapshots, settings).boosting()
    model_dir = Outputs(spark, output_dir, "model_roundtrip").path("model")
    digest = store.save_model(spark, model, model_dir)
    scored_df = model.score(repartition_evenly(snapshots.where(settings.test.holds())))
    rescored_df = store.load_model(spark, model_dir).score(
        scored_df.withColumnRenamed(SCORE, "fitted")
    )
    return rescored_df.select(
        EMPLOYEE_ID,
        F.col(TARGET).alias(LABEL),
        F.col("fitted").alias("fitted_probability"),
        F.col(SCORE).alias("reloaded_probability"),
        F.lit(digest).alias("model_sha256"),
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assess stability by refitting the logistic model for each of the last pre-test months."""
    snapshots = read_snapshots(spark, data_dir, settings)
    months = backtest.months_until(settings.validation_end, settings.backtest_months)
    feature_set = FeatureSet.of(snapshots.schema)
    return backtest.rolling_backtest(labelled(snapshots), feature_set, months, settings)


def _build_trainer(snapshots: DataFrame, settings: Settings) -> Trainer:
    train_df = labelled(snapshots, settings.train)
    return Trainer.of(train_df, EMPLOYEE_ID, FeatureSet.of(snapshots.schema), settings)


def _score_snapshots(model: Model, snapshots: DataFrame) -> DataFrame:
    label_col = F.col(TARGET).alias(LABEL)
    return model.score(snapshots).select(EMPLOYEE_ID, SNAPSHOT_DATE, label_col, SCORE)
