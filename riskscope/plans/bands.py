"""Per-model ranks, calibration and lift from the score log. Ties break by ascending score ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import squared_error
from riskscope.models import recalibration
from riskscope.operators import bands, calibration, estimates, lift
from riskscope.plans.inputs import PER_MODEL
from riskscope.schema import MODEL_ID, SCORE, SCORE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.tables import read_cases, read_scores, deduplicate_scores

GAINS_CURVE_POINTS = 100


def equal_count_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each score its exact risk rank, risk decile and calibration bin within its model."""
    scores = read_scores(spark, data_dir).select(SCORE_ID, MODEL_ID, SCORE)
    return bands.with_bands(
        scores.distinct(), SCORE_ID, PER_MODEL, settings.bands, scores
    ).drop(SCORE)


def approx_risk_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each score a risk decile using approximate quantiles, avoiding a full sort."""
    scores = read_scores(spark, data_dir).select(SCORE_ID, MODEL_ID, SCORE)
    model_count = scores.select(MODEL_ID).distinct().count()
    return estimates.with_approximate_bands(
        scores.distinct(), SCORE_ID, MODEL_ID, model_count, settings.bands
    )


def calibration_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's predicted and observed positive rates in equal-frequency bins."""
    return _calibration_bins(spark, data_dir, settings).select(
        MODEL_ID, *calibration.CALIBRATION_BIN_COLUMNS
    )


def calibration_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's weighted calibration error to assess whether it needs recalibration."""
    bins = _calibration_bins(spark, data_dir, settings)
    return calibration.summarise_calibration(bins, PER_MODEL)


def sigmoid_recalibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit Platt scaling per model on validation and compare test Brier scores before and after."""
    validation = deduplicate_scores(read_cases(spark, data_dir, settings.validation))
    calibrators = recalibration.fit_sigmoid_layers(
        validation, MODEL_ID, settings.minimum_group_size, settings.logistic_iterations
    )
    test = deduplicate_scores(read_cases(spark, data_dir, settings.test))
    brier_scores = (
        recalibration.with_recalibrated(test, calibrators, MODEL_ID, SCORE_ID)
        .groupBy(MODEL_ID)
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(squared_error()).alias("brier_before"),
            F.avg(squared_error(F.col("recalibrated_probability"))).alias(
                "brier_after"
            ),
        )
    )
    fit_summary = calibrators.withColumnRenamed("fitted_rows", "validation_rows")
    return fit_summary.join(brier_scores, MODEL_ID, "left").fillna({"test_rows": 0})


def risk_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the positive capture rate and lift for each model's risk deciles."""
    cases = read_cases(spark, data_dir)
    return lift.risk_bands(cases, SCORE_ID, PER_MODEL, settings.bands, has_copies=True)


def cumulative_gains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative validation gains and lift in 1% steps, to pick a cut-off for a budget."""
    cases = read_cases(spark, data_dir, settings.validation)
    curve = lift.risk_bands(
        cases, SCORE_ID, PER_MODEL, GAINS_CURVE_POINTS, has_copies=True
    )
    cumulative_cols = [name for name in curve.columns if name.startswith("cumulative_")]
    return curve.select(
        MODEL_ID, F.col("risk_band").alias("point_no"), *cumulative_cols
    )


def top_risk_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the positive capture rate in each model's top 5%, 10% and 20% of scores."""
    cases = read_cases(spark, data_dir)
    return lift.top_risk_groups(
        cases, SCORE_ID, PER_MODEL, settings.top_fractions, has_copies=True
    )


def _calibration_bins(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cases = read_cases(spark, data_dir)
    return calibration.calibration_bins(
        cases, SCORE_ID, PER_MODEL, settings.bands, has_copies=True
    )
