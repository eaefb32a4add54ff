"""Evaluation metrics for the score log, computed for all models in the same pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import has_both_classes
from riskscope.operators import (
    comparison,
    contracts,
    curves,
    drift,
    estimates,
    metrics,
    quantiles,
)
from riskscope.operators.splits import assign_split
from riskscope.plans.inputs import PER_MODEL
from riskscope.schema import MODEL_ID, SCORE, SCORE_ID, SNAPSHOT_DATE
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import (
    read_cases,
    read_scores,
    read_table,
    deduplicate_scores,
)

PER_MODEL_AND_SPLIT = (MODEL_ID, "split")


def score_contract(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Count each model's duplicates, invalid labels and invalid probabilities.

    Evaluations exclude these rows. With ``enforce``, an empty log or any violation fails the job.
    """
    raw_scores = read_table(spark, data_dir, "model_scores")
    if enforce:
        contracts.enforce_score_contract(raw_scores, SCORE_ID)
    return contracts.score_contract(raw_scores, SCORE_ID, PER_MODEL)


def evaluate_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute all metrics per model. Models with only one label class go to ``refused_models``."""
    cases = read_cases(spark, data_dir)
    results = checkpoint(
        metrics.evaluate(cases, settings.operating_threshold, PER_MODEL, SCORE_ID)
    )
    rejected = results.where(~has_both_classes()).select(
        MODEL_ID, "row_count", "positive_cases"
    )
    Outputs(spark, output_dir, "evaluate_classifier").report("refused_models", rejected)
    return results.where(has_both_classes()).select(MODEL_ID, *metrics.METRIC_COLUMNS)


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each model's cases by actual and predicted class, including zero-count cells."""
    cases = read_cases(spark, data_dir)
    counts = metrics.threshold_metrics(
        cases, settings.operating_threshold, PER_MODEL, SCORE_ID
    )
    return metrics.confusion_cells(counts, PER_MODEL)


def precision_recall_f1(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and F1 per model and split at the operating threshold."""
    cases = _cases_by_split(spark, data_dir, settings)
    threshold = settings.operating_threshold
    rates = metrics.threshold_metrics(cases, threshold, PER_MODEL_AND_SPLIT, SCORE_ID)
    return rates.select(*PER_MODEL_AND_SPLIT, "row_count", "precision", "recall", "f1")


def roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ROC-AUC per model and split."""
    cases = _cases_by_split(spark, data_dir, settings)
    ranking = metrics.ranking_metrics(cases, PER_MODEL_AND_SPLIT, SCORE_ID)
    return ranking.select(
        *PER_MODEL_AND_SPLIT, "row_count", "positive_cases", "roc_auc"
    )


def roc_auc_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% ROC-AUC confidence intervals, to separate real differences and decay from noise.

    Uses only the latest case for each employee, model and split.
    """
    cases = _cases_by_split(spark, data_dir, settings)
    latest_cases = checkpoint(comparison.latest_cases(cases, PER_MODEL_AND_SPLIT))
    return metrics.roc_auc_interval(latest_cases, PER_MODEL_AND_SPLIT).select(
        *PER_MODEL_AND_SPLIT,
        "row_count",
        "positive_cases",
        "roc_auc",
        "standard_error",
        "lower_bound",
        "upper_bound",
    )


def average_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute average precision per model and split, with prevalence as the random baseline."""
    cases = _cases_by_split(spark, data_dir, settings)
    ranking = metrics.ranking_metrics(cases, PER_MODEL_AND_SPLIT, SCORE_ID)
    prevalence = "positive_cases / row_count AS target_prevalence"
    return ranking.selectExpr(
        *PER_MODEL_AND_SPLIT, "row_count", prevalence, "average_precision"
    )


def brier_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Brier score and Brier skill score (prevalence baseline) per model and split."""
    cases = deduplicate_scores(_cases_by_split(spark, data_dir, settings), "split")
    skill_expr = (
        "1 - try_divide(brier_score, target_prevalence * (1 - target_prevalence))"
    )
    return metrics.score_summary(cases, PER_MODEL_AND_SPLIT).selectExpr(
        *PER_MODEL_AND_SPLIT, "row_count", "brier_score", f"{skill_expr} AS brier_skill"
    )


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each study's candidate models on the validation employees scored by all of them."""
    cases = read_cases(spark, data_dir, settings.validation)
    common_cases = comparison.common_cases(
        cases, read_table(spark, data_dir, "model_registry")
    )
    group_cols = [MODEL_ID, "study", "family"]
    return metrics.ranking_metrics(common_cases, group_cols, sample_from=cases).select(
        *group_cols, "row_count", "roc_auc", "pr_auc", "brier_score", "max_probability"
    )


def candidate_shortfalls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each candidate's validation ROC-AUC against its study's best, on the same employees."""
    cases = read_cases(spark, data_dir, settings.validation)
    common_cases = comparison.common_cases(
        cases, read_table(spark, data_dir, "model_registry")
    )
    return comparison.auc_gaps_to_best_model(common_cases)


def monthly_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly ranking, calibration and classification metrics to monitor model decay."""
    dated_cases = read_cases(spark, data_dir).where(F.isnotnull(SNAPSHOT_DATE))
    cases = dated_cases.withColumn("month_start", F.trunc(SNAPSHOT_DATE, "month"))
    group_cols = [MODEL_ID, "month_start"]
    return metrics.evaluate(
        cases, settings.operating_threshold, group_cols, SCORE_ID
    ).select(
        *group_cols,
        "row_count",
        "target_prevalence",
        "average_predicted_probability",
        "brier_score",
        "roc_auc",
        "pr_auc",
        "predicted_positive_rate",
        "precision",
        "recall",
        "f1",
    )


def score_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each model's monthly score drift from the validation period. Requires no labels."""
    scores = read_scores(spark, data_dir)
    return drift.score_drift(
        scores, SCORE_ID, settings.validation, PER_MODEL, settings.bands
    )


def holdout_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each model's performance drop from the validation period to the test period."""
    in_validation_or_test = settings.validation.holds() | settings.test.holds()
    cases = _cases_by_split(spark, data_dir, settings).where(in_validation_or_test)
    return comparison.holdout_gap(cases, MODEL_ID, settings.threshold_grid, SCORE_ID)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact score percentiles and mean score per class."""
    return quantiles.score_distribution(
        read_cases(spark, data_dir), PER_MODEL, SCORE_ID
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(read_cases(spark, data_dir), PER_MODEL, once_per=SCORE_ID)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return curves.pr_curve(read_cases(spark, data_dir), PER_MODEL, once_per=SCORE_ID)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score percentiles from quantile sketches, avoiding a full sort."""
    scores = deduplicate_scores(read_scores(spark, data_dir))
    return quantiles.approximate_percentiles(scores, SCORE, by=PER_MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-model ROC-AUC within 0.002 and average precision within 0.005 without a sort."""
    return estimates.approximate_ranking_metrics(
        read_cases(spark, data_dir), MODEL_ID, SCORE_ID
    )


def _cases_by_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return read_cases(spark, data_dir).withColumn(
        "split", assign_split(settings.periods)
    )
