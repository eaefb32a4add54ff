"""Performance of each logged model by department, job family, level, location and employment type.

Null values and employees without a snapshot form one subgroup per feature. Subgroups below the
minimum size are excluded because their rates are unreliable.
"""

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators import comparison, subgroups
from riskscope.plans.inputs import PER_MODEL, with_employee_columns
from riskscope.schema import MODEL_ID, SCORE_ID, TEXT_FEATURES
from riskscope.session import task_count
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import read_cases

# Each row becomes several times larger after the join with the employee's subgroup columns.
CASES_PER_TASK = 500_000


def subgroup_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all evaluation metrics per model and subgroup."""
    return subgroups.subgroup_metrics(
        _cases_with_group_columns(spark, data_dir, settings),
        TEXT_FEATURES,
        settings.operating_threshold,
        settings.minimum_group_size,
        PER_MODEL,
    )


def subgroup_extremes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each model's subgroups with best and worst recall and highest false positive rate."""
    return subgroups.best_and_worst_subgroups(
        _compute_subgroup_rates(spark, data_dir, settings), PER_MODEL
    ).select(
        MODEL_ID,
        "list_name",
        "rank",
        *subgroups.SUBGROUP_KEYS,
        "record_count",
        "recall",
        "false_positive_rate",
    )


def subgroup_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each model's subgroups, and rank them by recall and by false positive rate."""
    return subgroups.rank_subgroups(
        _compute_subgroup_rates(spark, data_dir, settings), PER_MODEL
    )


def subgroup_intersections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute error rates per pair of subgroup columns to find issues that neither shows alone."""
    cases = _cases_with_group_columns(spark, data_dir, settings)
    rates = subgroups.intersection_rates(
        cases,
        TEXT_FEATURES,
        settings.operating_threshold,
        settings.minimum_group_size,
        PER_MODEL,
    )
    return rates.select(
        MODEL_ID,
        *subgroups.SUBGROUP_PAIR_KEYS,
        "record_count",
        "positive_cases",
        "predicted_positive_count",
        "precision",
        "recall",
        "false_positive_rate",
    )


def subgroup_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each subgroup's calibration error with the model's overall calibration error."""
    return subgroups.subgroup_calibration(
        _cases_with_group_columns(spark, data_dir, settings),
        SCORE_ID,
        TEXT_FEATURES,
        settings.minimum_group_size,
        PER_MODEL,
        settings.bands,
    ).withColumnRenamed("overall_calibration_error", "model_calibration_error")


def subgroup_disparity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether each subgroup's selection and error rates differ significantly from the rest.

    Only the latest case for each employee and model is used.
    """
    latest_cases = checkpoint(
        comparison.latest_cases(read_cases(spark, data_dir), PER_MODEL)
    )
    cases = with_employee_columns(latest_cases, data_dir, settings, TEXT_FEATURES)
    return subgroups.subgroup_disparity(
        cases,
        TEXT_FEATURES,
        settings.operating_threshold,
        settings.minimum_group_size,
        PER_MODEL,
    )


def _cases_with_group_columns(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cases = read_cases(spark, data_dir)
    num_tasks = task_count(spark, cases.count(), CASES_PER_TASK)
    return with_employee_columns(
        cases, data_dir, settings, TEXT_FEATURES, tasks=num_tasks
    )


def _compute_subgroup_rates(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cases = _cases_with_group_columns(spark, data_dir, settings)
    return subgroups.subgroup_rates(
        cases,
        TEXT_FEATURES,
        settings.operating_threshold,
        settings.minimum_group_size,
        PER_MODEL,
    )
