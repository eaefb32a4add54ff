"""Compare all model families on threshold-independent metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.models.training import FAMILIES
from riskscope.operators.metrics import ranking_metrics
from riskscope.settings import DEFAULTS, Settings


def candidate_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the prevalence, logistic, forest and boosting models and compare validation metrics."""
    study = Study.open(spark, data_dir, settings, settings.validation)
    study.require_both_classes(settings.validation)
    scored_df = study.score_each(study.fit(*FAMILIES), settings.validation)
    return ranking_metrics(scored_df, ["model"]).select(
        "model",
        F.lit(study.train_rows).cast("long").alias("train_rows"),
        "row_count",
        F.expr("positive_cases / row_count AS target_prevalence"),
        "roc_auc",
        "pr_auc",
        "brier_score",
        "max_probability",
    )


if __name__ == "__main__":
    cli.run(candidate_comparison)
