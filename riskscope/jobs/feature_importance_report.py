"""Report permutation importance for the boosting model. Importance does not imply causation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.models.shuffling import permutation_importance
from riskscope.operators.metrics import ranking_metrics
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def feature_importance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``validation_permutation_importance``: average precision drop per permuted feature."""
    study = Study.open(spark, data_dir, settings, settings.validation)
    model = study.reported_model(model_dir)
    baseline_metrics = ranking_metrics(study.score(model, settings.validation)).first()
    validation_df = study.rows(settings.validation)
    ranked_df = permutation_importance(
        validation_df, model, study.features.names, settings
    )
    baseline_cols = {
        "row_count": F.lit(baseline_metrics.row_count).cast("long"),
        "baseline_pr_auc": F.col("baseline"),
        "baseline_roc_auc": F.lit(baseline_metrics.roc_auc).cast("double"),
    }
    return Outputs(spark, output_dir, "feature_importance_report").csv(
        "validation_permutation_importance",
        ranked_df.withColumns(baseline_cols).drop("baseline"),
    )


if __name__ == "__main__":
    cli.run(feature_importance_report)
