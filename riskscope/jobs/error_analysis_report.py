"""Report row-level validation errors for the boosting model."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.functions.outcomes import CONFUSION_COUNTS
from riskscope.jobs.study import Study
from riskscope.operators import metrics, predictions
from riskscope.schema import EMPLOYEE_ID, SNAPSHOT_DATE
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def error_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each validation row with its features and error category to ``validation_errors``.

    The threshold is tuned on the same rows. ``error_counts`` reports the totals, and
    ``representative_errors`` lists selected misclassifications for review.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    model = study.reported_model(model_dir)
    scored_df = study.score(
        model, settings.validation, [SNAPSHOT_DATE, *study.features.names]
    )
    threshold = study.best_threshold(scored_df)

    errors_df = predictions.with_errors(scored_df, threshold)
    counts_df = metrics.threshold_metrics(scored_df, threshold).select(
        "row_count", *CONFUSION_COUNTS, "error_count"
    )
    examples_df = predictions.representative_errors(errors_df, EMPLOYEE_ID).select(
        "list_name", "rank", *errors_df.columns
    )
    outputs = Outputs(spark, output_dir, "error_analysis_report")
    result_df, _, _ = run_concurrently(
        spark,
        lambda: outputs.csv("validation_errors", errors_df),
        lambda: outputs.report("error_counts", counts_df),
        lambda: outputs.report("representative_errors", examples_df),
    )
    return result_df


if __name__ == "__main__":
    cli.run(error_analysis_report)
