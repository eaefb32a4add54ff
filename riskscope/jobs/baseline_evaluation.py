"""Evaluate both baselines at the default threshold, showing why rare outcomes need a lower one."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.operators import metrics, quantiles
from riskscope.schema import SCORE
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def baseline_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the prevalence and logistic baselines and return their full validation metrics.

    Also reports split statistics, feature counts by type and the logistic score distribution.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    study.require_both_classes(settings.validation)
    scored_df = study.score_each(
        study.fit("prevalence", "logistic"), settings.validation
    )

    outputs = Outputs(spark, output_dir, "baseline_evaluation")
    overview = {
        "splits": {
            name: {"rows": split.row_count, "prevalence": split.prevalence}
            for name, split in study.splits.items()
        },
        "features": {
            "numeric": len(study.features.numbers),
            "categorical": len(study.features.text),
        },
    }
    outputs.json_document("overview.json", overview)

    logistic_df = scored_df.where("model = 'logistic'")
    class_means_df = metrics.score_summary(logistic_df).select(
        "mean_positive_score", "mean_negative_score"
    )
    percentiles_df = quantiles.percentiles(logistic_df, SCORE).sortWithinPartitions(
        "percentile"
    )
    metrics_df = metrics.evaluate(scored_df, settings.baseline_threshold, ["model"])
    result_df, _, _ = run_concurrently(
        spark,
        lambda: outputs.csv(
            "validation_metrics", metrics_df.select("model", *metrics.METRIC_COLUMNS)
        ),
        lambda: outputs.report("logistic_score_percentiles", percentiles_df),
        lambda: outputs.report("logistic_score_by_class", class_means_df),
    )
    return result_df


if __name__ == "__main__":
    cli.run(baseline_evaluation)
