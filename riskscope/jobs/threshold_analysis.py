"""Report the precision-recall trade-off across thresholds without selecting one."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.operators import thresholds
from riskscope.settings import DEFAULTS, Settings


def threshold_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation metrics at each threshold for the logistic and boosting models."""
    study = Study.open(spark, data_dir, settings, settings.validation)
    scored_df = study.score_each(
        study.fit(*thresholds.LOCKABLE_FAMILIES), settings.validation
    )
    sweep_df = thresholds.sweep_thresholds(
        scored_df, settings.threshold_grid, ["model"]
    )
    report_df = sweep_df.select(
        "model",
        "threshold",
        "row_count",
        "positive_cases",
        *thresholds.TRADE_OFF_COLUMNS
    )
    return report_df.orderBy("model", "threshold")


if __name__ == "__main__":
    cli.run(threshold_analysis)
