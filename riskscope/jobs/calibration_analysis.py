"""Assess the probability calibration of the leading models."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.operators import calibration
from riskscope.operators.thresholds import LOCKABLE_FAMILIES
from riskscope.schema import EMPLOYEE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint


def calibration_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare predicted and observed rates per bin for the logistic and boosting models.

    ``calibration_summary`` reports prevalence, mean score and Brier score for each model.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    scored_df = study.score_each(study.fit(*LOCKABLE_FAMILIES), settings.validation)
    bins_df = checkpoint(
        calibration.calibration_bins(scored_df, EMPLOYEE_ID, ["model"], settings.bands)
    )
    summary_df = calibration.summarise_calibration(bins_df, ["model"])
    Outputs(spark, output_dir, "calibration_analysis").report(
        "calibration_summary", summary_df
    )
    errors_df = summary_df.select("model", "weighted_absolute_calibration_error")
    result_df = bins_df.select("model", *calibration.CALIBRATION_BIN_COLUMNS).join(
        errors_df, "model"
    )
    return result_df.orderBy("model", "calibration_bin")


if __name__ == "__main__":
    cli.run(calibration_analysis)
