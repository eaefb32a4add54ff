"""Compare the boosting model's performance across workforce subgroups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.operators.subgroups import subgroup_metrics
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def subgroup_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``validation_subgroup_metrics`` per categorical feature value, skipping small groups.

    All subgroups are evaluated at the best threshold for the full validation set.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    group_cols = study.features.text
    scored_df = study.score(
        study.reported_model(model_dir), settings.validation, group_cols
    )
    threshold = study.best_threshold(scored_df)
    report_df = subgroup_metrics(
        scored_df, group_cols, threshold, settings.minimum_group_size
    )
    return Outputs(spark, output_dir, "subgroup_analysis_report").csv(
        "validation_subgroup_metrics",
        report_df.withColumn("operating_threshold", F.lit(threshold)),
    )


if __name__ == "__main__":
    cli.run(subgroup_analysis_report)
