"""Lift and gains analysis for the boosting model on the validation period."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.operators import lift
from riskscope.schema import EMPLOYEE_ID
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def risk_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write lift and gains to ``validation_risk_deciles``, and report ``validation_top_risk``."""
    study = Study.open(spark, data_dir, settings, settings.validation)
    scored_df = study.score(study.reported_model(model_dir), settings.validation)
    deciles_df = lift.risk_bands(scored_df, EMPLOYEE_ID, bands=settings.bands)
    top_risk_df = lift.top_risk_groups(
        scored_df, EMPLOYEE_ID, fractions=settings.top_fractions
    )

    outputs = Outputs(spark, output_dir, "risk_analysis_report")
    output_df, _ = run_concurrently(
        spark,
        lambda: outputs.csv("validation_risk_deciles", deciles_df),
        lambda: outputs.report("validation_top_risk", top_risk_df),
    )
    return output_df


if __name__ == "__main__":
    cli.run(risk_analysis_report)
