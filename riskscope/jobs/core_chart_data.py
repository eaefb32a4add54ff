"""Build chart data for the dataset profile and the models' test results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.score_sources import get_score_source
from riskscope.operators import contracts, curves, lift, metrics, profile, splits
from riskscope.plans.inputs import PER_MODEL
from riskscope.schema import MODEL_ID, SCORE_ID
from riskscope.settings import DEFAULTS, Period, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import read_snapshots


def core_chart_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    study_dir: str | None = None,
) -> DataFrame:
    """Write the x and y values for six charts to ``points``, partitioned by chart.

    ``target`` and ``monthly`` describe the snapshots. ``roc``, ``pr``, ``confusion`` and
    ``deciles`` describe the test results of each logged model whose test set has both classes, or
    those of the model saved in ``study_dir``.
    """
    snapshots_df = contracts.enforce_data_contract(
        read_snapshots(spark, data_dir, settings)
    )
    study_period = Period("studied", None, settings.test_end)
    source = get_score_source(spark, data_dir, settings, study_dir)
    scored_df = contracts.filter_two_class_groups(source.cases(settings.test), MODEL_ID)
    counts_df = metrics.threshold_metrics(
        scored_df, source.threshold, PER_MODEL, SCORE_ID
    )
    roc_df = curves.roc_curve(
        scored_df, PER_MODEL, drop_redundant=False, once_per=SCORE_ID
    )
    monthly_df = splits.monthly_counts(
        snapshots_df.where(study_period.holds()), [study_period]
    )
    deciles_df = lift.risk_bands(
        scored_df, SCORE_ID, PER_MODEL, settings.bands, has_copies=True
    )
    confusion_df = metrics.confusion_cells(counts_df, PER_MODEL)

    chart_dfs = [
        _select_chart_points(
            "target", profile.target_distribution(snapshots_df), "label", "row_count"
        ),
        _select_chart_points(
            "monthly",
            monthly_df,
            "year(month_start) * 100 + month(month_start)",
            "row_count",
        ),
        _select_chart_points(
            "roc", roc_df, "false_positive_rate", "true_positive_rate"
        ),
        _select_chart_points(
            "pr", curves.pr_curve(scored_df, PER_MODEL, SCORE_ID), "recall", "precision"
        ),
        _select_chart_points(
            "confusion", confusion_df, "2 * actual + predicted", "record_count"
        ),
        _select_chart_points(
            "deciles", deciles_df, "risk_band", "observed_positive_rate"
        ),
    ]
    points_df = reduce(DataFrame.unionByName, chart_dfs)
    return Outputs(spark, output_dir, "core_chart_data").table(
        "points", points_df, ["chart"]
    )


def _select_chart_points(
    chart: str, df: DataFrame, x_expr: str, y_expr: str
) -> DataFrame:
    model_id_expr = MODEL_ID if MODEL_ID in df.columns else "NULL"
    return df.selectExpr(
        f"'{chart}' AS chart",
        f"bigint({model_id_expr}) AS {MODEL_ID}",
        f"double({x_expr}) AS x",
        f"double({y_expr}) AS y",
    )


if __name__ == "__main__":
    cli.run(core_chart_data)
