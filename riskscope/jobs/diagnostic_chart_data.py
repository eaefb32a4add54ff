"""Build chart data for validation diagnostics without fitting any models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.score_sources import get_score_source, compute_validation_importance
from riskscope.operators import attribution, calibration, lift, subgroups, thresholds
from riskscope.operators.features import FeatureSet
from riskscope.plans.inputs import PER_MODEL, with_employee_columns
from riskscope.schema import MODEL_ID, SCORE_ID
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import read_snapshots


def diagnostic_chart_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    study_dir: str | None = None,
) -> DataFrame:
    """Write the data for eight validation charts to ``points``, partitioned by chart.

    The charts cover every logged model, or the model saved in ``study_dir``. ``series`` names the
    y-axis metric. In the four ranking charts, x is the rank and ``label`` is the bar label.
    Permutation importance applies to the saved model and has a null ``model_id``.
    """
    source = get_score_source(spark, data_dir, settings, study_dir)
    scored_df = source.cases(settings.validation)
    snapshots_df = read_snapshots(spark, data_dir, settings)
    subgroup_cols = FeatureSet.of(snapshots_df.schema).text
    enriched_df = with_employee_columns(scored_df, data_dir, settings, subgroup_cols)
    rates_df = subgroups.subgroup_rates(
        enriched_df,
        subgroup_cols,
        source.threshold,
        settings.minimum_group_size,
        PER_MODEL,
    )
    binning_args = scored_df, SCORE_ID, PER_MODEL, settings.bands
    bins_df, deciles_df, importance_df, ranked_subgroups_df = run_concurrently(
        spark,
        lambda: calibration.calibration_bins(*binning_args, has_copies=True),
        lambda: lift.risk_bands(*binning_args, has_copies=True),
        lambda: compute_validation_importance(source, snapshots_df),
        lambda: subgroups.rank_subgroups(rates_df, PER_MODEL),
    )
    chart_dfs = [
        _explode_chart_points(
            thresholds.sweep_thresholds(
                scored_df, settings.threshold_grid, PER_MODEL, SCORE_ID
            ),
            [
                ("threshold_tradeoff", "threshold", metric)
                for metric in ("precision", "recall", "f1")
            ],
        ),
        _explode_chart_points(
            bins_df,
            [
                (
                    "calibration",
                    "average_predicted_probability",
                    "observed_positive_rate",
                )
            ],
        ),
        _explode_chart_points(
            deciles_df,
            [
                ("cumulative_lift", "cumulative_population_rate", "cumulative_lift"),
                (
                    "cumulative_gains",
                    "cumulative_population_rate",
                    "cumulative_capture_rate",
                ),
            ],
        ),
        _explode_chart_points(
            importance_df,
            [("permutation_importance", "rank", "importance_mean")],
            "feature",
        ),
        _explode_chart_points(
            attribution.summarise_importance(
                source.contributions(), source.features, PER_MODEL
            ),
            [("shap_importance", "rank", "mean_abs_shap")],
            label="feature",
        ),
        _explode_chart_points(
            ranked_subgroups_df,
            [
                ("subgroup_recall", "recall_rank", "recall"),
                (
                    "subgroup_false_positive_rate",
                    "false_positive_rank",
                    "false_positive_rate",
                ),
            ],
            label="group_label",
        ),
    ]
    points_df = reduce(DataFrame.unionByName, chart_dfs)
    return Outputs(spark, output_dir, "diagnostic_chart_data").table(
        "points", points_df, ["chart"]
    )


def _explode_chart_points(
    df: DataFrame, series_specs: list[tuple[str, str, str]], label: str = "NULL"
) -> DataFrame:
    """Unpivot each row into one point per (chart, x column, y column) in ``series_specs``."""
    model_id_expr = MODEL_ID if MODEL_ID in df.columns else "NULL"
    stack_args = ", ".join(
        f"'{chart}', bigint({model_id_expr}), '{y_col}', string({label}), double({x_col}), double({y_col})"
        for chart, x_col, y_col in series_specs
    )
    columns = f"chart, {MODEL_ID}, series, label, x, y"
    return df.selectExpr(f"stack({len(series_specs)}, {stack_args}) AS ({columns})")


if __name__ == "__main__":
    cli.run(diagnostic_chart_data)
