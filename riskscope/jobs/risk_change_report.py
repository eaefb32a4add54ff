"""Report how snapshot updates change risk scores and flags, and which features drive the change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.functions.sql_text import quoted
from riskscope.models import shapley, store
from riskscope.models.training import Model
from riskscope.operators import merges
from riskscope.operators.features import FeatureSet
from riskscope.schema import EMPLOYEE_ID, SCORE, UPDATE_ID
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import (
    read_with_inferred_schema,
    read_snapshots,
    with_standard_column_names,
)

# Deltas are differences of floating-point sums, so further digits depend on summation order.
_DECIMALS = 10


def risk_change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``risk_changes``: each employee's score before and after their latest valid update.

    ``main_feature`` has the largest absolute change in contribution, with ties broken by name, and
    is null if none changed. Invalid updates go to ``quarantine`` with the row rule they violate.
    """
    model, threshold = store.load_serving_model_and_threshold(
        spark, data_dir, model_dir, settings
    )
    snapshots_df = read_snapshots(spark, data_dir, settings)
    updates_df = with_standard_column_names(
        read_with_inferred_schema(spark, data_dir, "snapshot_updates"), settings
    )
    features = sorted(FeatureSet.of(snapshots_df.schema).names)

    inputs = F.struct(*map(quoted, features))
    latest_df = merges.latest_valid_updates(updates_df).select(
        EMPLOYEE_ID, UPDATE_ID, inputs.alias("after")
    )
    pairs_df = snapshots_df.select(EMPLOYEE_ID, inputs.alias("before")).join(
        latest_df, EMPLOYEE_ID
    )
    for side in ("before", "after"):
        pairs_df = _with_contributions(pairs_df, side, model, features, settings)

    was_flagged, is_flagged = (
        F.col(f"probability_{side}") >= threshold for side in ("before", "after")
    )
    flag_change = (
        F.when(was_flagged == is_flagged, "unchanged")
        .when(is_flagged, "raised")
        .otherwise("cleared")
    )
    has_changed = F.col("main.change") != 0
    changes_df = pairs_df.withColumn("main", _largest_change(features)).select(
        *(EMPLOYEE_ID, UPDATE_ID, "probability_before", "probability_after"),
        flag_change.alias("flag_change"),
        F.when(has_changed, F.col("main.feature")).alias("main_feature"),
        F.when(has_changed, F.col("main.change")).alias("main_change"),
    )

    outputs = Outputs(spark, output_dir, "risk_change_report")
    output_df, _ = run_concurrently(
        spark,
        lambda: outputs.csv("risk_changes", changes_df),
        lambda: outputs.table("quarantine", merges.rejected_updates(updates_df)),
    )
    return output_df


def _with_contributions(
    pairs_df: DataFrame,
    side: str,
    model: Model,
    features: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Replace the features in the ``side`` struct with SHAP values, and add its probability."""
    passthrough_cols = pairs_df.drop(side).columns
    scored_df = model.score(pairs_df.select(*passthrough_cols, f"{side}.*"))
    return shapley.with_contributions(scored_df, model, features, settings).select(
        *passthrough_cols,
        F.col(SCORE).alias(f"probability_{side}"),
        F.struct(*map(quoted, features)).alias(side),
    )


def _largest_change(features: Sequence[str]) -> Column:
    def build_change_struct(feature: str) -> Column:
        delta = F.round(F.col("after")[feature] - F.col("before")[feature], _DECIMALS)
        sort_key = (-F.abs(delta)).alias("weakness")
        return F.struct(
            sort_key, F.lit(feature).alias("feature"), delta.alias("change")
        )

    return F.array_min(F.array(*map(build_change_struct, features)))


if __name__ == "__main__":
    cli.run(risk_change_report)
