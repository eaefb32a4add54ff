"""Feature effects: how each feature's values raise or lower a model's scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.values import observed
from riskscope.operators.features import FeatureSet
from riskscope.operators.ordering import with_value_bins
from riskscope.sources.storage import checkpoint


def feature_effects(
    explanations: DataFrame,
    features: FeatureSet,
    contribution_columns: Mapping[str, str],
    by: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's mean contribution per category or value bin.

    ``explanations`` holds the raw features and their contributions, and ``contribution_columns``
    maps each feature to its contribution column. Categorical features yield one row per
    ``category``. Numeric features yield one row per roughly equal-count ``value_bin`` (1-based),
    spanning ``lowest_value`` to ``highest_value``; a frequent value gets its own bin. A feature's
    missing values are grouped into one row, in which those four columns are null.
    """
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.col(name) if name in features.text else F.expr("string(NULL)")).alias(
                "category"
            ),
            (
                observed(name) if name in features.numbers else F.expr("double(NULL)")
            ).alias("value"),
            F.col(contribution_columns[name]).alias("push"),
        )
        for name in features.names
    ]
    keys = [*by, "feature"]
    value_totals = checkpoint(
        explanations.select(*by, F.inline(F.array(*feature_structs)))
        .groupBy(*keys, "category", "value")
        .agg(
            F.count("*").alias("rows"),
            F.sum("push").alias("signed"),
            F.sum(F.abs("push")).alias("absolute"),
        )
    )
    numeric = value_totals.where("value IS NOT NULL")
    binned = with_value_bins(numeric, keys, [F.col("value")], "rows", bins)
    unbinned = value_totals.where("value IS NULL").withColumn(
        "value_bin", F.lit(None).cast("long")
    )

    def aggregate_effects(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "category", "value_bin").agg(
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
            F.sum("rows").alias("record_count"),
            F.expr("sum(signed) / sum(rows) AS mean_signed_shap"),
            F.expr("sum(absolute) / sum(rows) AS mean_abs_shap"),
        )

    # These window partitions are small: one row per bin.
    bin_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("value_bin")).cast("long")
    )
    return (
        aggregate_effects(binned)
        .withColumn("value_bin", bin_number)
        .unionByName(aggregate_effects(unbinned))
    )
