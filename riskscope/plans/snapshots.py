"""Validation, profiling and train/validation/test split jobs for the snapshot table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators import contracts, drift, features, profile, splits
from riskscope.operators.features import FeatureSet
from riskscope.schema import EMPLOYEE_ID, LABEL, SNAPSHOT_DATE, TARGET
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.local import local_frame
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import (
    labelled,
    read_with_inferred_schema,
    read_snapshots,
    read_table,
    with_standard_column_names,
)


def data_contract(
    spark: SparkSession,
    data_dir: str,
    enforce: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count violations per contract rule in the snapshot table and its raw update feed.

    With ``enforce``, the job fails on the first rule that the snapshot table violates.
    """
    snapshots = read_snapshots(spark, data_dir, settings)
    if enforce:
        contracts.enforce_data_contract(snapshots)

    def count_violations(table_name: str, df: DataFrame) -> DataFrame:
        return contracts.data_contract(df).select(
            F.lit(table_name).alias("source_table"), "*"
        )

    snapshot_violations = count_violations("employee_snapshots", snapshots)
    updates = with_standard_column_names(
        read_with_inferred_schema(spark, data_dir, "snapshot_updates"), settings
    )
    return snapshot_violations.unionByName(
        count_violations("snapshot_updates", updates)
    )


def dataset_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row summary of the snapshot table's size, date range and attrition rate."""
    return profile.dataset_profile(read_snapshots(spark, data_dir, settings))


def target_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per target class to show the class imbalance."""
    return profile.target_distribution(read_snapshots(spark, data_dir, settings))


def category_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and rank each categorical feature's values, including their training set counts."""
    snapshots = read_snapshots(spark, data_dir, settings)
    categorical_cols = FeatureSet.of(snapshots.schema).text
    return profile.category_counts(snapshots, categorical_cols, settings.train.holds())


def feature_kinds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every column with its policy, kind, missing count and distinct count.

    A column with no policy entry has a null policy; a policy entry with no matching column has kind
    ``absent``. Either means that the policy and the table schema are out of sync.
    """
    snapshots = read_snapshots(spark, data_dir, settings)
    feature_set = FeatureSet.of(snapshots.schema)
    column_kinds = [
        (name, i, feature_set.kind_of(name))
        for i, name in enumerate(snapshots.columns, start=1)
    ]
    return (
        local_frame(
            spark, column_kinds, "column_name string, column_no long, kind string"
        )
        .join(profile.column_profile(snapshots), "column_name", "left")
        .fillna(0, ["missing_rows", "distinct_values"])
        .join(read_table(spark, data_dir, "feature_policy"), "column_name", "full")
        .fillna({"kind": "absent"})
        .select(
            "column_name",
            "column_no",
            "policy",
            "kind",
            "missing_rows",
            "distinct_values",
        )
    )


def leakage_safe_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep only what a model may see, and note in ``columns.json`` what was kept and dropped."""
    snapshots = read_snapshots(spark, data_dir, settings)
    feature_set = FeatureSet.of(snapshots.schema)
    outputs = Outputs(spark, output_dir, "leakage_safe_features")
    outputs.json_document(
        "columns.json", {"kept": feature_set.names, "dropped": feature_set.excluded}
    )
    return snapshots.select(*feature_set.names)


def leakage_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank columns by univariate predictive power on the training set, alongside their policy.

    An allowed column that ranks among the post-outcome columns should be checked for leakage.
    """
    snapshots = read_snapshots(spark, data_dir, settings)
    candidates = FeatureSet.of(
        snapshots.schema, denied=(EMPLOYEE_ID, SNAPSHOT_DATE, TARGET)
    )
    excluded_cols = FeatureSet.of(snapshots.schema).excluded
    post_outcome_text_cols = [name for name in candidates.text if name in excluded_cols]
    train_df = labelled(snapshots, settings.train)
    return (
        features.leakage_screen(train_df, candidates.numbers, post_outcome_text_cols)
        .join(read_table(spark, data_dir, "feature_policy"), "column_name", "left")
        .select("column_name", "policy", "row_count", "roc_auc", "strength", "rank")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each feature's drift from the training period to help diagnose model degradation."""
    snapshots = read_snapshots(spark, data_dir, settings)
    train_period, *later_periods = settings.periods
    feature_set = FeatureSet.of(snapshots.schema)
    return drift.feature_drift(
        snapshots, feature_set, train_period, later_periods, settings.bands
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each snapshot to a split, and write the ``splits`` table partitioned by split."""
    split_col = splits.assign_split(settings.periods)
    split_df = read_snapshots(spark, data_dir, settings).withColumn("split", split_col)
    written_df = Outputs(spark, output_dir, "chronological_split").table(
        "splits", split_df, ["split"]
    )
    return written_df.select(EMPLOYEE_ID, SNAPSHOT_DATE, "split")


def split_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    enforce: bool = False,
) -> DataFrame:
    """Return each split's size, prevalence and dates, and whether it follows the previous split.

    With ``enforce``, the job fails if a split is empty or does not start after the previous one.
    """
    snapshots = read_snapshots(spark, data_dir, settings)
    if enforce:
        splits.enforce_split_separation(snapshots, settings.periods)
    return splits.split_summary(snapshots, settings.periods)


def split_separation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the gap in days between the labelled rows of consecutive splits.

    If a gap does not cover the prediction horizon, some outcomes of the earlier split were only
    observed during the later one.
    """
    labelled_df = labelled(read_snapshots(spark, data_dir, settings))
    gaps = splits.split_gaps(labelled_df, settings.periods, LABEL)
    covers_horizon = F.col("gap_days") > settings.horizon_days
    return gaps.withColumn("covers_horizon", covers_horizon.eqNullSafe(True))


def monthly_split_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count snapshots and positive labels per split and calendar month."""
    return splits.monthly_counts(
        read_snapshots(spark, data_dir, settings), settings.periods
    )
