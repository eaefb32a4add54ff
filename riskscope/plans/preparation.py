"""Standalone preprocessing steps, for inspection or as input to other estimators.

Statistics are fitted on all rows of the training period, labelled or not, and applied to every
snapshot. Later rows never affect them.
"""

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators import preparation
from riskscope.operators.features import FeatureSet
from riskscope.schema import EMPLOYEE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.tables import read_snapshots


def impute_median(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing values in numeric features with their exact training medians."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    imputed = preparation.impute_numeric(snapshots, train, features.numbers)
    return imputed.select(EMPLOYEE_ID, *features.numbers)


def impute_mode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing values in categorical features with their training modes."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    imputed = preparation.impute_categorical(snapshots, train, features.text)
    return imputed.select(EMPLOYEE_ID, *features.text)


def impute_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing values in all features so that every employee can be scored."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    imputed = preparation.impute_numeric(snapshots, train, features.numbers)
    return preparation.impute_categorical(imputed, train, features.text).select(
        EMPLOYEE_ID, *features.names
    )


def standard_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise numeric features so that regularisation penalises their weights equally."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    scaled = preparation.standardise(snapshots, train, features.numbers)
    return scaled.select(EMPLOYEE_ID, *features.numbers)


def one_hot_encode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active indicator per employee and categorical feature, if seen in training."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    return preparation.encode_one_hot(snapshots, train, features.text, EMPLOYEE_ID)


def assemble_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each employee's feature vector: imputed numeric features, then one-hot indicators."""
    snapshots, train, features = _load_inputs(spark, data_dir, settings)
    return preparation.assemble(
        snapshots, train, features.numbers, features.text, EMPLOYEE_ID
    )


def feature_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each feature vector slot to its source feature and category."""
    _, train, features = _load_inputs(spark, data_dir, settings)
    return preparation.slot_lineage(train, features.numbers, features.text)


def approx_train_medians(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the training medians in one pass that shuffles only quantile sketches."""
    _, train, features = _load_inputs(spark, data_dir, settings)
    return preparation.approximate_medians(train, features.numbers)


def _load_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, FeatureSet]:
    snapshots = read_snapshots(spark, data_dir, settings)
    return (
        snapshots,
        snapshots.where(settings.train.holds()),
        FeatureSet.of(snapshots.schema),
    )
