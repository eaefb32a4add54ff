"""Input table readers. Each table is a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskscope.errors import ContractError
from riskscope.functions.outcomes import is_binary, is_probability
from riskscope.schema import LABEL, MODEL_ID, SCORE, SCORE_ID, TABLE_SCHEMAS, TARGET
from riskscope.settings import DEFAULTS, Period, Settings
from riskscope.sources import storage
from riskscope.sources.exports import read_snapshot_csv


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its inferred schema, for jobs that validate or profile its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read snapshots from Parquet, falling back to ``employee_snapshots.csv`` with a header row.

    Columns other than the required ones may vary. CSV is parsed once and materialised as Parquet.
    """
    csv_path = storage.join(data_dir, "employee_snapshots.csv")
    has_parquet = storage.exists(spark, table_path(data_dir, "employee_snapshots"))
    if not has_parquet and storage.exists(spark, csv_path):
        parsed = read_snapshot_csv(spark, csv_path, settings)
        snapshots = storage.materialise(
            parsed, storage.unique_folder_path(spark, "snapshots")
        )
    else:
        snapshots = read_with_inferred_schema(spark, data_dir, "employee_snapshots")
    return with_standard_column_names(snapshots, settings)


def with_standard_column_names(df: DataFrame, settings: Settings) -> DataFrame:
    """Rename the configured id, date and label columns to their standard names.

    Any other column that already uses one of those standard names is dropped.
    """
    renames = {
        name: standard for name, standard in settings.roles.items() if name != standard
    }
    if missing := [name for name in renames if name not in df.columns]:
        raise ContractError("required_columns", f"the table lacks {', '.join(missing)}")
    pruned = df.drop(*(set(renames.values()) - set(renames))) if renames else df
    return (
        pruned.toDF(*(renames.get(name, name) for name in pruned.columns))
        if renames
        else df
    )


def labelled(snapshots: DataFrame, period: Period | None = None) -> DataFrame:
    """Return snapshots with a known outcome, renaming the target to ``LABEL`` for diagnostics."""
    df = snapshots if period is None else snapshots.where(period.holds())
    return df.where(is_binary(TARGET)).withColumnRenamed(TARGET, LABEL)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read score log rows with a valid probability, including unlabelled rows and duplicates."""
    return read_table(spark, data_dir, "model_scores").where(is_probability())


def read_cases(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read score log rows with a valid probability and a binary label, including duplicates."""
    cases = read_scores(spark, data_dir).where(is_binary())
    return cases if period is None else cases.where(period.holds())


def deduplicate_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate the score log, keeping the id, model, label, probability and extra columns.

    Rows with the same id are exact duplicates, so columns are pruned before the shuffle. Map-side
    aggregation first removes duplicates within each task, however many there are.
    """
    return score_log.select(SCORE_ID, MODEL_ID, *extra_columns, LABEL, SCORE).distinct()
