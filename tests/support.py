"""Test helpers for building small tables, running SQL in DuckDB and comparing results."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskscope.catalog import get_job_sql
from riskscope.schema import LABEL, SCORE, SNAPSHOT_SCHEMA, TABLE_SCHEMAS, TARGET
from riskscope.settings import Settings
from riskscope.sources.local import local_frame

NAN, INF = math.nan, math.inf
TRAIN_DAY = date(2025, 6, 1)
VALIDATION_DAY = date(2026, 2, 1)
TEST_DAY = date(2026, 5, 1)

# Settings for tests that need a trained model but do not depend on its size.
SMALL_MODELS = Settings(
    boosting_trees=8, forest_trees=8, forest_depth=5, permutation_repeats=3
)


def generated_data_dir(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    assert (
        "TEST_DATA_DIR" in os.environ
    ), "set TEST_DATA_DIR to the folder of generated tables"
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_table(data_dir: Path, name: str, rows: Iterable[dict]) -> str:
    """Append a Parquet part file to a table in ``data_dir``. Missing columns are null."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])), path
    )
    return str(data_dir)


def table_frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    schema = TABLE_SCHEMAS[name]
    return local_frame(
        spark, [[row.get(field) for field in schema.names] for row in rows], schema
    )


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a small Parquet table as dictionaries."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def snapshot(employee_id: str | None, **columns) -> dict:
    """Build a snapshot row from defaults that meet the data contract, plus any overrides."""
    defaults = {
        "employee_id": employee_id,
        "snapshot_date": TRAIN_DAY,
        "engagement_score": 50.0,
    }
    return defaults | columns


def update(update_id: int, employee_id: str | None, day: int = 1, **columns) -> dict:
    """Build an update feed row with ``updated_at`` on the given day of July 2026."""
    metadata = {"update_id": update_id, "updated_at": datetime(2026, 7, day)}
    return metadata | snapshot(employee_id) | columns


def score_log_row(
    score_id: int, label: int | None, score: float | None, **columns
) -> dict:
    """Build a score log row, with optional column overrides."""
    return {
        "score_id": score_id,
        "model_id": 1,
        "employee_id": f"E{score_id}",
        "snapshot_date": VALIDATION_DAY,
        LABEL: label,
        SCORE: score,
        "scored_at": datetime(2026, 7, 1),
    } | columns


def lock(model_id: int, **columns) -> dict:
    """Build a model lock row from valid defaults, plus any overrides."""
    return {
        "model_id": model_id,
        "status": "LOCKED_BEFORE_FINAL_TEST",
        "test_used_for_selection": False,
        "operating_threshold": 0.2,
        "model_label": f"model {model_id}",
        "threshold_selected_on": "validation",
        "locked_at": datetime(2026, 3, 1),
    } | columns


def csv_line(employee_id: str, **fields: str) -> str:
    """Build a CSV export line from valid defaults. Overrides are not quoted or escaped."""
    fields = {"employee_id": employee_id, "engagement_score": "50"} | fields
    return ",".join(fields.get(name, "") for name in SNAPSHOT_SCHEMA.names)


def make_snapshots(num_rows: int, seed: int = 1) -> list[dict]:
    """Generate 18 months of snapshots with missing values and mostly engagement-driven attrition."""
    rng = random.Random(seed)
    rows = []
    for i in range(num_rows):
        month, engagement = i % 18, rng.uniform(0, 100)
        department = rng.choice(["Sales", "sales", "", 'Lab, "North"', None])
        log_odds = -1.5 - (engagement - 50) / 15 + (department == "Sales")
        rows.append(
            snapshot(
                f"E{i:05d}",
                snapshot_date=date(2025 + month // 12, month % 12 + 1, 1),
                department=(
                    "Opened later" if month >= 12 and rng.random() < 0.1 else department
                ),
                job_level=rng.choice(["G1", "G2", None]),
                location="Only site",
                age=rng.choice([None, *range(20, 60)]),
                tenure_months=7,
                performance_score=rng.choice(
                    [NAN, INF, None, -0.0, 0.0, 1.5, 3.0, 4.5]
                ),
                engagement_score=engagement,
                **{TARGET: int(rng.random() < 1 / (1 + math.exp(-log_odds)))},
            )
        )
    return rows


def scored_frame(
    spark: SparkSession, labels: Sequence, scores: Sequence, **string_columns: Sequence
) -> DataFrame:
    """Create a DataFrame of labels and scores, using the list index as ``id``."""
    extra_ddl = "".join(f", {name} string" for name in string_columns)
    schema = f"id long, {LABEL} long, {SCORE} double{extra_ddl}"
    rows = zip(
        range(len(labels)), labels, scores, *string_columns.values(), strict=True
    )
    return local_frame(spark, rows, schema)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dictionaries, sorted by ``order_by`` if given."""
    return [
        row.asDict() for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` (by default, the column itself)."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def read_output_csv(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read a job's CSV output with standard quoting, as an external tool would."""
    options = {"header": True, "inferSchema": True, "escape": '"', "multiLine": True}
    return spark.read.csv(str(Path(output_dir) / name), **options)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks. In local mode, one executor id owns both."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().removeRdd(rdd_id)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC from its definition, comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision directly from its definition."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.from_arrow(pq.read_table(path)).create(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(job, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a job's result matches its reference SQL run on the same tables."""
    assert_same_table(result_df.toArrow(), run_duckdb_sql(get_job_sql(job), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Doubles are compared with a tolerance of 1e-9. NaN and null are treated as distinct.
    """
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left) == pc.list_value_length(right), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        assert left.is_null() == right.is_null(), f"{name} has other nulls"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left == right, f"{name} has other values"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error rarely affects row order."""
    exact_keys, float_keys = {}, {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(values.type):
            float_keys[name] = np.clip(values.to_numpy(), -1e200, 1e200).round(8)
        elif not pa.types.is_list(values.type):
            exact_keys[name] = values
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
