"""Vector validation and conversion to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.llm.support.tasks import bounded_sample


def is_valid_vector(vector: Column, dimension: int | None = None) -> Column:
    """Check that a vector is non-zero, has only finite values and matches any given dimension."""
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    is_valid = ~F.exists(vector, F.isnull) & (max_abs > 0) & (max_abs < math.inf)
    return is_valid if dimension is None else is_valid & (F.size(vector) == dimension)


def most_common_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid ``vector`` values, and its row count."""
    valid_df = df.where(is_valid_vector(F.col("vector")))
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimension")).count()
    return tuple(
        dimension_counts.orderBy(F.desc("count"), "dimension").first() or (0, 0)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), dimension
    )


def sample_matrix(df: DataFrame, num_rows: int, max_rows: int, dimension: int):
    """Sample up to ``max_rows`` of ``num_rows`` rows ``(id, vector)`` as ids and a matrix."""
    sample = bounded_sample(
        df.select("id", "vector"), num_rows, max_rows, "id"
    ).toArrow()
    return sample["id"].to_numpy(), to_matrix(sample["vector"], dimension)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow or underflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
