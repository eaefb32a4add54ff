"""Data profiling: table size, class balance, missing values and category frequencies."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.values import observed
from riskscope.operators.ordering import with_positions
from riskscope.schema import SNAPSHOT_DATE, TARGET
from riskscope.sources.storage import checkpoint


def dataset_profile(
    df: DataFrame, label: str = TARGET, date_column: str = SNAPSHOT_DATE
) -> DataFrame:
    """Return one row with the row and column counts, date range and mean of non-null labels."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).cast("long").alias("column_count"),
        F.min(F.to_date(date_column)).alias("first_date"),
        F.max(F.to_date(date_column)).alias("last_date"),
        F.avg(label).alias("target_rate"),
    )


def target_distribution(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Return the ``row_count`` of each ``label`` (0 and 1), including classes with no rows."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    )
    return counts.selectExpr(
        "stack(2, 0L, negatives, 1L, positives) AS (label, row_count)"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Count each column's ``missing_rows`` (null, NaN, infinite) and exact ``distinct_values``.

    Columns of the same type are unpivoted into name-value pairs, which shuffles far less data than
    one ``count_distinct`` per column. An empty input returns no rows.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        column = observed(name) if dtype in ("float", "double") else F.col(name)
        columns_by_type[dtype].append(column.alias(name))
    value_counts = [
        df.select(*columns)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr("column_name", "value IS NULL AS missing", "count")
        for columns in columns_by_type.values()
    ]
    return (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(missing, count, 0)) AS missing_rows"),
            F.expr("count_if(NOT missing) AS distinct_values"),
        )
    )


def category_counts(
    df: DataFrame, features: Sequence[str], in_training: Column
) -> DataFrame:
    """Count each feature's non-null categories and rank them by frequency.

    ``train_rows`` is 0 for categories unseen in training.
    """
    counts = (
        df.select(in_training.alias("in_training"), *features)
        .unpivot("in_training", list(features), "feature", "category")
        .where("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("in_training").alias("train_rows"),
        )
    )
    most_frequent_first = [-F.col("row_count"), F.col("category")]
    ranked = with_positions(checkpoint(counts), ["feature"], most_frequent_first)
    return ranked.select(*counts.columns, F.col("position").alias("rank"))
