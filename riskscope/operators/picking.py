"""Top-1 and top-N selection per group. Skewed groups are reduced before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.settings import validate_count


def best_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's row with the highest ``order`` keys, compared left to right."""
    value_columns = [name for name in df.columns if name not in by]
    best = df.groupBy(*by).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_best")
    )
    return best.where("_best IS NOT NULL").select(*by, "_best.*")


def top_n_lists(
    df: DataFrame,
    by: Sequence[str],
    list_specs: Mapping[str, tuple[Column, Column]],
    tie_breakers: Sequence[str],
    length: int,
) -> DataFrame:
    """Build several top-``length`` lists per group in one pass, adding ``list_name`` and ``rank``.

    ``list_specs`` maps each list name to its filter condition and ascending sort key.
    Nulls sort last. Spark pushes the rank filter down as a limit before the shuffle, so each
    task emits at most ``length`` rows per group and list.
    """
    validate_count("length", length)
    entries = [
        F.struct(
            F.lit(name).alias("list_name"),
            condition.alias("_enters"),
            sort_key.alias("_key"),
        )
        for name, (condition, sort_key) in list_specs.items()
    ]
    order = [F.asc_nulls_last(name) for name in ("_key", *tie_breakers)]
    rank_window = Window.partitionBy(*by, "list_name").orderBy(*order)
    return (
        df.select("*", F.inline(F.array(*entries)))
        .where("_enters")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= length)
        .withColumn("rank", F.col("rank").cast("long"))
        .drop("_enters", "_key")
    )
