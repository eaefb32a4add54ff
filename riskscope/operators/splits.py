"""Time-based splits, so that a model is always evaluated on data later than its training data."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskscope.errors import ContractError
from riskscope.functions.outcomes import is_binary
from riskscope.schema import SNAPSHOT_DATE, TARGET
from riskscope.settings import Period

UNASSIGNED = "unassigned"

_NO_OVERLAP_SQL = "(earlier.last_date < own.first_date) IS TRUE"


def assign_split(periods: Sequence[Period]) -> Column:
    """Return the period name for a row's date, or ``unassigned`` if it is null or unmatched."""
    split_names = [F.when(period.holds(), period.name) for period in periods]
    return F.coalesce(*split_names, F.lit(UNASSIGNED))


def split_summary(
    df: DataFrame, periods: Sequence[Period], label: str = TARGET
) -> DataFrame:
    """Return the size, prevalence and observed date range of every split, including empty ones.

    ``separated`` is true if a split and the previous one are both non-empty and do not overlap.
    """
    return _pair_adjacent_splits(df, periods, label).selectExpr(
        "split",
        "coalesce(own.rows, 0) AS row_count",
        "coalesce(own.labelled, 0) AS labelled_rows",
        "coalesce(own.positives, 0) AS positive_cases",
        "try_divide(own.positives, own.labelled) AS prevalence",
        "own.first_date",
        "own.last_date",
        f"if(earlier_split IS NULL, NULL, {_NO_OVERLAP_SQL}) AS separated",
    )


def split_gaps(
    df: DataFrame, periods: Sequence[Period], label: str = TARGET
) -> DataFrame:
    """Return the ``gap_days`` between the observed dates of each pair of adjacent splits."""
    pairs = _pair_adjacent_splits(df, periods, label).where("earlier_split IS NOT NULL")
    return pairs.selectExpr(
        "earlier_split",
        "split AS later_split",
        "earlier.last_date AS earlier_last_date",
        "own.first_date AS later_first_date",
        "bigint(datediff(own.first_date, earlier.last_date)) AS gap_days",
        f"{_NO_OVERLAP_SQL} AS separated",
    )


def enforce_split_separation(
    df: DataFrame, periods: Sequence[Period], label: str = TARGET
) -> dict[str, Row]:
    """Validate the splits and return their summaries, keyed by period name.

    Raises ``ContractError`` if a split is empty or overlaps the previous one.
    """
    summaries = {row.split: row for row in split_summary(df, periods, label).collect()}
    for period in periods:
        if summaries[period.name].row_count == 0:
            raise ContractError("empty_split", f"the {period.name} split has no rows")
        if summaries[period.name].separated is False:
            raise ContractError(
                "split_overlap", f"{period.name} does not follow the split before"
            )
    return {period.name: summaries[period.name] for period in periods}


def monthly_counts(
    df: DataFrame, periods: Sequence[Period], label: str = TARGET
) -> DataFrame:
    """Count rows and positives per calendar month and split; undated rows have a null month."""
    month = F.trunc(SNAPSHOT_DATE, "month").alias("month_start")
    return df.groupBy(month, assign_split(periods).alias("split")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label) == 1).alias("positive_cases"),
    )


def _pair_adjacent_splits(
    df: DataFrame, periods: Sequence[Period], label: str
) -> DataFrame:
    """Pair each expected split's statistics (``own``) with the previous split's (``earlier``).

    The statistics of an empty split are null.
    """
    snapshot_date = F.to_date(SNAPSHOT_DATE)
    stats = F.struct(
        F.count("*").alias("rows"),
        F.count_if(is_binary(label)).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.min(snapshot_date).alias("first_date"),
        F.max(snapshot_date).alias("last_date"),
    )
    split_stats = df.groupBy(assign_split(periods).alias("split")).agg(
        stats.alias("figures")
    )
    adjacent_pairs = [
        *pairwise([None, *(period.name for period in periods)]),
        (None, UNASSIGNED),
    ]
    expected_splits = [
        F.struct(
            F.lit(name).alias("split"),
            F.lit(earlier).cast("string").alias("earlier_split"),
        )
        for earlier, name in adjacent_pairs
    ]
    return (
        split_stats.agg(
            F.expr("map_from_entries(collect_list(struct(split, figures))) AS found")
        )
        .select("found", F.inline(F.array(*expected_splits)))
        .selectExpr("*", "found[split] AS own", "found[earlier_split] AS earlier")
    )
