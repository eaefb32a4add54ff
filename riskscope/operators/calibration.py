"""Calibration metrics comparing predicted probabilities with observed rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.operators.bands import (
    band_totals,
    equal_count_band_rule,
    ascending_risk_order,
)

# The columns that describe one bin.
CALIBRATION_BIN_COLUMNS = (
    "calibration_bin",
    "record_count",
    "average_predicted_probability",
    "observed_positive_rate",
    "calibration_gap",
    "absolute_calibration_gap",
)

# A gap is a difference of nearly equal means, so digits beyond this depend on summation order.
GAP_DECIMALS = 10
_CALIBRATION_GAP_SQL = "observed_positive_rate - average_predicted_probability"


def calibration_bins(
    scored: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    bins: int = 10,
    has_copies: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``CALIBRATION_BIN_COLUMNS`` and ``brier_score`` for each equal-count bin.

    Bins are numbered in ascending score order. The gap is observed minus predicted, so a positive
    gap means that risk is underestimated.
    """
    order = ascending_risk_order(id_column)
    bin_rule = equal_count_band_rule(bins)
    totals = band_totals(
        scored, id_column, by, order, bin_rule, has_copies, sample_from, bins
    )
    gap = F.round(F.expr(_CALIBRATION_GAP_SQL), GAP_DECIMALS)
    return totals.select(
        *by,
        F.expr("segment AS calibration_bin"),
        F.expr("rows AS record_count"),
        F.expr("scores / rows AS average_predicted_probability"),
        F.expr("positives / rows AS observed_positive_rate"),
        F.expr("squared_errors / rows AS brier_score"),
    ).withColumns({"calibration_gap": gap, "absolute_calibration_gap": F.abs(gap)})


def summarise_calibration(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group's bins into overall metrics and a row-weighted mean absolute gap."""

    def weighted_mean(expression: str) -> Column:
        return F.expr(f"sum({expression} * record_count) / sum(record_count)")

    calibration_error = F.round(
        weighted_mean(f"abs({_CALIBRATION_GAP_SQL})"), GAP_DECIMALS
    )
    return bins.groupBy(*by).agg(
        F.sum("record_count").alias("row_count"),
        weighted_mean("observed_positive_rate").alias("target_prevalence"),
        weighted_mean("average_predicted_probability").alias(
            "average_predicted_probability"
        ),
        weighted_mean("brier_score").alias("brier_score"),
        calibration_error.alias("weighted_absolute_calibration_error"),
        F.count("*").alias("bin_count"),
    )
