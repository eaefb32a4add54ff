"""Tests for equal-frequency bands and the lift and calibration tables built on them."""

import pytest
from pytest import approx

from riskscope.errors import SettingsError
from riskscope.operators import bands, calibration, lift, metrics
from tests.support import column, records, scored_frame

# An example holdout set of 507 rows, as groups of (row count, positives, score).
HOLDOUT = [
    (26, 5, 0.355),
    (25, 5, 0.207),
    (51, 7, 0.158),
    (16, 2, 0.130),
    (35, 5, 0.117),
    (50, 3, 0.100),
    (51, 5, 0.086),
    (51, 3, 0.073),
    (50, 5, 0.063),
    (51, 4, 0.053),
    (51, 4, 0.043),
    (50, 2, 0.030),
]


@pytest.fixture
def holdout(spark):
    rows = [
        (int(n < positives), score)
        for count, positives, score in HOLDOUT
        for n in range(count)
    ]
    return scored_frame(spark, *zip(*rows, strict=True))


def test_holdout_deciles(holdout):
    deciles = records(lift.risk_bands(holdout, "id"), "risk_band")
    assert [band["record_count"] for band in deciles] == [
        51,
        51,
        51,
        50,
        51,
        51,
        50,
        51,
        51,
        50,
    ]
    assert [band["positive_cases"] for band in deciles] == [
        10,
        7,
        7,
        3,
        5,
        3,
        5,
        4,
        4,
        2,
    ]
    assert [band["cumulative_lift"] for band in deciles[:2]] == approx([1.988235, 1.69])
    last = deciles[-1]
    assert (last["cumulative_record_count"], last["cumulative_capture_rate"]) == (
        507,
        1,
    )


def test_holdout_top_risk_groups_and_confusion_matrix(holdout):
    groups = records(lift.top_risk_groups(holdout, "id"), "requested_top_percentage")
    assert [group["record_count"] for group in groups] == [26, 51, 102]
    assert [group["positive_capture_rate"] for group in groups] == approx(
        [0.1, 0.2, 0.34]
    )
    assert [group["lift"] for group in groups] == approx([1.95, 1.988235, 1.69])

    row = metrics.threshold_metrics(holdout, 0.125).first()
    assert (row.true_positive, row.false_positive, row.false_negative) == (19, 99, 31)
    assert (row.precision, row.recall, row.f1) == approx(
        (0.161017, 0.38, 0.22619), abs=1e-6
    )


@pytest.mark.parametrize(
    "rows, count, expected",
    [(10, 4, [1, 1, 1, 2, 2, 3, 3, 3, 4, 4]), (3, 10, [1, 2, 3])],
)
def test_bands_break_ties_by_id_and_spread_remainder_rows(spark, rows, count, expected):
    banded_df = bands.with_bands(
        scored_frame(spark, [0] * rows, [0.5] * rows), "id", bands=count
    )
    actual = records(banded_df, "id")
    assert [row["risk_band"] for row in actual] == expected
    assert [row["calibration_bin"] for row in actual] == expected


def test_top_group_size_rounds_up_in_double_precision(spark):
    scored_df = scored_frame(spark, [0] * 100, [n / 100 for n in range(100)])
    groups_df = lift.top_risk_groups(
        scored_df, "id", fractions=[0.0001, 0.005, 0.07, 1]
    )
    assert column(groups_df, "record_count") == [1, 1, 8, 100]


def test_lift_is_zero_without_positives(spark):
    scored_df = scored_frame(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    assert column(lift.risk_bands(scored_df, "id"), "cumulative_lift") == [0, 0, 0]
    assert column(lift.top_risk_groups(scored_df, "id"), "lift") == [0, 0, 0]


def test_calibration_gaps_are_weighted_by_bin_size(spark):
    scored_df = scored_frame(spark, [0, 0, 1, 1, 1], [0.1, 0.2, 0.3, 0.6, 0.8])
    bins_df = calibration.calibration_bins(scored_df, "id", bins=2)
    assert column(bins_df, "calibration_gap", "calibration_bin") == approx(
        [1 / 3 - 0.2, 0.3]
    )
    summary = calibration.summarise_calibration(bins_df).first()
    assert (summary.row_count, summary.bin_count) == (5, 2)
    assert summary.weighted_absolute_calibration_error == approx(0.2)
    assert summary.brier_score == approx((0.01 + 0.04 + 0.49 + 0.16 + 0.04) / 5)


def test_rejects_invalid_band_counts_and_fractions(holdout):
    for count in (1, 2.5):
        with pytest.raises(SettingsError, match="at least 2"):
            lift.risk_bands(holdout, "id", bands=count)
    for fraction in (0, 1.5):
        with pytest.raises(SettingsError, match="above 0"):
            lift.top_risk_groups(holdout, "id", fractions=[fraction])
