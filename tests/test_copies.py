"""Tests that bitmap-based id counts match exact distinct row counts."""

import pytest
from pyspark.sql import functions as F

from riskscope.operators.copies import distinct_counts
from riskscope.sources.local import local_frame

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1]


@pytest.mark.parametrize("kind, convert", [("long", int), ("string", str)])
def test_duplicates_are_counted_once(spark, kind, convert):
    ids = [*BOUNDARY_IDS, *range(1000, 1200)]
    raw_ids = [*ids, *BOUNDARY_IDS, *[63] * 100]
    rows = [
        (convert(row_id), "even" if row_id % 2 == 0 else None) for row_id in raw_ids
    ]
    df = local_frame(spark, rows, f"id {kind}, parity string").repartition(5)

    totals_df = (
        distinct_counts(df, ["parity"], "id")
        .groupBy("parity")
        .sum("rows", "deliveries")
    )
    assert {parity: counts for parity, *counts in totals_df.collect()} == {
        parity: [
            sum(n % 2 == remainder for n in ids),
            sum(n % 2 == remainder for n in raw_ids),
        ]
        for remainder, parity in enumerate(["even", None])
    }


def test_consecutive_ids_share_a_bitmap_row(spark):
    bitmaps_df = distinct_counts(spark.range(6400), [], "id")
    assert tuple(bitmaps_df.agg(F.count("*"), F.sum("rows")).first()) == (100, 6400)
