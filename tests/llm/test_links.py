"""Tests that a large near-duplicate cluster is linked exactly without an all-pairs comparison."""

import numpy as np
import pytest

from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.links import group_exact_duplicates, link_items
from riskscope.llm.support.tasks import ship_package
from riskscope.sources.local import local_frame
from tests.llm.support import collect_sorted_rows

TILE_ITEMS = 50


def counting_measure(comparison_count):
    """Return a measure that links numbers at most 1 apart and counts comparisons in an accumulator."""

    def decode_values(payloads) -> np.ndarray:
        return Ragged.of_binary(payloads, np.float64).values

    class AbsoluteDistanceMeasure:
        def verify(self, payloads, left, right):
            comparison_count.add(len(left))
            return (
                abs(decode_values(payloads)[left] - decode_values(payloads)[right]) <= 1
            )

        def central(self, payloads, sample):
            return abs(decode_values(payloads) - np.median(decode_values(sample))) < 0.5

    return AbsoluteDistanceMeasure()


@pytest.mark.parametrize(
    "width, count_links, pairs_per_item", [(0.5, True, 5), (4.0, False, 2 * TILE_ITEMS)]
)
def test_comparison_count_is_linear_in_cluster_size(
    spark, tmp_path, width, count_links, pairs_per_item
):
    ship_package(spark)
    chain, isolated_pair = [-0.9, -1.8], [50.0, 50.5]
    points = np.array(
        [*isolated_pair, *chain, *np.random.default_rng(0).uniform(0, width, 3000)]
    )
    rows = [
        (item_id, item_id, 1, [7, 9], point.tobytes())
        for item_id, point in enumerate(points)
    ]
    schema = "id long, digest long, copies long, cells array<long>, payload binary"
    df = local_frame(spark, rows, schema)
    comparison_count = spark.sparkContext.accumulator(0)
    items_df = df.select("id", "digest")
    candidates_df = df.drop("digest")

    link_args = str(tmp_path), TILE_ITEMS, count_links
    result_df = link_items(
        items_df,
        group_exact_duplicates(items_df),
        candidates_df,
        counting_measure(comparison_count),
        *link_args
    )

    assert collect_sorted_rows(result_df, "id", "component_id") == list(
        enumerate([0, 0, *[2] * 3002])
    )
    assert 0 < comparison_count.value <= pairs_per_item * len(points)
    assert ("n_links" in result_df.columns) == count_links
    if count_links:
        expected = (abs(points[:, None] - points) <= 1).sum(axis=1) - 1
        assert collect_sorted_rows(result_df, "id", "n_links") == list(
            enumerate(expected.tolist())
        )
