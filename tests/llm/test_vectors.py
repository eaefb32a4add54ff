"""Tests for nearest-neighbour search and embedding deduplication, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from riskscope.llm import neighbours, router
from riskscope.llm.embedding_dedup import CosineMeasure, find_near_duplicates
from riskscope.llm.quantiser import fit_quantiser, learn_rotation
from riskscope.llm.support.vectors import normalise_rows
from riskscope.sources.local import local_frame
from tests.llm import brute_force
from tests.llm.support import collect_sorted_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"
WIDTH = 16
NON_FINITE_VECTORS = [
    [1.0] * (WIDTH - 1) + [value] for value in (None, math.nan, -math.inf)
]
INVALID_VECTORS = [None, [], [0.0] * WIDTH, *NON_FINITE_VECTORS]


def make_clustered_vectors(count: int, cluster_std: float, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, WIDTH))
    return centres[np.arange(count) % 25] + rng.normal(0, cluster_std, (count, WIDTH))


def vector_frame(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, SCHEMA), "vector", "partition", "rank", "kept"
    )


@pytest.fixture(scope="module")
def searched(spark) -> tuple:
    """Return the index, queries and ground truth for vectors of which a third are identical."""
    vectors = [
        *INVALID_VECTORS,
        *make_clustered_vectors(800, 0.6).tolist(),
        *[[0.5] * WIDTH] * 400,
        [1e30] * WIDTH,
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    df = vector_frame(
        spark, [*rows, *rows[::9], (None, [1.0] * WIDTH, 1), (-10, [1.0], 1)]
    )
    ground_truth = brute_force.nearest_neighbours(
        [row[:2] for row in rows], [*range(6), *range(0, 1300, 10)], 10
    )
    return (
        neighbours.build_index(df),
        df.where("vec_id % 10 = 0 OR vec_id < 6"),
        ground_truth,
    )


def test_calibrated_search_meets_target_recall_with_few_probes(searched):
    index, queries_df, ground_truth = searched
    calibration = neighbours.calibrate(index, queries_df, recall=0.95)
    actual = collect_sorted_rows(
        neighbours.search(index, queries_df, calibration.probes)
    )
    hits = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in ground_truth
    }

    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert len(hits) / len(ground_truth) >= calibration.recall >= 0.95
    assert calibration.probes <= len(index.sizes) / 4


def test_exhaustive_tiled_search_is_exact_and_breaks_ties_by_lowest_id(searched):
    index, queries_df, ground_truth = searched
    actual = collect_sorted_rows(
        neighbours.search(index, queries_df, len(index.sizes), tile_numbers=90 * WIDTH)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in ground_truth]
    assert [row[3] for row in actual] == approx(
        [row[3] for row in ground_truth], rel=1e-14
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(vec_id, [1.0, float(vec_id**2)], 0) for vec_id in range(count)]
    df = vector_frame(spark, rows)
    index = neighbours.build_index(df, partitions=3)
    assert neighbours.calibrate(index, df).recall >= 0.96
    expected = brute_force.nearest_neighbours(
        [row[:2] for row in rows], range(count), 10
    )
    assert collect_sorted_rows(neighbours.search(index, df, probes=1)) == expected


def test_partitions_are_balanced_and_cut_few_edges():
    points = make_clustered_vectors(1000, 0.6)
    graph = router.build_knn_graph(points, 11)
    partition_ids = router.balanced_partition(
        points, graph, 5, np.random.default_rng(0)
    )
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 221
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


@pytest.mark.parametrize("tile_items", [768, 25])
def test_near_duplicates_match_brute_force(spark, tile_items):
    cluster = 1 + np.random.default_rng(1).normal(0, 0.13, (150, WIDTH))
    arc = [
        [math.cos(step / 6), math.sin(step / 6), *[0.0] * (WIDTH - 2)]
        for step in range(20)
    ]
    scaled = [[scale] * WIDTH for scale in (1e-200, 3.0, 1e200)]
    labelled = [
        (v, [0, 1, None][n % 3])
        for n, v in enumerate(make_clustered_vectors(300, 0.13).tolist())
    ]
    labelled += [
        (v, 0)
        for v in [
            *INVALID_VECTORS * 2,
            *cluster.tolist(),
            *arc,
            *scaled,
            *[arc[3]] * 200,
        ]
    ]
    rows = [(7 * i % 1009 - 5, *pair) for i, pair in enumerate(labelled)]
    rows += rows[:10]

    df = vector_frame(spark, [*rows, (None, arc[0], 0)])
    result_df = find_near_duplicates(df, within="label", tile_items=tile_items)
    expected = brute_force.cosine_links(rows, 0.98)
    assert collect_sorted_rows(result_df) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_central_vectors_link_pairwise_and_zero_mean_sample_selects_none():
    cluster = 1 + np.random.default_rng(4).normal(0, 0.1, (400, 2))
    payloads = pa.chunked_array([[row.tobytes() for row in cluster]])
    central = normalise_rows(
        cluster[CosineMeasure(0.98, 2).central(payloads, payloads[:50])]
    )
    assert 250 < len(central) < 400 and 0.98 <= (central @ central.T).min() < 0.982

    zero_mean_sample = pa.chunked_array(
        [[cluster[0].tobytes(), (-cluster[0]).tobytes()]]
    )
    assert not CosineMeasure(0.98, 2).central(payloads, zero_mean_sample).any()


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0, 2.0], [1.0]]])
def test_keeps_all_rows_when_no_vectors_are_comparable(spark, vectors):
    result_df = find_near_duplicates(
        vector_frame(spark, [(*row, 0) for row in enumerate(vectors)])
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(vectors))
    ]


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, WIDTH)) * np.geomspace(5, 0.1, WIDTH)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == approx(np.eye(WIDTH), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()

    unit_vectors = normalise_rows(points + 1)
    bit_means = (
        fit_quantiser(unit_vectors, 8, 0.98, 0.999).bits(unit_vectors).mean(axis=0)
    )
    assert 0.35 < bit_means.min() and bit_means.max() < 0.65
