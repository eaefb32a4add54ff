"""Tests that the sketch-based Jaccard join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from riskscope.errors import SettingsError
from riskscope.llm.jaccard_join import Sketcher, jaccard_join
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_words,
    with_random_ids,
    random_words,
    collect_sorted_rows,
    text_frame,
    with_conflicting_columns,
)


def corpus() -> list[tuple]:
    """Build near-threshold clusters across size bands, boilerplate, a transitive chain and duplicates."""
    rng, texts = random.Random(5), []
    for size in (3, 6, 9, 14, 30, 190, 200, 290, 3000):
        original = random_words(rng, size)
        texts += [
            mutate_words(rng, original, rng.randint(0, 1 + size // 35))
            for _ in range(9)
        ]
        texts += [original[: size * percent // 100] for percent in (79, 82, 86, 90)]
    boilerplate = random_words(rng, 60)
    chain = random_words(rng, 200)
    texts += [boilerplate + random_words(rng, rng.randint(0, 25)) for _ in range(70)]
    texts += [chain[start : start + 100] for start in range(0, 100, 5)]
    return with_random_ids(
        [
            *map(" ".join, texts),
            *EDGE_CASE_TEXTS * 2,
            *["The Same  old\nline again"] * 120,
        ]
    )


@pytest.mark.parametrize(
    "words, threshold, layout",
    [
        (4, "0.85", {}),
        (5, "0.8", {"block_bytes": 30_000, "tile_items": 12}),
        (1, "0.5", {}),
    ],
)
def test_links_and_components_match_brute_force(spark, words, threshold, layout):
    rows = corpus()
    rows += rows[:15]
    df = with_conflicting_columns(
        text_frame(spark, [*rows, (None, "no id")]), "n_links", "component_id"
    )
    result_df = jaccard_join(df, words, float(threshold), **layout)
    assert result_df.columns == ["doc_id", "n_shingles", "n_links", "component_id"]
    assert collect_sorted_rows(result_df) == brute_force.jaccard_join(
        rows, words, threshold
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_with_outliers_match_brute_force(spark, count_links):
    rng, texts = random.Random(8), []
    base_words = random_words(rng, 190)
    for original in (base_words, base_words[:170] + random_words(rng, 20)):
        texts += [
            mutate_words(rng, original, rng.choice([1, 1, 1, 2, 4, 7]))
            for _ in range(160)
        ]
    rows = with_random_ids(map(" ".join, texts + texts[:40]))
    result_df = jaccard_join(
        text_frame(spark, rows), tile_items=40, count_links=count_links
    )
    expected = brute_force.jaccard_join(rows, 5, "0.8")
    assert collect_sorted_rows(result_df) == [
        row if count_links else (*row[:2], row[3]) for row in expected
    ]


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 1001)),
        (4, make_text("b", 850)),
    ]
    result_df = jaccard_join(text_frame(spark, rows), 4, 0.85)
    assert collect_sorted_rows(result_df) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 1001, 0, 3),
        (4, 850, 0, 4),
    ]


def test_differing_segments_never_outnumber_differing_shingles():
    rng = random.Random(2)
    sketcher = Sketcher(4, Fraction(17, 20))
    for _ in range(100):
        words = random_words(rng, 150)
        shingle_sets = sketcher.sets(
            pa.array([" ".join(words), " ".join(mutate_words(rng, words, 3))])
        )
        left_segments, right_segments = map(
            set, sketcher.sketches(shingle_sets).segments
        )
        assert len(left_segments - right_segments) <= len(
            set.symmetric_difference(*map(set, shingle_sets))
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert collect_sorted_rows(jaccard_join(text_frame(spark, rows))) == [
        (n, 0, 0, n) for n, _ in rows
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(SettingsError):
        jaccard_join(text_frame(spark, []), threshold=0)
