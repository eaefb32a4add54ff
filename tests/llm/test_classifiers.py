"""Tests for language identification and quality scoring, evaluated on held-out data."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import SizeError
from riskscope.llm.language_id import (
    codewords,
    identify_languages,
    train_language_codes,
)
from riskscope.llm.quality import score_quality, train_quality_model
from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.ftrl import FtrlConfig, SparseRows
from riskscope.sources.local import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    random_words,
    collect_sorted_rows,
    text_frame,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_language_rows(seed: int, count: int) -> list[tuple]:
    """Generate language-labelled rows with one majority class."""
    rng = random.Random(seed)
    languages = [*SYLLABLES, *["west"] * 4]
    labels = [(doc_id, languages[doc_id % 8]) for doc_id in range(count)]
    return [
        (n, " ".join(random_words(rng, rng.randint(4, 40), lang)), lang)
        for n, lang in labels
    ]


def make_quality_rows(seed: int, count: int) -> list[tuple]:
    """Generate labelled prose and synthetic low-quality text: menus, all caps and repeated words."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = random_words(rng, rng.randint(15, 80), rng.choice(["north", "west"]))
        low_quality = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:4] * 9)),
        ]
        variants = [(text, 0) for text in low_quality] + [(" ".join(words), 1)] * 5
        rows.append((doc_id, *variants[doc_id % 8]))
    return rows


@pytest.fixture(scope="module")
def codes(spark):
    invalid_rows = [(-1, None, "lost"), (-2, "123", "lost"), (None, "thing", None)]
    train_df = local_frame(
        spark, make_language_rows(1, 240) + invalid_rows, LABELLED_SCHEMA
    )
    return train_language_codes(with_conflicting_columns(train_df))


def test_identifies_languages_of_held_out_texts(spark, codes):
    predictions = identify_languages(
        local_frame(spark, make_language_rows(2, 200), LABELLED_SCHEMA), codes
    ).collect()
    assert codes.languages == tuple(sorted(SYLLABLES))
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert not any(row.ambiguous for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, codes
):
    rng = random.Random(3)
    long_text = " ".join(
        random_words(rng, 3_000, "north") + random_words(rng, 150_000, "east")
    )
    df = with_conflicting_columns(
        text_frame(spark, enumerate([*EDGE_CASE_TEXTS, long_text])), "lang_pred"
    )
    predictions = identify_languages(df, codes).orderBy("doc_id").collect()
    undetermined = [
        (row.doc_id, row.score, row.ambiguous)
        for row in predictions
        if row.lang_pred == "und"
    ]
    assert undetermined == [(doc_id, 0, True) for doc_id in (0, 1, 2, 7)]
    assert predictions[-1].lang_pred == "east"


def test_corrects_single_bit_errors_and_flags_ties_as_ambiguous(spark, codes):
    for lang_index, codeword in enumerate(codes.codewords):
        margins = 3.0 * (2 * codeword - 1) * (1 - 2 * np.eye(len(codeword)))
        assert (codes.decode(margins).argmax(axis=1) == lang_index).all()
    zero_weight_model = replace(codes, weights=np.zeros_like(codes.weights))
    [row] = identify_languages(
        text_frame(spark, [(1, "thing")]), zero_weight_model
    ).collect()
    assert (row.score, row.ambiguous) == (approx(0.25), True)


@pytest.mark.parametrize(
    "count, distance", [(2, 1), (3, 2), (4, 4), (5, 8), (6, 12), (40, 15)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    code_matrix = codewords(count)
    assert (
        min((left != right).sum() for left, right in combinations(code_matrix, 2))
        >= distance
    )
    assert 0 < code_matrix.sum(axis=0).min() and code_matrix.sum(axis=0).max() < count


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0)), ([(1, "ed", "west")] * 2, ("west", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, verdict):
    model = train_language_codes(local_frame(spark, rows, LABELLED_SCHEMA))
    result_df = identify_languages(text_frame(spark, [(1, "any")]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [verdict]
    assert identify_languages(text_frame(spark, []), model).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(SizeError):
        train_language_codes(
            local_frame(spark, make_language_rows(1, 8), LABELLED_SCHEMA),
            max_languages=3,
        )


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=2, passes=1)
    states = np.zeros((1, 2, 3))
    rows = SparseRows(
        Ragged(np.array([0, 2, 0]), np.array([0, 2, 3])), np.array([1, 0.1, 1])
    )
    ftrl.update(states, rows, np.array([[1], [0]]))

    weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2)
    gradient = 1 / (1 + np.exp(-weight))
    squared_gradient_sum = 0.25 + gradient**2
    z = -0.5 + gradient - (squared_gradient_sum**0.5 - 0.5) / 0.5 * weight
    assert states[0] == approx(
        np.array([[z, 0, -0.05], [squared_gradient_sum, 0, 0.0025]])
    )
    assert ftrl.weights(*states[0])[1:].tolist() == [0, 0]


def test_quality_model_is_deterministic_and_classifies_held_out_texts(spark):
    rows = [
        *make_quality_rows(1, 400),
        (-1, None, 0),
        (-2, "unjudged", None),
        (-3, "odd", 7),
        (None, "x", 1),
    ]
    train_df = with_conflicting_columns(
        local_frame(spark, rows, "doc_id long, text string, quality int")
    )
    options = {"max_examples": 300, "ftrl": FtrlConfig(block_bytes=40_000)}
    model = train_quality_model(train_df, train_df, **options)
    duplicated_df = train_df.union(train_df).repartition(3)
    assert np.array_equal(
        train_quality_model(duplicated_df, duplicated_df, **options).weights,
        model.weights,
    )

    held_out_df = local_frame(
        spark, make_quality_rows(2, 200), "doc_id long, text string, quality int"
    )
    predictions = score_quality(
        with_conflicting_columns(held_out_df, "predicted"), model
    ).collect()
    assert all(
        row.predicted == row.quality == (row.score >= 0.5) for row in predictions
    )

    edge_case_df = score_quality(text_frame(spark, enumerate(EDGE_CASE_TEXTS)), model)
    scores = dict(collect_sorted_rows(edge_case_df, "doc_id", "score"))
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= s <= 1 for s in scores.values()
    )


def test_quality_model_without_labels_scores_one_half_and_predicts_positive(spark):
    documents_df = text_frame(spark, [(1, "some text"), (1, "some text")])
    model = train_quality_model(
        documents_df, local_frame(spark, [], "doc_id long, quality int")
    )
    assert (
        collect_sorted_rows(score_quality(documents_df, model), "score", "predicted")
        == [(0.5, 1)] * 2
    )
    assert score_quality(text_frame(spark, []), model).isEmpty()
