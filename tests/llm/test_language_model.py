"""Tests that automaton-based scoring matches the recursive definition of the backoff model."""

import random

import numpy as np
import pytest
from pytest import approx

from riskscope.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_random_ids,
    random_words,
    collect_sorted_rows,
    text_frame,
    with_conflicting_columns,
)


def make_phrase_texts(seed: int, count: int) -> list[str]:
    """Generate texts that mix a few fixed phrases with rare words, so that context matters."""
    rng = random.Random(seed)
    phrases = [random_words(random.Random(n), 5) for n in range(12)]
    texts = [
        [rng.choice([*phrases, random_words(rng, 2)]) for _ in range(n % 40)]
        for n in range(count)
    ]
    return [" ".join(word for phrase in text for word in phrase) for text in texts]


@pytest.mark.parametrize(
    "order, waves, block_bytes", [(1, 1, 1 << 30), (3, 2, 25_000), (4, 1, 1 << 30)]
)
def test_scores_match_reference_model(spark, order, waves, block_bytes):
    train_rows = with_random_ids(
        [*make_phrase_texts(1, 80), *EDGE_CASE_TEXTS[:8] * 2, *["of the " * 30] * 40]
    )
    rows = with_random_ids(
        [
            *make_phrase_texts(2, 60),
            *EDGE_CASE_TEXTS,
            " ".join(make_phrase_texts(3, 300)),
        ]
    )
    rows += rows[:5]
    model = train_language_model(
        with_conflicting_columns(text_frame(spark, train_rows)), order, "text", 200_000
    )
    df = with_conflicting_columns(text_frame(spark, rows))
    scored_df = score_texts(df, model, waves=waves, block_bytes=block_bytes)

    reference = brute_force.BackoffModel([text for _, text in train_rows], order)
    assert (model.tokens, model.types) == (
        reference.totals[()],
        reference.followers[()],
    )
    actual = collect_sorted_rows(scored_df)
    expected = sorted((n, *reference.score(text)) for n, text in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array(actual)[:, 3:] == approx(np.array(expected)[:, 3:], rel=1e-10)


def test_reference_probabilities_sum_to_one():
    reference = brute_force.BackoffModel(make_phrase_texts(1, 80), 3)
    vocabulary = [word for history, word in reference.counts if not history]
    for history in [*list(reference.totals)[:30], ("never", "seen")]:
        assert sum(
            reference.probability(history, word) for word in [*vocabulary, "?"]
        ) == approx(1)


def test_reloaded_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    train_language_model(
        text_frame(spark, with_random_ids(make_phrase_texts(1, 80)))
    ).save(str(tmp_path))
    words = make_phrase_texts(2, 40)[-1].split()
    rows = [
        (None, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored_df = score_texts(
        text_frame(spark, rows), LanguageModel.load(spark, str(tmp_path)), waves=1
    )
    original, shuffled = scored_df.orderBy("doc_id").collect()
    assert original.base_score == approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(text_frame(spark, []))
    scored_df = score_texts(text_frame(spark, [(1, "a b")]), model, waves=1)
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0, 0)]
    assert score_texts(text_frame(spark, []), model, waves=1).isEmpty()
