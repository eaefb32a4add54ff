"""Tests that anchor-and-extend substring deduplication matches a brute-force scan of every window."""

import random

import pytest

from riskscope.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_words,
    with_random_ids,
    random_words,
    text_frame,
    with_conflicting_columns,
)


def corpus() -> list[tuple]:
    """Build shared spans of varying length and offset, boilerplate, repeated words and duplicates."""
    rng = random.Random(8)
    source = random_words(rng, 400)
    boilerplate = random_words(rng, 55)
    long_doc = random_words(rng, 30_000)
    texts = [
        source,
        long_doc,
        mutate_words(rng, long_doc, 200),
        ["ha"] * 40,
        ["ha"] * 13,
        ["ha"] * 12,
    ]
    for length in range(5, 30):
        for offset in range(7):
            start = rng.randrange(300)
            texts.append(
                random_words(rng, offset)
                + source[start : start + length]
                + random_words(rng, 3)
            )
    texts += [
        random_words(rng, rng.randrange(9)) + boilerplate + random_words(rng, 4)
        for _ in range(120)
    ]
    texts += [rng.choices("ab", k=60) for _ in range(40)]
    joined_texts = [
        "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)
        for words in texts
    ]
    return with_random_ids([*joined_texts, *EDGE_CASE_TEXTS * 2])


@pytest.mark.parametrize(
    "window, batch_bytes", [(13, 60_000), (13, 1 << 30), (8, 99_000), (1, 99_000)]
)
def test_retained_words_match_brute_force(spark, window, batch_bytes):
    rows = corpus()
    rows += rows[:9]
    actual = remove_repeats(
        text_frame(spark, rows), window, batch_bytes=batch_bytes
    ).collect()

    words_by_id = {doc_id: brute_force.words(text) for doc_id, text in rows}
    expected = sorted(
        zip(
            [doc_id for doc_id, _ in rows],
            brute_force.remove_duplicate_spans(rows, window),
        )
    )
    assert (
        sorted((row.doc_id, brute_force.words(row.text)) for row in actual) == expected
    )
    for row in actual:
        assert row.n_words == len(words_by_id[row.doc_id])
        assert row.n_removed == row.n_words - len(brute_force.words(row.text))
        removed_positions = set()
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= window
            source_span = words_by_id[source_id][source_start : source_start + length]
            assert words_by_id[row.doc_id][start : start + length] == source_span
            removed_positions.update(range(start, start + length))
        assert len(removed_positions) == row.n_removed


def test_removes_entire_duplicate_span_and_preserves_other_content(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, f"first {passage}"),
        (2, f" a\n\nb  {passage} c\td "),
        (3, None),
        (None, passage),
    ]
    df = with_conflicting_columns(text_frame(spark, rows), "n_removed")
    deduplicated_df = remove_repeats(df)
    rows_by_id = {row.doc_id: row for row in deduplicated_df.collect()}

    assert deduplicated_df.columns == [
        *df.columns[:-1],
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3, None)] == [
        rows[0][1],
        " a\n\nb  c\td ",
        None,
        "",
    ]
    assert [tuple(repeat) for repeat in rows_by_id[2].repeats] == [(2, 60, 1, 1)]
    assert {row["a.b`c"] for row in rows_by_id.values()} == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_has_no_duplicate_spans(spark, rows):
    actual = remove_repeats(text_frame(spark, rows)).collect()
    assert list(map(tuple, actual)) == [(*row, 0, 0, []) for row in rows]
