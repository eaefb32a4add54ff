"""Test BPE encoding and decoding against ``tokenizers`` on typical and adversarial text."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscope.errors import SettingsError
from riskscope.llm import bpe
from riskscope.llm.pair_index import Merges
from riskscope.llm.support.arrays import Ragged
from riskscope.sources.local import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    both_tokenizers,
    random_words,
    collect_sorted_rows,
    text_frame,
    with_conflicting_columns,
)

VOCABULARIES = ["byte_bpe_50k", "word_bpe_49k"]
FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0\u2028\u3000\u200b'<|>!.aAsİΣß5²\u0301\0中\U0001f600\u0558€¿",
    *("  ", "\n\n", "'s", "'LL", "</w>", " the"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer, reference = both_tokenizers(name)
    expected = [
        enc.ids for enc in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = tokenizer.encode(pa.array(texts, pa.string())).to_list()
    assert actual.to_pylist() == expected
    assert tokenizer.decode(actual).to_pylist() == reference.decode_batch(
        expected, False
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_on_edge_case_fragments_and_long_repeats(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6000)]
    repeats = [
        symbol * count
        for symbol in ("a", "!", " ", "ab", "0")
        for count in (3, 8, 33, 5001)
    ]
    assert_matches_reference_tokenizer(
        name, [*texts, *repeats, " ".join(random_words(rng, 5000))]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_across_unicode_ranges(name):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 97),
        *range(0xE000, 0x34000, 7),
    ]
    assert_matches_reference_tokenizer(
        name, [f"a{chr(cp)}. {chr(cp)}" for cp in code_points]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=30, database=None)
@given(st.lists(st.lists(st.integers(0, 51_000)), min_size=1))
def test_decode_matches_reference_for_arbitrary_ids(name, token_ids):
    tokenizer, reference = both_tokenizers(name)
    actual = tokenizer.decode(pa.array(token_ids, pa.list_(pa.int64())))
    assert actual.to_pylist() == reference.decode_batch(token_ids, False)


def test_merges_apply_by_lowest_rank_then_left_to_right():
    merges = Merges(np.array([[1, 1, 3], [0, 1, 4], [3, 1, 5]]))
    words = Ragged.of_lengths(
        np.array([0, 1, 1, 1, 1, 1, 1, 1, 0, 1]), np.array([3, 5, 1, 1])
    )
    assert merges.apply(words).to_list().to_pylist() == [[0, 3], [3, 5], [0], [1]]


def test_encode_decode_round_trip_is_lossless(spark):
    tokenizer, reference = both_tokenizers("byte_bpe_50k")
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    encoded = bpe.encode(
        with_conflicting_columns(text_frame(spark, rows), "token_ids", "decoded"),
        tokenizer,
    )
    expected = sorted(
        (doc_id, reference.encode(text or "").ids, text or "") for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            bpe.decode(encoded, tokenizer), "doc_id", "token_ids", "decoded"
        )
        == expected
    )


def test_handles_nulls_unknown_ids_and_empty_input(spark):
    tokenizer, _ = both_tokenizers("byte_bpe_50k")
    ids = local_frame(
        spark, [(None,), ([None, -1, 0, 2**40],)], "token_ids array<long>"
    )
    assert collect_sorted_rows(bpe.decode(ids, tokenizer), "decoded") == [("",), ("!",)]
    assert bpe.encode(text_frame(spark, []), tokenizer, decoded=True).isEmpty()
    encoded_nulls = bpe.encode(
        text_frame(spark, [(None, None)]), tokenizer, decoded=True
    )
    assert collect_sorted_rows(encoded_nulls) == [(None, None, [], "")]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_components(tmp_path, part):
    config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(json.dumps(config | {part: {"type": "Strip"}}))
    with pytest.raises(SettingsError, match="not supported"):
        bpe.Tokenizer(tmp_path / "other.json")
