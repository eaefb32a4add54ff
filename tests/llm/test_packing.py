"""Tests that sequence packing stores every token once, leaves no gaps and minimises bin slack."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscope.errors import SettingsError
from riskscope.llm import packing
from riskscope.sources.local import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    both_tokenizers,
    random_words,
    collect_sorted_rows,
    text_frame,
    with_conflicting_columns,
)


def validate_and_group_sequences(chunks: list, capacity: int) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *starts, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == starts and end <= capacity
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimises_slack_given_longest_remaining_item(lengths):
    bins = packing.fill_bins(Counter(lengths), 20)
    assert sorted(sum(bins, [])) == sorted(lengths)
    for bin_index, bin_items in enumerate(bins):
        *others, longest = sorted(sum(bins[bin_index:], []))
        subset_sums = [
            longest + sum(subset)
            for size in range(10)
            for subset in combinations(others, size)
        ]
        assert sum(bin_items) == max(total for total in subset_sums if total <= 20)
    assert len(set(packing.pack_minimum_slack(np.array(lengths, int), 20)[0])) <= len(
        bins
    )


def test_finds_perfect_packing_missed_by_first_fit_decreasing():
    bins, _ = packing.pack_minimum_slack(np.array([4, 4, 3, 3, 3, 3] * 50), 10)
    assert len(set(bins)) == 100


def test_documents_round_trip_through_packed_sequences(spark):
    rng, (tokenizer, reference) = random.Random(6), both_tokenizers("byte_bpe_50k")
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *(" the" * count for count in (62, 63, 64, 127, 128))]
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(text_frame(spark, enumerate(texts))), tokenizer, 2, 64
    )
    packed_df = packing.pack_chunks(chunks_df, 64)
    chunks = packed_df.collect()
    sequences = packing.assemble_sequences(packed_df).collect()

    tokens = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4").tolist() for row in sequences
    }
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.length == 64 or chunk.piece == 0
        reconstructed[chunk.doc_id] += tokens[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert reconstructed == {
        n: [*reference.encode(text or "").ids, 2] for n, text in enumerate(texts)
    }
    assert len(chunks) == sum(-(-len(ids) // 64) for ids in reconstructed.values())
    offsets = {
        key: [c.offset for c in sequence]
        for key, sequence in validate_and_group_sequences(chunks, 64).items()
    }
    assert offsets == {row.sequence_id: row.offsets for row in sequences}


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (n % 2900 or None, rng.choice([17, rng.randint(1, 70)])) for n in range(3000)
    ]
    df = with_conflicting_columns(
        local_frame(spark, rows, "doc_id long, length long"), "offset", "pool"
    )
    packed_df, repacked_df = (
        packing.pack_chunks(input_df, 100, 1000) for input_df in (df, df.repartition(5))
    )
    chunks = packed_df.collect()

    assert Counter((chunk.doc_id, chunk.length) for chunk in chunks) == Counter(rows)
    assert (
        len(validate_and_group_sequences(chunks, 100))
        <= 1.03 * sum(length for _, length in rows) / 100
    )
    assert Counter(chunks) == Counter(repacked_df.collect())


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = packing.chunk_documents(
        text_frame(spark, []), both_tokenizers("byte_bpe_50k")[0], 2, 64
    )
    assert collect_sorted_rows(packing.pack_chunks(chunks_df, 64)) == []
    with pytest.raises(SettingsError, match="from 1 to 64"):
        packing.pack_chunks(local_frame(spark, [(65,), (None,)], "length long"), 64)
