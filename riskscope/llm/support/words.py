"""Tokenise batches of text, and hash words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskscope.llm.support.arrays import GOLDEN_RATIO_64, Ragged, mix64, concat_ranges

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Appended to every text, so that words never span texts and can be read eight bytes at a time.
PADDING = b" " * 8


@dataclass(frozen=True)
class Words:
    """A tokenised batch: word byte offsets into the padded ``text``, and word hashes per text."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def padded_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return each text's UTF-8 bytes followed by ``PADDING``, treating nulls as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    return Ragged.of_binary(pc.binary_join_element_wise(texts, PADDING, b""))


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace. If ``lower`` is set, lowercase A-Z before hashing."""
    text = padded_bytes(texts)
    data = text.values
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    if lower:
        data = data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    hashes = Ragged(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, text.bounds)
    )
    return Words(text, starts, ends, hashes)


def window_starts(words: Ragged, size: int) -> Ragged:
    """Return the batch-wide start index of each n-gram of ``size`` words, grouped by text."""
    counts = np.maximum(words.lengths - size + 1, 0)
    return Ragged.of_lengths(concat_ranges(words.bounds[:-1], counts), counts)


def window_hashes(
    words: Ragged, size: int, multiplier: np.uint64 = GOLDEN_RATIO_64
) -> Ragged:
    """Hash each text's n-grams of ``size`` words. Each odd multiplier gives a different hash."""
    starts = window_starts(words, size)
    num_windows = max(len(words.values) - size + 1, 0)
    rolling_hashes = words.values[:num_windows].copy()
    for offset in range(1, size):
        rolling_hashes *= multiplier
        rolling_hashes += words.values[offset : offset + num_windows]
    return Ragged(mix64(rolling_hashes[starts.values]), starts.bounds)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(u64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        u64_view[starts[word_idx] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)
