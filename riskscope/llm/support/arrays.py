"""NumPy utilities for ragged arrays, runs of equal keys and 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(
            values, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_binary(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """Read a string or binary column's bytes as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.bounds[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values with a boolean mask, keeping every row even if it becomes empty."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def joined(self, bounds: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive bounds into a single row."""
        return type(self)(self.values, self.bounds[bounds])

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.bounds * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and each group's start offset in that order."""
    order = np.argsort(keys)
    return order, run_bounds(keys[order])[:-1]


def find_indices(unique_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``unique_values``, or -1 if it is absent."""
    return pd.Index(unique_values).get_indexer(targets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so that any output bits can serve as a hash."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def build_bitsets(positions: Ragged, n_bits: int) -> np.ndarray:
    """Build a bitset of at least ``n_bits`` bits per row by toggling each listed position."""
    bitsets = np.zeros((len(positions), n_bits // 64 + 1), np.uint64)
    word, bit = np.divmod(positions.values.astype(np.int64), 64)
    masks = np.uint64(1) << bit.astype(np.uint64)
    np.bitwise_xor.at(
        bitsets.reshape(-1), positions.owners() * bitsets.shape[1] + word, masks
    )
    return bitsets


def count_bits(
    bitwise_op: np.ufunc, bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Return the popcount of ``bitwise_op`` applied to each pair of bitsets."""
    counts = np.empty(len(left), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitwise_op(bitsets[left[batch]], bitsets[right[batch]])
        ).sum(axis=1)
    return counts


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact intersection size of each pair of rows. A row's values must be distinct."""
    if len(sets.values) == 0 or len(left) == 0:
        return np.zeros(len(left), np.int64)
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    positions = Ragged(np.cumsum(is_shared)[inverse], sets.bounds).where(
        is_shared[inverse]
    )
    return count_bits(
        np.bitwise_and, build_bitsets(positions, is_shared.sum()), left, right
    )
