"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle flips the sketch bit indexed by its hash. Shared shingles cancel, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference, which the
threshold bounds by some ``k`` for each set size. If both sketches are split into the same segments,
at most ``k`` segments differ, so by the pigeonhole principle any ``k + 1`` include a match.

1. Sets are banded by size, because the number of segments has to grow with ``k``. A set is also
   sketched for the band below if it can have matches there.
2. The sketch is 2**64 bits wide and very sparse, so a segment is stored as the XOR of the
   positions of its set bits. Equal segments are joined and counted across the corpus.
3. Each set uses only its ``k + 1`` rarest segments as join keys (prefix filtering), so boilerplate
   does not generate candidates. For most sets these are all unique and no further work is needed.
4. Candidates are filtered by the Hamming distance of their sketches folded to a few machine words,
   and the remaining pairs are verified on their full sets.

No step introduces false negatives. Shingles are identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.support import arrays, links, tasks
from riskscope.llm.support.arrays import GOLDEN_RATIO_64, Ragged
from riskscope.llm.support.packets import PACKET_SCHEMA, ShuffleGroups, unpack
from riskscope.llm.support.words import split_words, window_hashes
from riskscope.sources.storage import materialise, scratch_folder

# Small sets share one band with many segments, so that few of their shingles share a segment.
_FIRST_BAND_SIZE = 192


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = tasks.BLOCK_BYTES,
    tile_items: int = links.TILE_ITEMS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's id, ``n_shingles``, ``n_links`` (number of other rows linked directly) and
    ``component_id`` (the smallest id in its connected component). Words are split on ASCII
    whitespace and A-Z is lowercased. The threshold is inclusive. If ``count_links`` is false,
    ``n_links`` is omitted and the same components are found with fewer comparisons in large groups.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and
    are never linked. Long texts are not truncated. Each integer id must identify one text: repeated
    rows count as extra copies, and rows with a null id are dropped. Other columns are ignored.
    Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise SettingsError(
            "shingles need a word or more, and a threshold above 0 and up to 1"
        )
    sketcher = Sketcher(shingle_words, Fraction(threshold).limit_denominator(1_000_000))
    texts_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    ).where(F.col("id").isNotNull())

    with scratch_folder(documents.sparkSession, "jaccard") as scratch_dir:
        hashed_df = tasks.with_computed_columns(
            texts_df, F.col("text"), sketcher.describe, "n_shingles long, digest binary"
        )
        digests_df = materialise(hashed_df.drop("text"), scratch_dir)
        exact_groups_df = materialise(
            links.group_exact_duplicates(digests_df), scratch_dir
        )
        candidates_df = _find_candidates(
            texts_df, exact_groups_df, sketcher, block_bytes
        )
        linked_df = links.link_items(
            digests_df,
            exact_groups_df,
            candidates_df,
            sketcher,
            scratch_dir,
            tile_items,
            count_links,
        )
    return linked_df.withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches: each one's set index, segments and maximum differing segment count."""

    owners: np.ndarray
    segments: Ragged
    allowed: np.ndarray


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares shingle sets and their sketches in batches."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = split_words(texts, lower=True).hashes
        pad_lengths = np.maximum(self.shingle_words - words.lengths, 0) * (
            words.lengths > 0
        )
        padded_values = np.insert(
            words.values, np.repeat(words.bounds[1:], pad_lengths), 0
        )
        padded = Ragged.of_lengths(padded_values, words.lengths + pad_lengths)
        shingles = window_hashes(padded, self.shingle_words)
        for row in shingles:
            row.sort()
        return shingles.where(_is_run_start(shingles))

    def describe(self, texts: pa.Array) -> list:
        """Return the size and 128-bit digest of each shingle set. Empty sets get a null digest."""
        sets = self.sets(texts)
        hashes = np.stack([sets.values, arrays.mix64(sets.values)])
        sums = np.diff(
            np.cumulative_sum(hashes, axis=1, include_initial=True)[:, sets.bounds]
        ).T
        digests = [row.tobytes() for row in sums]
        return [
            pa.array(sets.lengths),
            pa.array(digests, pa.binary(), mask=sets.lengths == 0),
        ]

    def sketches(self, sets: Ragged) -> Sketches:
        """Sketch each non-empty set for every size band in which it must be compared."""
        num, denom = self.threshold.as_integer_ratio()
        diff_ratio = (denom - num) / num
        growth = max(1.5, denom / num)
        band_limits = np.ceil(
            _FIRST_BAND_SIZE * growth ** np.arange(math.log(2**24, growth) + 1)
        )
        non_empty = np.flatnonzero(sets.lengths)
        max_band = np.searchsorted(band_limits, sets.lengths[non_empty])
        min_band = np.searchsorted(
            band_limits, -(-sets.lengths[non_empty] * num // denom)
        )
        set_indices = np.repeat(non_empty, max_band - min_band + 1)
        band = arrays.concat_ranges(min_band, max_band - min_band + 1)

        # A pair is compared in the band of its smaller set, whose size bounds their difference.
        smaller_size = np.minimum(
            sets.lengths[set_indices], band_limits[band].astype(np.int64)
        )
        max_diff = smaller_size * (denom - num) // num
        n_segments = (
            band_limits[band] * diff_ratio * (1.1 + 2 * diff_ratio) + 1
        ).astype(np.uint64)

        bits = sets.take(set_indices)
        segment_ids = ((bits.values >> 32) * np.repeat(n_segments, bits.lengths)) >> 32
        segment_starts = np.flatnonzero(_is_run_start(Ragged(segment_ids, bits.bounds)))
        parities = np.bitwise_xor.reduceat(bits.values, segment_starts)
        counts = np.diff(np.searchsorted(segment_starts, bits.bounds))

        # Empty segments are common, so join on them only if all non-empty segments could differ.
        is_sparse = counts <= max_diff
        parities = np.insert(parities, np.cumsum(counts)[is_sparse], 0)
        parities += np.repeat(
            (band + 1).astype(np.uint64) * GOLDEN_RATIO_64, counts + is_sparse
        )
        return Sketches(
            set_indices,
            Ragged.of_lengths(arrays.mix64(parities), counts + is_sparse),
            max_diff,
        )

    def verify(
        self, payloads: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the set pairs that meet the similarity threshold."""
        num, denom = self.threshold.as_integer_ratio()
        sets = Ragged.of_binary(payloads, np.uint64)
        total_size = sets.lengths[left] + sets.lengths[right]
        max_diff = total_size * (denom - num) // (denom + num)

        width = 4 * int(max_diff.max()) + 63
        bitsets = arrays.build_bitsets(
            Ragged(sets.values % np.uint64(width), sets.bounds), width
        )
        is_match = arrays.count_bits(np.bitwise_xor, bitsets, left, right) <= max_diff
        overlap = arrays.intersection_sizes(sets, left[is_match], right[is_match])
        is_match[is_match] = total_size[is_match] - 2 * overlap <= max_diff[is_match]
        return is_match

    def central(self, payloads: pa.ChunkedArray, sample: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the sets within half the maximum distance of the sample's centre.

        The centre contains the shingles found in a majority of the sampled sets. By the triangle
        inequality for Jaccard distance, any two selected sets meet the threshold.
        """
        num, denom = self.threshold.as_integer_ratio()
        sets, sample_sets = (
            Ragged.of_binary(column, np.uint64) for column in (payloads, sample)
        )
        shingles, doc_freqs = np.unique(sample_sets.values, return_counts=True)
        centre = shingles[2 * doc_freqs > len(sample_sets)]
        overlap = sets.where(arrays.find_indices(centre, sets.values) >= 0).lengths
        return 2 * denom * overlap >= (denom + num) * (
            sets.lengths + len(centre) - overlap
        )


def _find_candidates(
    texts_df: DataFrame,
    exact_groups_df: DataFrame,
    sketcher: Sketcher,
    block_bytes: int,
) -> DataFrame:
    """Return the representative documents that share a rare segment, with their shingle sets.

    A segment's cell is the smallest id of the documents containing it, so the many segments shared
    by near-duplicates map to few cells. Segments are pre-aggregated per block to avoid hot keys in
    the global count.
    """
    groups = ShuffleGroups(
        tasks.choose_group_count(
            texts_df.sparkSession, tasks.estimate_text_bytes(texts_df), block_bytes
        )
    )
    block_id = tasks.hash_bucket(groups.count, "id")
    blocks = tasks.group_round_robin(texts_df, block_id)

    def count_segments(
        block_key: tuple, rows: pa.Table, representatives: pa.Table
    ) -> pa.Table:
        ids, row_indices, _ = np.intersect1d(
            rows["id"], representatives["id"], return_indices=True
        )
        sketches = sketcher.sketches(sketcher.sets(rows["text"].take(row_indices)))
        keys = groups.shorten(sketches.segments.values)
        order, starts = arrays.group(keys)
        doc_ids = np.repeat(ids[sketches.owners], sketches.segments.lengths)[order]
        return groups.send_short(
            keys[order[starts]],
            np.diff(starts, append=len(keys)),
            np.minimum.reduceat(doc_ids, starts),
            np.full(len(starts), block_key[0].as_py()),
        )

    def merge_counts(group_key: tuple, packets: pa.Table) -> pa.Table:
        keys, counts, min_ids, block_ids = unpack(packets, ["u8", "i8", "i8", "i8"])
        order, starts = arrays.group(keys)
        run_lengths = np.diff(starts, append=len(keys))
        counts = np.repeat(np.add.reduceat(counts[order], starts), run_lengths)
        min_ids = np.repeat(np.minimum.reduceat(min_ids[order], starts), run_lengths)
        is_shared = counts > 1
        keys = keys[order[is_shared]] << 32 | group_key[0].as_py()
        return groups.send(
            block_ids[order[is_shared]], keys, counts[is_shared], min_ids[is_shared]
        )

    def select_candidates(rows: pa.Table, packets: pa.Table) -> pa.Table:
        ids, row_indices = np.unique(rows["id"], return_index=True)
        sets = sketcher.sets(rows["text"].take(row_indices))
        shared_segments = unpack(packets, ["u8", "i8", "i8"])
        set_indices, cells = _rarest_cells(
            sketcher.sketches(sets), groups, *shared_segments
        )
        payloads = sets.take(set_indices).to_binary()
        return pa.table(
            {"id": ids[set_indices], "cells": cells.to_list(), "payload": payloads}
        )

    representatives = tasks.group_round_robin(exact_groups_df.select("id"), block_id)
    partial_counts_df = blocks.cogroup(representatives).applyInArrow(
        count_segments, PACKET_SCHEMA
    )
    global_counts_df = groups.gather(partial_counts_df).applyInArrow(
        merge_counts, PACKET_SCHEMA
    )
    candidates_df = blocks.cogroup(groups.gather(global_counts_df)).applyInArrow(
        select_candidates, "id long, cells array<long>, payload binary"
    )
    return candidates_df.join(exact_groups_df.select("id", "copies"), "id")


def _rarest_cells(
    sketches: Sketches,
    groups: ShuffleGroups,
    keys: np.ndarray,
    counts: np.ndarray,
    min_ids: np.ndarray,
) -> tuple[np.ndarray, Ragged]:
    """Return set indices and cells for shared segments in each sketch's ``allowed + 1`` rarest."""
    frequency_order = np.lexsort((keys, counts))
    ranks = arrays.find_indices(
        keys[frequency_order], groups.shorten(sketches.segments.values)
    )
    shared_ranks = Ragged(ranks, sketches.segments.bounds).where(ranks >= 0)
    n_unique = sketches.segments.lengths - shared_ranks.lengths
    prefix_lengths = np.clip(sketches.allowed + 1 - n_unique, 0, shared_ranks.lengths)
    sorted_ranks = (
        np.sort(shared_ranks.owners() << 32 | shared_ranks.values) & 0xFFFFFFFF
    )
    rarest = frequency_order[
        sorted_ranks[arrays.concat_ranges(shared_ranks.bounds[:-1], prefix_lengths)]
    ]

    cells, cell_indices = np.unique(min_ids[rarest], return_inverse=True)
    pairs = np.unique(np.repeat(sketches.owners, prefix_lengths) << 32 | cell_indices)
    bounds = arrays.run_bounds(pairs >> 32)
    return pairs[bounds[:-1]] >> 32, Ragged(cells[pairs & 0xFFFFFFFF], bounds)


def _is_run_start(rows: Ragged) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    is_start = np.ones(len(rows.values) + 1, bool)
    is_start[1:-1] = rows.values[1:] != rows.values[:-1]
    is_start[rows.bounds] = True
    return is_start[:-1]
