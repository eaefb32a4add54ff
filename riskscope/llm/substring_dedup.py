"""Substring deduplication against earlier documents, using fixed-block anchors.

1. **Index.** Each document is split into non-overlapping blocks (anchors) of half a window, so
   every window fully contains at least one anchor.
2. **Probe.** Every word n-gram of the block length is looked up in the index, which is
   hash-partitioned across the cluster. Hits are reported to both the anchor and the probe side.
3. **Extend.** Each hit is extended to every full window that contains it. These windows are
   matched by fingerprint rather than pairwise, so a passage in a million documents costs a million
   lookups. Matches that are consecutive in both documents are merged into maximal repeats.

Each document batch emits each distinct probe and window once, so common passages do not become
hot keys. Windows are routed by one hash and compared by a separate 64-bit hash, so the false
positive probability stays near 1e-13 per window at any corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.support import arrays, tasks
from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.packets import PACKET_SCHEMA, ShuffleGroups, unpack
from riskscope.llm.support.words import (
    PADDING,
    Words,
    split_words,
    window_hashes,
    window_starts,
)
from riskscope.sources.storage import unique_folder_path, materialise

_REPEATS_TYPE = "array<struct<start:long,length:long,source_id:long,source_start:long>>"
_OUTPUT_COLUMN_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "repeats": _REPEATS_TYPE,
}

# Any odd number other than the default multiplier works; this is the 64-bit FNV prime.
_ROUTING_MULTIPLIER = np.uint64(0x100000001B3)

# A probe's two lowest bits flag whether it is an anchor and whether it repeats within its batch.
_ANCHOR, _SEVERAL, _FLAG_BITS = 2, 1, 2


def remove_repeats(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_bytes: int = tasks.BLOCK_BYTES,
) -> DataFrame:
    """Remove spans of at least ``window`` words that also appear in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input
    rather than the deduplicated text. Returns the rows with their text deduplicated, plus
    ``n_words`` (before removal), ``n_removed`` and ``repeats``. Each repeat gives the ``start`` and
    ``length`` of a maximal span that matches a single earliest occurrence, at ``source_start`` in
    ``source_id``. Offsets and lengths are in words.

    Whitespace between retained words is preserved. Null, empty and short texts are unchanged, and
    long texts are not truncated. Rows with the same integer id are not deduplicated against each
    other, and null ids sort last. Other columns pass through, except that the added columns
    replace any of the same name. Empty input produces empty output.
    """
    if window < 1:
        raise SettingsError("a window needs a word or more")
    spark = documents.sparkSession
    tasks.ship_package(spark)
    passthrough = documents.drop(text_column, *_OUTPUT_COLUMN_TYPES)
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "id"
        ),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*map(tasks.quoted, passthrough.columns)).alias("others"),
    )
    groups = ShuffleGroups(
        tasks.choose_group_count(spark, tasks.estimate_text_bytes(texts), batch_bytes)
    )
    search = _RepeatSearch(window, groups)
    batches = tasks.group_round_robin(
        texts, tasks.hash_bucket(groups.count, "id", "text")
    )

    probes = batches.applyInArrow(
        lambda key, rows: search.probe(key[0].as_py(), rows), PACKET_SCHEMA
    )
    matched = groups.gather(probes).applyInArrow(
        lambda key, packets: search.match(key[0].as_py(), packets), PACKET_SCHEMA
    )
    hits = materialise(matched, unique_folder_path(spark, "anchor-hits"))
    extensions = batches.cogroup(groups.gather(hits)).applyInArrow(
        lambda key, rows, packets: search.extend(key[0].as_py(), rows, packets),
        PACKET_SCHEMA,
    )
    sources = groups.gather(extensions).applyInArrow(
        lambda packets: search.earliest(packets), PACKET_SCHEMA
    )

    output_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in _OUTPUT_COLUMN_TYPES.items()
    }
    deduplicated = batches.cogroup(groups.gather(sources)).applyInArrow(
        lambda rows, packets: search.cut(rows, packets),
        texts.drop("id").withColumns(output_columns).schema,
    )
    flattened = deduplicated.select(
        "others.*", F.col("text").alias(text_column), *_OUTPUT_COLUMN_TYPES
    )
    return flattened.select(
        *map(tasks.quoted, documents.drop(*_OUTPUT_COLUMN_TYPES).columns),
        *_OUTPUT_COLUMN_TYPES
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Stages of the duplicate search, alternating between document batches and key groups."""

    window: int
    groups: ShuffleGroups

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, batch_id: int, rows: pa.Table) -> pa.Table:
        """Emit each distinct block-length n-gram in a batch, with its anchor and repeat flags."""
        probes = self._probes(split_words(rows["text"]).hashes)
        is_anchor = arrays.concat_ranges(0, probes.lengths) % self.block == 0
        probes.values[is_anchor] |= _ANCHOR << 32
        keys = np.sort(probes.values << 32 | probes.values >> 32)
        bounds = arrays.run_bounds(keys >> _FLAG_BITS)
        keys = keys[bounds[1:] - 1] | (np.diff(bounds) > 1)
        return self.groups.send(
            keys >> 32, keys.astype(np.uint32), np.full(len(keys), batch_id)
        )

    def match(self, group_id: int, packets: pa.Table) -> pa.Table:
        """Send each batch its n-grams that occur more than once, at least once as an anchor."""
        flagged_keys, batch_ids = unpack(packets, ["u4", "u4"])
        sorted_keys = np.sort(flagged_keys)
        bounds = arrays.run_bounds(sorted_keys >> _FLAG_BITS)
        last_keys = sorted_keys[bounds[1:] - 1]
        is_hit = (last_keys & _ANCHOR > 0) & (
            (np.diff(bounds) > 1) | (last_keys & _SEVERAL > 0)
        )
        should_send = (
            arrays.find_indices(
                last_keys[is_hit] >> _FLAG_BITS, flagged_keys >> _FLAG_BITS
            )
            >= 0
        )
        keys = (flagged_keys[should_send] >> _FLAG_BITS).astype(np.uint64) << (
            32 + _FLAG_BITS
        ) | group_id
        return self.groups.send(batch_ids[should_send], keys)

    def extend(self, batch_id: int, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit each distinct window containing a hit, with its first occurrence in the batch."""
        rows = rows.select(["id", "text"]).sort_by("id")
        word_hashes = split_words(rows["text"]).hashes
        is_hit = np.zeros(len(word_hashes.values), bool)
        hit_indices = arrays.find_indices(
            *unpack(hits, ["u8"]), self._probes(word_hashes).values
        )
        is_hit[window_starts(word_hashes, self.block).values[hit_indices >= 0]] = True

        starts = window_starts(word_hashes, self.window)
        cumulative_hits = np.cumulative_sum(
            is_hit, dtype=np.int32, include_initial=True
        )
        probes_per_window = self.window - self.block + 1
        has_hit = (
            cumulative_hits[starts.values + probes_per_window]
            > cumulative_hits[starts.values]
        )
        starts = starts.where(has_hit)
        keys = window_hashes(word_hashes, self.window).values[has_hit]
        routing_hashes = window_hashes(
            word_hashes, self.window, _ROUTING_MULTIPLIER
        ).values[has_hit]

        order, group_starts = arrays.group(keys)
        first = np.minimum.reduceat(order, group_starts)
        last = np.maximum.reduceat(order, group_starts)
        row_indices = starts.owners()
        return self.groups.send(
            self.groups.of(routing_hashes[first]),
            keys[first],
            rows["id"].to_numpy()[row_indices[first]],
            starts.values[first] - word_hashes.bounds[row_indices[first]],
            row_indices[first] != row_indices[last],
            np.full(len(first), batch_id),
        )

    def earliest(self, packets: pa.Table) -> pa.Table:
        """Send each window's earliest occurrence to the batches that contain duplicates of it."""
        keys, ids, starts, repeated_in_batch, batch_ids = unpack(
            packets, ["u8", "i8", "i8", "?", "u4"]
        )
        order, group_starts = arrays.group(keys)
        group_sizes = np.diff(group_starts, append=len(keys))
        ids, starts = ids[order], starts[order]
        source_ids = np.repeat(np.minimum.reduceat(ids, group_starts), group_sizes)
        starts[ids > source_ids] = np.iinfo(np.int64).max
        source_starts = np.repeat(
            np.minimum.reduceat(starts, group_starts), group_sizes
        )
        is_repeat = (ids > source_ids) | repeated_in_batch[order]
        return self.groups.send(
            batch_ids[order[is_repeat]],
            keys[order[is_repeat]],
            source_ids[is_repeat],
            source_starts[is_repeat],
        )

    def cut(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Merge a batch's duplicate windows into spans and remove them from the text."""
        keys, source_ids, source_starts = unpack(sources, ["u8", "i8", "i8"])
        words = split_words(rows["text"])
        starts = window_starts(words.hashes, self.window)
        keys, first_indices = np.unique(keys, return_index=True)
        matches = arrays.find_indices(
            keys, window_hashes(words.hashes, self.window).values
        )
        starts = starts.where(matches >= 0)
        matches = first_indices[matches[matches >= 0]]
        is_duplicate = source_ids[matches] < rows["id"].to_numpy()[starts.owners()]
        starts = starts.where(is_duplicate)
        matches = matches[is_duplicate]

        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts.values] += 1
        coverage_deltas[starts.values + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        deduplicated_text = (
            _remove_words(words, is_removed).to_binary().view(pa.string())
        )
        repeats = self._repeats(
            starts, words.hashes, source_ids[matches], source_starts[matches]
        )
        return pa.table(
            {
                "text": pc.if_else(rows["text"].is_valid(), deduplicated_text, None),
                "others": rows["others"],
                "n_words": words.hashes.lengths,
                "n_removed": words.hashes.where(is_removed).lengths,
                "repeats": repeats,
            }
        )

    def _probes(self, word_hashes: Ragged) -> Ragged:
        """Return the shortened key of every block-length n-gram, with its flag bits cleared."""
        ngram_hashes = window_hashes(word_hashes, self.block)
        keys = self.groups.shorten(ngram_hashes.values) & ~np.uint64(
            (_ANCHOR | _SEVERAL) << 32
        )
        return Ragged(keys, ngram_hashes.bounds)

    def _repeats(
        self,
        starts: Ragged,
        word_hashes: Ragged,
        source_ids: np.ndarray,
        source_starts: np.ndarray,
    ):
        is_span_start = np.ones(len(source_ids), bool)
        is_span_start[1:] = (
            (np.diff(starts.values) != 1)
            | (source_ids[1:] != source_ids[:-1])
            | (np.diff(source_starts) != 1)
        )
        is_span_start[starts.bounds[:-1][starts.lengths > 0]] = True
        span_starts = starts.where(is_span_start)
        fields = {
            "start": span_starts.values - word_hashes.bounds[span_starts.owners()],
            "length": np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
            + self.window
            - 1,
            "source_id": source_ids[is_span_start],
            "source_start": source_starts[is_span_start],
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(pa.array(span_starts.bounds, pa.int32()), spans)


def _remove_words(words: Words, is_removed: np.ndarray) -> Ragged:
    """Return each text's bytes without the removed words and their trailing whitespace."""
    text_ends = words.text.bounds[1:] - len(PADDING)
    removed_indices = np.flatnonzero(is_removed)
    next_starts = np.append(words.starts, len(words.text.values))[removed_indices + 1]
    ends = np.minimum(next_starts, text_ends[words.hashes.owners()[removed_indices]])
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[removed_indices], ends - words.starts[removed_indices]
        )
    ] = False
    keep_mask[
        arrays.concat_ranges(text_ends, np.full(len(text_ends), len(PADDING)))
    ] = False
    removed_bytes = Ragged.of_lengths(
        removed_indices, ends - words.starts[removed_indices]
    )
    removed_bytes = removed_bytes.joined(
        np.searchsorted(removed_indices, words.hashes.bounds)
    ).lengths
    return Ragged.of_lengths(
        words.text.values[keep_mask], words.text.lengths - len(PADDING) - removed_bytes
    )
