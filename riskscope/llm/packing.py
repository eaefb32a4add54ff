"""Pack tokenised documents into fixed-capacity sequences using minimum bin slack.

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools of bounded
size, and each pool is packed independently: a bin starts with the longest remaining chunk, and a
subset-sum bitset over the available lengths finds the best fill for the rest (Gupta and Ho, 1999).

Filling early bins exactly can use up the short chunks that later bins need, so packing is retried
with a small slack allowance (Fleszar and Hindi, 2002). The result with the fewest bins is kept.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.bpe import BATCH_BYTES, Tokenizer
from riskscope.llm.support import tasks
from riskscope.llm.support.arrays import Ragged, concat_ranges
from riskscope.sources.storage import unique_folder_path, materialise

POOL_CHUNKS = 50_000
POOL_BYTES = 64 << 20

# Unused fractions of the capacity at which a bin still counts as full, tried in this order.
_SLACK_FRACTIONS = (0, 1 / 512, 1 / 128, 1 / 64, 1 / 32)


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split into chunks of at most ``capacity``.

    Returns the id, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``tokens`` (little-endian 32-bit ids). Only a document's first chunk can be
    shorter than ``capacity``. A null or empty text yields just the end token. All rows are
    processed, including those with null or duplicate ids.
    """
    if capacity < 1:
        raise SettingsError("a sequence holds one token or more")
    tasks.ship_package(documents.sparkSession)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenise_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in tasks.batch_slices(batch["text"], BATCH_BYTES):
                ids = broadcast_tokenizer.value.encode(batch["text"][row_slice])
                tokens = np.insert(ids.values, ids.bounds[1:], eos_id).astype("<u4")
                num_full, remainder = np.divmod(ids.lengths, capacity)
                doc_index = np.repeat(np.arange(len(ids)), num_full + 1)
                chunk_index = concat_ranges(0, num_full + 1)
                length = np.where(chunk_index == 0, remainder[doc_index] + 1, capacity)
                columns = {
                    "id": batch["id"][row_slice].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": remainder[doc_index] + 1 + chunk_index * capacity - length,
                    "length": length,
                    "tokens": Ragged.of_lengths(tokens, length).to_binary(),
                }
                yield pa.record_batch(columns)

    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start long, length long, tokens binary"
    )
    return texts.mapInArrow(tokenise_and_chunk, schema).withColumnRenamed(
        "id", id_column
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, chunks_per_pool: int = POOL_CHUNKS
) -> DataFrame:
    """Bin-pack chunks contiguously into sequences, adding ``sequence_id`` and ``offset``.

    Raises ``SettingsError`` unless every ``length`` is between 1 and ``capacity``. Each pool holds
    about ``chunks_per_pool`` chunks and may end with one underfilled sequence. The result is
    deterministic: equal lengths are ordered by row hash, and duplicate rows are each packed.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = chunks.sparkSession
    tasks.ship_package(spark)
    chunks = chunks.drop("sequence_id", "offset")
    varlen_columns = [
        name for name, dtype in chunks.dtypes if dtype in ("binary", "string")
    ]
    sizes = [
        F.coalesce(F.octet_length(tasks.quoted(name)), F.lit(0))
        for name in varlen_columns
    ]
    hashable_columns = [
        tasks.quoted(name) for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    with_metadata = chunks.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long").alias("length"),
        sum(sizes, F.lit(tasks.ROW_BYTES)).alias("bytes"),
        F.xxhash64(*hashable_columns).alias("key"),
    )
    stored = materialise(with_metadata, unique_folder_path(spark, "pieces"))
    valid_count_expr = F.count_if(F.col("length").between(1, capacity))
    count, valid_count, total_bytes = stored.agg(
        F.count("*"), valid_count_expr, F.sum("bytes")
    ).first()
    if valid_count < count:
        raise SettingsError(f"every piece needs a length from 1 to {capacity}")
    num_pools = max(
        -(-count // chunks_per_pool), -(-(total_bytes or 0) // POOL_BYTES), 1
    )

    def pack_pool(pool_key: tuple, rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["key"].to_numpy())
        bins, offsets = np.empty((2, len(rows)), np.int64)
        bins[order], offsets[order] = pack_minimum_slack(
            rows["length"].to_numpy()[order], capacity
        )
        sequence_ids = bins * num_pools + pool_key[0].as_py()
        return pa.table(
            {"piece": rows["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        stored.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    by_pool = tasks.group_round_robin(
        stored.drop("bytes"), tasks.hash_bucket(num_pools, "key")
    )
    return by_pool.applyInArrow(pack_pool, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and chunk ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "tokens"))).alias(
        "pieces"
    )
    tokens = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", tokens.alias("tokens"), F.col("pieces.offset").alias("offsets")
    )


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset within that bin."""
    best = None
    for slack in sorted({int(fraction * capacity) for fraction in _SLACK_FRACTIONS}):
        bins = fill_bins(Counter(lengths.tolist()), capacity, slack)
        best = min(best or bins, bins, key=len)
        if (len(best) - 1) * capacity < lengths.sum():
            break

    slots = Ragged.of_lengths(
        np.array([n for items in best for n in items], int), [*map(len, best)]
    )
    starts = np.cumsum(slots.values) - slots.values
    offsets = starts - starts[slots.bounds[slots.owners()]]
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slots.values, kind="stable"
    )
    return slots.owners()[slot_indices], offsets[slot_indices]


def fill_bins(counts: Counter, capacity: int, slack: int = 0) -> list[list[int]]:
    """Greedily fill bins with the fullest remaining subset and return the lengths in each bin."""
    remaining = dict(sorted(counts.items(), reverse=True))
    bins = []
    while remaining:
        # Seed each bin with the longest item and as many items of the most common length as still
        # let it be filled. Otherwise those items would be left with nothing to fill their gaps.
        longest = next(iter(remaining))
        mode = max(remaining, key=remaining.get)
        max_copies = min(
            remaining[mode] - (mode == longest), (capacity - longest) // mode
        )
        for copies in range(max_copies, -1, -1):
            subset = _find_fullest_subset(
                [longest, *[mode] * copies], remaining, capacity, slack
            )
            if sum(subset) >= capacity - slack:
                break

        # Removing items cannot enable a fuller subset, so reuse this one while enough items remain.
        required = Counter(subset)
        repeats = min(
            remaining[length] // copies for length, copies in required.items()
        )
        bins += [subset] * repeats
        for length, copies in required.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
    return bins


def _find_fullest_subset(
    initial: list[int], remaining: dict[int, int], capacity: int, slack: int
) -> list[int]:
    """Extend ``initial`` from ``remaining`` until unused space is within ``slack`` or minimal.

    Bit ``s`` of ``sums`` is set if a subset of the items tried so far sums to ``s``. Long items are
    tried first, saving the short ones to fill gaps in later bins.
    """
    space = capacity - sum(initial)
    used = Counter(initial)
    sums = 1
    mask = (2 << space) - 1
    min_fill = max(space - slack, 0)
    history = []
    for length, count in remaining.items():
        if sums >> min_fill:
            break
        if length <= space:
            for _ in range(min(count - used[length], space // length)):
                history.append((length, sums))
                sums |= sums << length & mask

    subset = list(initial)
    target = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> target & 1:
            subset.append(length)
            target -= length
    return subset
