"""Train a backoff n-gram language model on a full corpus and score texts with it.

The model grows with the corpus, so it is stored as a table sharded by n-gram hash. To score a block
of texts, the reachable part of the automaton is fetched from the shards, compiled and traversed
once. Each batch emits each n-gram only once, so frequent words and phrases do not become hot keys.

Texts are split on ASCII whitespace with A-Z lowercased. Each text gets one end token, which also
serves as the start context of the next text. N-grams are identified by 64-bit hashes.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.automaton import (
    DISCOUNT,
    EMPTY_HISTORY,
    Arcs,
    Automaton,
    next_state_hash,
)
from riskscope.llm.support import arrays, tasks
from riskscope.llm.support.packets import PACKET_SCHEMA, ShuffleGroups, pack, unpack
from riskscope.llm.support.words import split_words
from riskscope.sources import storage

BLOCK_BYTES = 6 << 20

_END_TOKEN = np.uint64(1)
_ARC_TYPES = ("u8", "u8", "i8", "i8")
_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model: an arc table (one row per shard and n-gram length) and corpus totals."""

    arcs: DataFrame
    order: int
    shards: int
    tokens: int
    types: int

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.arcs.write.parquet(storage.join(folder, "arcs"))
        metadata = {name: value for name, value in vars(self).items() if name != "arcs"}
        path = storage.join(folder, "model.json")
        storage.publish_text(self.arcs.sparkSession, path, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        metadata = json.loads(
            storage.read_text(spark, storage.join(folder, "model.json"))
        )
        return cls(spark.read.parquet(storage.join(folder, "arcs")), **metadata)


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the corpus.

    A null or blank text contributes only its end token. Duplicate rows are counted each time.
    Empty input gives a model containing only the unknown word, with probability one.
    """
    if order < 1:
        raise SettingsError("the order of a language model is 1 or more")
    spark = documents.sparkSession
    tasks.ship_package(spark)
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    shards = ShuffleGroups(
        tasks.choose_group_count(spark, tasks.estimate_text_bytes(texts), block_bytes)
    )
    folder = storage.unique_folder_path(spark, "language-model")

    # Count the longest n-grams first: a state's backoff weight depends on its outgoing arcs.
    levels = [spark.createDataFrame([], f"{PACKET_SCHEMA}, tokens long").limit(0)]
    for length in range(order, 0, -1):
        arcs = _count_arcs(texts, length, levels[-1], shards, block_bytes)
        levels.append(storage.materialise(arcs, folder))
    num_tokens, vocab_size = levels[-1].agg(F.sum("tokens"), F.sum("size")).first()
    arcs = reduce(DataFrame.union, levels[1:]).drop("tokens")
    return LanguageModel(arcs, order, shards.count, num_tokens or 0, vocab_size or 0)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    waves: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's id with the log10 probability of its full text as ``score``.

    ``n_tokens`` counts the words plus the end token, ``n_known`` counts the in-vocabulary tokens,
    and ``base_score`` is the unigram log10 probability. Scoring runs in ``waves`` sequential
    passes; more passes use less scratch disk but read the model more often.

    A null or blank text is scored as a single end token. Every row gets a result, including rows
    with null or duplicate ids. Other columns are ignored. Empty input gives an empty result.
    """
    if waves < 1:
        raise SettingsError("scoring takes one wave or more")
    spark = documents.sparkSession
    tasks.ship_package(spark)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    blocks = ShuffleGroups(
        tasks.choose_group_count(
            spark, tasks.estimate_text_bytes(texts) // waves, block_bytes
        )
    )
    wave_id = tasks.hash_bucket(waves, F.lit("wave"), "id")
    folder = storage.unique_folder_path(spark, "text-scores")
    scored = [
        storage.materialise(
            _score_blocks(texts.where(wave_id == wave), blocks, model), folder
        )
        for wave in range(waves)
    ]
    return reduce(DataFrame.union, scored).withColumnRenamed("id", id_column)


def _count_arcs(
    texts: DataFrame,
    length: int,
    longer_arcs: DataFrame,
    shards: ShuffleGroups,
    batch_bytes: int,
) -> DataFrame:
    """Build the arcs for n-grams of ``length`` tokens, given the arcs for ``length + 1``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in tasks.batch_slices(batch["text"], batch_bytes):
                stream, _ = _token_stream(batch["text"][row_slice])
                history, word = next(islice(_ngrams(stream), length - 1, None))
                hashes = next_state_hash(history, word)
                order, starts = arrays.group(hashes)
                unique = order[starts]
                counts = np.diff(starts, append=len(order))
                packets = shards.send(
                    shards.of(hashes[unique]), history[unique], word[unique], counts
                )
                yield from packets.to_batches()

    def sum_discounted_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arcs = Arcs(*unpack(batch.slice(row, 1), _ARC_TYPES))
                order, starts = arrays.group(arcs.history)
                states = arcs.history[order[starts]]
                retained_mass = np.add.reduceat(arcs.count[order] - DISCOUNT, starts)
                yield from shards.send(
                    shards.of(states), states, retained_mass
                ).to_batches()

    def aggregate_shard(
        key: tuple, count_packets: pa.Table, mass_packets: pa.Table
    ) -> pa.Table:
        history, word, counts = unpack(count_packets, ["u8", "u8", "i8"])
        hashes = next_state_hash(history, word)
        order, starts = arrays.group(hashes)
        counts = np.add.reduceat(counts[order], starts)
        has_mass = counts > (DISCOUNT if length > 1 else 0)
        unique = order[starts[has_mass]]
        counts = counts[has_mass]
        states, state_mass = unpack(mass_packets, ["u8", "i8"])
        retained_mass = np.zeros(len(unique) + 1, np.int64)
        np.add.at(
            retained_mass, arrays.find_indices(hashes[unique], states), state_mass
        )
        arcs = Arcs(history[unique], word[unique], counts, retained_mass[:-1])
        packet = pack(np.full(len(unique), key[0].as_py()), arcs)
        return packet.append_column(
            "tokens", pa.array([counts.sum()] * len(packet), pa.int64())
        )

    partial_counts = shards.gather(texts.mapInArrow(count_ngrams, PACKET_SCHEMA))
    partial_mass = shards.gather(
        longer_arcs.mapInArrow(sum_discounted_counts, PACKET_SCHEMA)
    )
    return partial_counts.cogroup(partial_mass).applyInArrow(
        aggregate_shard, longer_arcs.schema
    )


def _score_blocks(
    texts: DataFrame, blocks: ShuffleGroups, model: LanguageModel
) -> DataFrame:
    # If the model is small relative to the texts, replicate each shard to spread the lookups.
    shards = ShuffleGroups(model.shards)
    replicas = -(-blocks.count // model.shards)
    servers = ShuffleGroups(shards.count * replicas)
    order = model.order
    num_tokens = model.tokens
    vocab_size = model.types

    def request_arcs(key: tuple, rows: pa.Table) -> pa.Table:
        block, (stream, _) = key[0].as_py(), _token_stream(rows["text"])
        ngrams = islice(_ngrams(stream), order)
        keys = np.concatenate(
            [shards.shorten(next_state_hash(*ngram)) for ngram in ngrams]
        )
        keys.sort()
        keys = keys[arrays.run_bounds(keys)[:-1]]
        targets = keys.astype(np.uint32) * np.uint32(replicas) + np.uint32(
            block % replicas
        )
        return servers.send(targets, keys >> 32, np.full(len(keys), block, np.uint32))

    def look_up_arcs(requests: pa.Table, shard: pa.Table) -> pa.Table:
        requested_keys, block_ids = unpack(requests, ["u4", "u4"])
        arcs = Arcs(*unpack(shard, _ARC_TYPES))
        keys = (next_state_hash(arcs.history, arcs.word) >> 32).astype(np.uint32)
        key_order, starts = arrays.group(keys)
        indices = arrays.find_indices(keys[key_order[starts]], requested_keys)
        matches = arrays.Ragged(key_order, np.append(starts, len(keys))).take(
            indices[indices >= 0]
        )
        targets = np.repeat(block_ids[indices >= 0], matches.lengths)
        return blocks.send(targets, *(column[matches.values] for column in arcs))

    def score_block(rows: pa.Table, arc_packets: pa.Table) -> pa.Table:
        stream, bounds = _token_stream(rows["text"])
        automaton = Automaton(
            Arcs(*unpack(arc_packets, _ARC_TYPES)), order, num_tokens, vocab_size
        )
        unigram_scores, is_known = automaton.without_context(stream[1:])
        per_token = (
            is_known.astype(np.int64),
            unigram_scores,
            automaton.traverse(stream)[1:],
        )
        sums = [np.add.reduceat(values, bounds[:-1]) for values in per_token]
        return pa.table(
            [rows["id"], np.diff(bounds), *sums], ["id", *_SCORE_COLUMN_TYPES]
        )

    by_block = tasks.group_round_robin(
        texts, tasks.hash_bucket(blocks.count, "id", "text")
    )
    first_replica = F.col("route") * replicas
    replicated_arcs = model.arcs.withColumn(
        "route", F.explode(F.sequence(first_replica, first_replica + replicas - 1))
    )
    requests = servers.gather(by_block.applyInArrow(request_arcs, PACKET_SCHEMA))
    by_server = tasks.group_round_robin(replicated_arcs, F.col("route"))
    responses = requests.cogroup(by_server).applyInArrow(look_up_arcs, PACKET_SCHEMA)
    score_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in _SCORE_COLUMN_TYPES.items()
    }
    schema = texts.select("id").withColumns(score_columns).schema
    return by_block.cogroup(blocks.gather(responses)).applyInArrow(score_block, schema)


def _token_stream(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts into one stream with a leading end token.

    Returns the stream and each text's bounds within ``stream[1:]``.
    """
    words = split_words(texts, lower=True).hashes
    return np.insert(words.values, words.bounds, _END_TOKEN), words.bounds + np.arange(
        len(words) + 1
    )


def _ngrams(stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the histories and last words of the n-grams within each text, for n = 1, 2, ..."""
    history = np.full(len(stream), EMPTY_HISTORY)
    within_text = np.ones(len(stream), bool)
    within_text[0] = False
    yield history[1:], stream[1:]
    while True:
        history = np.roll(next_state_hash(history, stream), 1)
        yield history[within_text], stream[within_text]
        within_text = np.roll(within_text & (stream != _END_TOKEN), 1)
