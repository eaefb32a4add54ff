"""Queries that run the corpus operators on a data directory with their production settings.

The directory contains the tables ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding, label). Long outputs are reported as digests, so
that two runs can be compared cheaply. See each operator's docstring for edge-case handling.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm import bpe, neighbours, packing, sharding
from riskscope.llm.embedding_dedup import find_near_duplicates
from riskscope.llm.jaccard_join import jaccard_join
from riskscope.llm.language_id import identify_languages, train_language_codes
from riskscope.llm.language_model import score_texts, train_language_model
from riskscope.llm.quality import score_quality, train_quality_model
from riskscope.llm.substring_dedup import remove_repeats
from riskscope.session import ensure_min_partitions
from riskscope.sources import storage
from riskscope.sources.tables import read_with_inferred_schema

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 24


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    clusters = jaccard_join(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four fifths of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 1)
    model = train_language_model(ensure_min_partitions(documents).where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = train_language_codes(documents.where(~held_out))
    predictions = identify_languages(
        ensure_min_partitions(documents.select("doc_id", "text")), model
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on two thirds of the labels."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out(3, 1)
    labels = read_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(
        ensure_min_partitions(documents), train_quality_model(documents, labels)
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 100 == 0)
    index = neighbours.build_index(embeddings)
    calibration = neighbours.calibrate(index, queries)
    return neighbours.search(index, queries, calibration.probes).select(
        *("query_id", "rank"),
        F.col("neighbour_id").alias("vec_id"),
        F.col("distance").alias("score"),
        F.lit(calibration.recall).alias("measured_recall"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return find_near_duplicates(embeddings, threshold=0.98, within="label")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the lowercasing, end-of-word BPE tokenizer."""
    tokenizer = _load_tokenizer(tokenizer_dir, "word_bpe_49k.json")
    documents = ensure_min_partitions(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    serialised_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(documents, tokenizer, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialised_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that also appears in an earlier document."""
    deduplicated = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), window=13
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all document chunks into 1024-token sequences, aiming for the fewest sequences."""
    chunks = build_training_chunks(_read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_chunks(chunks.drop("tokens"), SEQUENCE_TOKENS)


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts.

    ``slot`` is a document's position in its shard. Reuse ``map_dir`` to update the existing slot
    map incrementally instead of building a new one.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    folder = storage.unique_folder_path(spark, "shards")
    columns = sharding.ShardingColumns(group="text_hash")
    records = storage.materialise(metadata, folder)
    slot_map = sharding.balance_shards(
        records, SHARDS, map_dir or storage.join(folder, "map"), columns
    )
    return sharding.assign_shards(records, slot_map, columns).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into checksummed chunks of byte-level BPE tokens that each fit a sequence."""
    tokenizer = _load_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    chunks = packing.chunk_documents(texts, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return chunks.select("doc_id", "piece", "start", "length", checksum, "tokens")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _load_tokenizer(folder: str | None, filename: str) -> bpe.Tokenizer:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return bpe.Tokenizer(Path(folder) / filename)
