"""Tests for the queries and the corpus pipeline, run against the generated tables."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

import corpus_pipeline
from riskscope.catalog import get_job_sql
from riskscope.llm import queries
from tests.llm import brute_force
from tests.llm.support import (
    both_tokenizers,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    simulate_executor_loss,
    generated_data_dir,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def data_dir() -> str:
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_stored_rows(data_dir, "documents")}


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_texts, queries.repeated_passages]
)
def test_query_matches_sql_before_and_after_executor_loss(spark, data_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        expected = conn.sql(get_job_sql(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert_same_table(result_df.toArrow(), expected)
    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), expected)


def test_likelihood_model_uses_only_training_folds(spark, data_dir, documents):
    train_texts = [
        row["text"] for doc_id, row in documents.items() if fold(doc_id, 5) != 1
    ]
    reference = brute_force.BackoffModel(train_texts, 3)
    actual = queries.text_likelihoods(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(documents)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            fold(row.doc_id, 5) == 1,
            reference.totals[()],
        )
        metrics = row.n_tokens, row.n_known, row.base_score, row.score
        assert metrics == approx(reference.score(documents[row.doc_id]["text"]))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_predicts_language_and_quality_of_held_out_documents(
    spark, data_dir, documents
):
    languages = queries.text_languages(spark, data_dir).where("held_out").collect()
    assert {row.doc_id for row in languages} == {
        n for n in documents if fold(n, 4) == 2
    }
    correct = [row.lang_pred == documents[row.doc_id]["lang"] for row in languages]
    assert sum(correct) >= 0.97 * len(correct)

    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    scores = queries.text_quality(spark, data_dir).where("held_out").collect()
    assert {row.doc_id for row in scores} == {n for n in documents if fold(n, 3) == 1}
    correct = [
        row.predicted == labels[row.doc_id] for row in scores if row.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_token_digests_and_chunks_match_reference_tokenizers(
    spark, data_dir, documents
):
    word_tokenizer = both_tokenizers("word_bpe_49k")[1]
    expected = []
    for doc_id, row in sorted(documents.items()):
        ids = word_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), word_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(ids), *map(brute_force.sha256, texts)))
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == expected

    byte_tokenizer = both_tokenizers("byte_bpe_50k")[1]
    tokens = {
        n: [*byte_tokenizer.encode(row["text"]).ids, 2] for n, row in documents.items()
    }
    chunks = queries.packed_sequences(spark, data_dir).collect()
    for chunk in chunks:
        ids = tokens[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in ids)
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, tokens.values()))


def test_vector_queries_and_shards(spark, data_dir, documents):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "embeddings")]
    ground_truth = brute_force.nearest_neighbours(
        [row[:2] for row in rows], range(0, len(rows), 100), 10
    )
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
    )
    assert len(set(actual) & {(row[0], row[2]) for row in ground_truth}) >= 0.9 * len(
        ground_truth
    )
    linked_df = queries.near_duplicate_embeddings(spark, data_dir).drop("kept")
    assert collect_sorted_rows(linked_df) == brute_force.cosine_links(rows, 0.98)

    shards_df = queries.document_shards(spark, data_dir)
    encoded_texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = sorted(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in encoded_texts.items()
    )
    assert collect_sorted_rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_sorted_rows(shards_df.where("slot = 0"), "shard")) == {
        (shard,) for shard in range(24)
    }


def test_each_stage_removes_expected_bad_documents(
    spark, data_dir, documents, tmp_path
):
    rng = random.Random(1)
    labels = read_stored_rows(data_dir, "labels")
    high_quality_docs = [documents[row["doc_id"]] for row in labels if row["quality"]]
    word_pool = [
        word
        for row in high_quality_docs
        if row["lang"] == "en"
        for word in row["text"].split()
    ]
    clean_texts = [" ".join(rng.choices(word_pool, k=300)) for _ in range(6)]
    # Synthetic defects: no letters, a menu, an exact duplicate, a near-duplicate, and a
    # duplicated passage with and without unique text.
    bad_texts = [
        None,
        "404 - 500",
        " | ".join(word_pool[:200]),
        clean_texts[0],
        clean_texts[1] + " the end",
    ]
    bad_texts += [
        clean_texts.pop() + " " + clean_texts[2][:900],
        " ".join(clean_texts[3].split()[:60]),
    ]
    rows = [
        (n, text, "en", None, text and len(text))
        for n, text in enumerate(clean_texts + bad_texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[4]], schema), "predicted", "n_words"
    )
    columns = docs_df.columns
    removed_by_stage = []
    previous_ids = set(range(12))

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        stage_input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert stage_input_df.columns == columns
        current_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        removed_by_stage = [*removed_by_stage, previous_ids - current_ids]
        previous_ids = current_ids
    assert removed_by_stage == [{5, 6}, {7}, {8, 9}, {11}, set()]
    texts = dict(
        collect_sorted_rows(
            stage_input_df.where(F.length("text") == F.col("n_chars")), "doc_id", "text"
        )
    )
    assert (
        stage_input_df.count() == 6
        and [texts[doc_id] for doc_id in range(5)] == clean_texts
    )
    assert clean_texts[2][:200] not in texts[10] and len(texts[10].split()) >= 300


def test_pipeline_runs_on_empty_tables_and_resumes(
    spark, data_dir, tmp_path, monkeypatch
):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert (
        "sequence_id"
        in corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).columns
    )
