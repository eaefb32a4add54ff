"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, regardless of column names. Empty input produces empty output,
and nulls in columns other than ``doc_id`` and ``text`` are passed through unchanged.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.jaccard_join import jaccard_join
from riskscope.llm.language_id import identify_languages, train_language_codes
from riskscope.llm.packing import pack_chunks
from riskscope.llm.quality import score_quality, train_quality_model
from riskscope.llm.queries import SEQUENCE_TOKENS, build_training_chunks
from riskscope.llm.substring_dedup import remove_repeats
from riskscope.session import ensure_min_partitions, start_session
from riskscope.sources import storage
from riskscope.sources.tables import read_with_inferred_schema

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters or has an ambiguous language.

    The language model is trained on the input's ``lang`` column. If no document has a language
    label, the ambiguity check is skipped and every document containing a letter is kept.
    """
    model = train_language_codes(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(ensure_min_partitions(_wrap_documents(docs)), model)
        .where("NOT ambiguous")
        .select("row.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir``; keep all rows if it has no labels."""
    training_dfs = (
        read_with_inferred_schema(spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        ensure_min_partitions(_wrap_documents(docs)), train_quality_model(*training_dfs)
    )
    return scored_df.where("predicted = 1").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Rows are deduplicated by id, null ids are dropped, and all documents with no words are kept.
    """
    components_df = jaccard_join(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    canonical_ids_df = components_df.where("doc_id = component_id").select("doc_id")
    canonical_docs_df = (
        _wrap_documents(docs).drop("text").join(canonical_ids_df, "doc_id", "left_semi")
    )
    return canonical_docs_df.dropDuplicates(["doc_id"]).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated from an earlier document, dropping documents this empties."""
    row = F.col("row").withField("text", F.lit(""))
    deduplicated_df = remove_repeats(_wrap_documents(docs).withColumn("row", row))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    remaining_df = deduplicated_df.where("n_removed = 0 OR n_removed < n_words")
    return remaining_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, then pack the chunks into training sequences."""
    packed_df = pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("tokens").columns, "tokens")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_root = output_dir or storage.unique_folder_path(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = storage.join(output_root, f"{name}.done")
        if not storage.exists(spark, marker_path):
            attempt_dir = f"{name}/attempt-{len(storage.list_names(spark, storage.join(output_root, name)))}"
            storage.write_table(
                stage(spark, docs, sf_dir), storage.join(output_root, attempt_dir)
            )
            storage.publish_text(spark, marker_path, attempt_dir)
        docs = spark.read.parquet(
            storage.join(output_root, storage.read_text(spark, marker_path))
        )
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents and labels")
    parser.add_argument(
        "output_dir", help="folder for the stages; use it again to resume"
    )
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.data_dir, options.output_dir)
