"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features come from both words and word shapes. A shape encodes the character classes at each end of
a word and whether it repeats the previous word. Word n-grams capture topics and phrases. Shape
n-grams capture navigation menus, all-caps text and repetition, even for out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.support import tasks
from riskscope.llm.support.arrays import Ragged, mix64
from riskscope.llm.support.ftrl import (
    FtrlConfig,
    SparseRows,
    count_features,
    sigmoid,
    train,
)
from riskscope.llm.support.words import Words, split_words, window_hashes
from riskscope.operators.joins import broadcast_if_small
from riskscope.sources.storage import materialise, scratch_folder

# Maps each byte to a character class: lowercase (including all non-ASCII bytes), uppercase or
# digit. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with ``2 ** hash_bits`` weights for n-grams of up to ``ngram_words`` words."""

    weights: np.ndarray
    ngram_words: int
    hash_bits: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            _extract_features(texts, self.ngram_words, self.hash_bits).dot(self.weights)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    ngram_words: int = 2,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a binary classifier on the full texts of up to ``max_examples`` labelled documents.

    Examples are sampled by id hash and deduplicated. Rows with a null id or a label other than 0
    or 1 are ignored, and null texts are treated as empty. With no examples, the model scores every
    text 0.5.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    valid_labels = valid_labels.where(
        F.col("id").isNotNull() & F.col("label").cast("double").isin(0, 1)
    )
    valid_labels = valid_labels.withColumn("label", F.col("label").cast("int"))
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    with scratch_folder(documents.sparkSession, "quality") as folder:
        matched = materialise(
            valid_labels.join(texts, "id", "left_semi").distinct(), folder
        )
        sampled = tasks.bounded_sample(
            matched, matched.count(), max_examples, "id", "label"
        )
        examples = materialise(
            texts.join(broadcast_if_small(sampled), "id").distinct(), folder
        )
        [weights] = train(
            examples,
            lambda batch: _extract_features(batch, ngram_words, ftrl.hash_bits),
            np.array([[0], [1]]),
            ftrl,
        )
    return QualityModel(weights, ngram_words, ftrl.hash_bits)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores use the full text and no other column. Null or blank texts get the intercept-only score.
    All rows are returned without a shuffle; existing columns with the same names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        scores = broadcast_model.value.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    text = F.col(text_column).cast("string")
    return tasks.with_computed_columns(
        documents, text, score_batch, "score double, predicted int"
    )


def _extract_features(
    texts: pa.Array | pa.ChunkedArray, ngram_words: int, hash_bits: int
) -> SparseRows:
    words = split_words(texts, lower=True)
    unigrams = [words.hashes, _hash_word_shapes(words)]
    sizes = range(2, ngram_words + 1)
    ngrams = [window_hashes(hashes, size) for hashes in unigrams for size in sizes]
    return count_features(unigrams + ngrams, hash_bits)


def _hash_word_shapes(words: Words) -> Ragged:
    data = words.text.values
    hashes = words.hashes
    first = words.starts
    last = words.ends - 1
    shapes = np.ones((len(first), 8), np.uint8)
    positions = first, np.minimum(first + 1, last), np.maximum(last - 1, first), last
    for column, position in enumerate(positions):
        shapes[:, column] = _BYTE_CLASSES[data[position]]
    shapes[1:, 4] = hashes.values[1:] != hashes.values[:-1]
    shapes[hashes.bounds[:-1][hashes.lengths > 0], 4] = 1
    return Ragged(mix64(shapes.reshape(-1).view("<u8")), hashes.bounds)
