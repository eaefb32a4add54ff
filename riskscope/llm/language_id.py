"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword, and each bit is predicted by a logistic classifier on
hashed byte n-grams. Codewords are far apart in Hamming distance, so decoding tolerates errors in
some of the classifiers. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): each bit's
logistic loss is weighted by that bit's reliability for the language.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.llm.support import tasks
from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.ftrl import FtrlConfig, SparseRows, count_features, train
from riskscope.llm.support.words import padded_bytes
from riskscope.sources.local import collect_bounded, local_frame
from riskscope.sources.storage import materialise, scratch_folder

UNDETERMINED = "und"

# Lowercases ASCII letters and maps other ASCII bytes to a space. Non-ASCII bytes are unchanged.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32
    for byte in range(256)
)

# One odd multiplier per n-gram size (2, 3 and 4 bytes), taken from the xxHash32 primes.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}

_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class LanguageCodes:
    """ECOC model: per-language codewords and bit reliabilities, and per-bit classifier weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    hash_bits: int

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit, one row per text."""
        features = _extract_features(texts, self.hash_bits)
        return (
            np.array([features.dot(w) for w in self.weights]).reshape(-1, len(texts)).T
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language scores with a softmax over the negative weighted losses."""
        weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = np.logaddexp(0, -margins) @ (weights * self.codewords).T
        losses += np.logaddexp(0, margins) @ (weights * (1 - self.codewords)).T
        # Two codewords differ in about half their bits, so doubling the loss gap gives log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(num_classes: int) -> np.ndarray:
    """Generate a binary codeword for each class.

    Up to five classes use an exhaustive code covering every binary split. More classes use
    ``10 * log2(num_classes)`` bits, from the seeded random candidate with the largest minimum
    Hamming distance.
    """
    if num_classes <= 5:
        return (
            np.arange(1, 1 << max(num_classes - 1, 0))
            >> np.arange(num_classes)[:, None]
            & 1
        )

    def max_similarity(codebook: np.ndarray) -> float:
        signs = 2.0 * codebook - 1
        return (signs @ signs.T)[np.triu_indices(num_classes, 1)].max()

    balanced = np.tile(
        np.arange(num_classes)[:, None] % 2, math.ceil(10 * math.log2(num_classes))
    )
    rng = np.random.default_rng(0)
    return min((rng.permuted(balanced, axis=0) for _ in range(200)), key=max_similarity)


def train_language_codes(
    documents: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    max_per_language: int = 3_000,
    max_languages: int = 1_000,
    ftrl: FtrlConfig = FtrlConfig(hash_bits=17),
) -> LanguageCodes:
    """Train a language identifier on up to ``max_per_language`` full texts per labelled language.

    Texts are sampled by hash and deduplicated. Rows with a null language or no letters are
    ignored. Raises ``SizeError`` if there are more than ``max_languages`` languages.
    """
    spark = documents.sparkSession
    labelled = documents.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).cast("string").alias("text"),
    ).where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("language").agg(F.approx_count_distinct("text"))
    sizes = sorted(collect_bounded(sizes, max_languages, "languages"))
    class_rows = [
        (language, label, size) for label, (language, size) in enumerate(sizes)
    ]
    classes = F.broadcast(
        local_frame(spark, class_rows, "language string, label int, size long")
    )

    # Downsample first to bound the size of each language's window partition.
    sampled = labelled.join(classes, "language").where(
        tasks.hash_uniform("text") * F.col("size") < 1.3 * max_per_language + 50
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(tasks.hash_uniform("text"))
    )
    ranked = sampled.select("text", "label").distinct().withColumn("turn", rank)

    codebook = codewords(len(sizes))
    with scratch_folder(spark, "languages") as folder:
        examples = materialise(
            ranked.where(F.col("turn") <= max_per_language).drop("turn"), folder
        )
        weights = train(
            examples,
            lambda texts: _extract_features(texts, ftrl.hash_bits),
            codebook,
            ftrl,
        )
        languages = tuple(language for language, _ in sizes)
        model = LanguageCodes(
            languages, codebook, np.ones(codebook.shape), weights, ftrl.hash_bits
        )
        return replace(model, reliability=_estimate_bit_reliability(examples, model))


def identify_languages(
    documents: DataFrame,
    model: LanguageCodes,
    text_column: str = "text",
    min_score_gap: float = 0.1,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties are broken
    by language name. Predictions use the full text and no other column. Null texts, texts without
    letters, and all texts if the model has no languages get ``und`` with score 0 and are ambiguous.
    All rows are returned without a shuffle; existing columns with the same names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        codes = broadcast_model.value
        scores = np.zeros((len(texts), len(codes.languages) + 2))
        if codes.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            scores[:, 1:-1] = (
                codes.decode(codes.margins(texts)) * np.asarray(has_letter)[:, None]
            )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T.copy()
        predictions = pa.array([UNDETERMINED, *codes.languages]).take(
            scores.argmax(axis=1)
        )
        return [predictions, best, (best - second_best < min_score_gap) | (best == 0)]

    text = F.col(text_column).cast("string")
    schema = "lang_pred string, score double, ambiguous boolean"
    return tasks.with_computed_columns(
        documents, text, predict_batch, schema, _BATCH_BYTES
    )


def _estimate_bit_reliability(examples: DataFrame, model: LanguageCodes) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit classifier on each language's examples."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def predict_bits(texts: pa.Array) -> list:
        bits = broadcast_model.value.margins(texts) > 0
        return [Ragged.of_lengths(bits.reshape(-1), np.full(*bits.shape)).to_list()]

    predicted = tasks.with_computed_columns(
        examples, F.col("text"), predict_bits, "bits array<boolean>", _BATCH_BYTES
    )
    grouped = predicted.select("label", F.posexplode("bits")).groupBy("label", "pos")
    reliability = model.reliability.copy()
    for label, bit, positives, count in grouped.agg(
        F.count_if("col"), F.count("*")
    ).collect():
        correct = positives if model.codewords[label, bit] else count - positives
        reliability[label, bit] = (correct + 1) / (count + 2)
    broadcast_model.destroy()
    return reliability


def _extract_features(texts: pa.Array | pa.ChunkedArray, hash_bits: int) -> SparseRows:
    """Build hashed features from the byte n-grams that start at or just before a letter."""
    text = padded_bytes(texts)
    data = np.frombuffer(
        b" " + text.values.tobytes().translate(_CASE_FOLD_TABLE) + b"   ", np.uint8
    )
    is_letter = data != 32
    windows = np.ndarray(len(text.values), "<u4", data, strides=(1,)).copy()
    ngrams = Ragged(windows, text.bounds).where(
        (is_letter[:-1] | is_letter[1:])[: len(windows)]
    )
    hashed = [
        Ragged(
            (ngrams.values & (1 << 8 * size) - 1) * np.uint32(multiplier), ngrams.bounds
        )
        for size, multiplier in _HASH_MULTIPLIERS.items()
    ]
    return count_features(hashed, hash_bits)
