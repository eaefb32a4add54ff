"""Baseline models: a constant prevalence predictor and L2-regularised logistic regression."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions import sql_text
from riskscope.functions.outcomes import sigmoid
from riskscope.functions.values import constant_array
from riskscope.models import newton
from riskscope.models.encoder import Encoder
from riskscope.models.packed_rows import PackedRows
from riskscope.schema import LABEL, SCORE
from riskscope.settings import Settings


@dataclass(frozen=True)
class PrevalenceModel:
    """Baseline that predicts the training prevalence for every row."""

    family: ClassVar[str] = "prevalence"

    positive_share: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``."""
        return df.withColumn(SCORE, F.lit(self.positive_share))

    def dump(self, spark: SparkSession, folder: str) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        return {"positive_share": self.positive_share}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Deserialise a model from the output of :meth:`dump`."""
        return cls(document["positive_share"])


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardised numeric and one-hot encoded categorical features.

    ``weights`` holds the intercept followed by one weight per encoder slot.
    """

    family: ClassVar[str] = "logistic"

    encoder: Encoder
    weights: tuple[float, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``."""
        intercept = F.expr(
            sql_text.without_whole_stage_codegen(sql_text.number(self.weights[0]))
        )
        return df.withColumn(SCORE, sigmoid(sum(self._terms().values(), intercept)))

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows."""
        return self.weights[0] + sum(self._mean_terms().values())

    def with_contributions(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace each feature column with its contribution and add ``base_value``.

        A contribution is the feature's term minus that term's training mean, or 0 if the feature
        has no slots. The contributions and ``base_value`` sum to the log-odds.
        """
        terms, means = self._terms(), self._mean_terms()
        contributions = {
            name: terms.get(name, F.lit(0.0)) - means[name] for name in features
        }
        return df.withColumns(contributions | {"base_value": F.lit(self.base_value)})

    def contribution_reader(
        self, features: Sequence[str]
    ) -> Callable[[pa.StructArray], np.ndarray]:
        """Return a function that computes contributions from an Arrow struct of encoder codes.

        Its output has shape (features, rows). The closure captures only plain values, so
        executors do not need this package installed.
        """
        numeric_params = {}
        category_weights = {}
        fill_values = {}
        means = dict(self._mean_terms())
        for slot, weight in zip(self.encoder.slots, self.weights[1:], strict=True):
            if slot.category is None:
                numeric_params[slot.feature] = weight, slot.mean, slot.deviation
                fill_values[slot.feature] = slot.fill_value
            else:
                category_weights.setdefault(slot.feature, [0.0]).append(weight)
                if slot.fill_value == 1:
                    fill_values[slot.feature] = self.encoder.vocabularies[slot.feature][
                        slot.category
                    ]
        lookups = {
            name: np.array(weights) - means[name]
            for name, weights in category_weights.items()
        }

        def compute_contribution(codes: pa.StructArray, name: str) -> np.ndarray:
            code = codes.field(name).to_numpy(zero_copy_only=False)
            imputed = np.where(np.isfinite(code), code, fill_values.get(name, 0.0))
            if name in lookups:
                return lookups[name][imputed.astype(np.intp)]
            slope, mean, stddev = numeric_params.get(name, (0.0, 0.0, 1.0))
            return slope * ((imputed - mean) / stddev)

        return lambda codes: np.array(
            [compute_contribution(codes, name) for name in features]
        )

    def _terms(self) -> dict[str, Column]:
        """Return each feature's log-odds term. Categorical weights are looked up by index."""
        numeric_exprs = self.encoder.numbers(standardised=True)
        terms = {
            slot.feature: F.expr(f"{sql_text.number(slope)} * {expr}")
            for slot, slope, expr in zip(
                self.encoder.slots, self.weights[1:], numeric_exprs
            )
        }
        weight_lookup = constant_array([0.0, *self.weights[1:]], "double")
        for feature, index in zip(
            self.encoder.vocabularies, _one_hot_indices(self.encoder)
        ):
            terms[feature] = F.get(weight_lookup, index)
        return terms

    def _mean_terms(self) -> dict[str, float]:
        """Return the training mean of each feature's term (0 for standardised numeric features)."""
        means = defaultdict(float)
        for slot, weight in zip(self.encoder.slots, self.weights[1:], strict=True):
            if slot.category is not None:
                means[slot.feature] += weight * slot.mean
        return means

    def dump(self, spark: SparkSession, folder: str) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        return {"slots": self.encoder.to_document(), "weights": self.weights}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Deserialise a model from the output of :meth:`dump`."""
        return cls(Encoder.from_document(document["slots"]), tuple(document["weights"]))


@dataclass(frozen=True)
class LogisticProblem:
    """A labelled training set containing both classes, with its fitted encoder and row counts."""

    train: DataFrame
    encoder: Encoder
    rows: int
    positives: int


def fit_logistic(
    problems: Sequence[LogisticProblem], settings: Settings
) -> list[LogisticModel]:
    """Fit one L2-regularised logistic regression per problem.

    Minimises the summed log loss plus half the sum of squared weights, excluding the intercept.
    Problems share passes over the data but are fitted independently.
    """
    init_weights = {
        key: newton.initial_weights(
            len(problem.encoder.slots), problem.positives / problem.rows
        )
        for key, problem in enumerate(problems)
    }
    design_dfs = [
        _build_design_matrix(key, problem) for key, problem in enumerate(problems)
    ]
    design_df = reduce(DataFrame.unionByName, design_dfs)
    min_rows = min(p.rows for p in problems)
    fitted_weights = newton.minimise_log_loss(
        design_df, init_weights, settings, min_rows
    )
    return [
        LogisticModel(problem.encoder, tuple(fitted_weights[key].tolist()))
        for key, problem in enumerate(problems)
    ]


def fit_packed_logistic(
    packed: PackedRows,
    encoder: Encoder,
    num_rows: int,
    num_positives: int,
    settings: Settings,
) -> LogisticModel:
    """Fit a logistic regression on packed rows, as in :func:`fit_logistic`.

    Numeric features stay dictionary-encoded between passes.
    """
    scales = [
        (slot.mean, slot.deviation) for slot in encoder.slots if slot.category is None
    ]
    offsets = np.cumsum([len(scales), *map(len, encoder.vocabularies.values())])

    def build_design_block(features: Sequence[tuple], labels: np.ndarray) -> tuple:
        numeric = [
            ((dictionary - mean) / stddev, codes)
            for (dictionary, codes), (mean, stddev) in zip(features, scales)
        ]
        one_hot = [
            (
                np.where(vocab_indices > 0, offset + vocab_indices, 0).astype(np.int64),
                codes,
            )
            for (vocab_indices, codes), offset in zip(features[len(scales) :], offsets)
        ]
        return numeric, one_hot, labels

    blocks = packed.converted(encoder, build_design_block).select(
        F.lit(0).alias("problem"), "block"
    )
    init_weights = {
        0: newton.initial_weights(len(encoder.slots), num_positives / num_rows)
    }
    fitted_weights = newton.minimise_over_blocks(
        blocks, init_weights, settings, num_rows
    )
    return LogisticModel(encoder, tuple(fitted_weights[0].tolist()))


def _one_hot_indices(encoder: Encoder) -> list[Column]:
    """Return the active weight index for each categorical feature, or 0 for an unseen category."""
    indices, offset = [], len(encoder.numbers())
    for feature, vocabulary in encoder.vocabularies.items():
        lookup = constant_array(
            [0, *(offset + index for index in vocabulary.values())], "int"
        )
        indices.append(F.get(lookup, encoder.filled_place(feature)))
        offset += len(vocabulary)
    return indices


def _build_design_matrix(key: int, problem: LogisticProblem) -> DataFrame:
    numeric_sql = ", ".join(problem.encoder.numbers(standardised=True))
    return problem.train.select(
        F.lit(key).alias("problem"),
        F.col(LABEL).cast("double").alias("target"),
        F.expr(f"array({numeric_sql})").cast("array<double>").alias("numbers"),
        F.array(*_one_hot_indices(problem.encoder)).cast("array<int>").alias("hot"),
    )
