"""Train the four model families on one training set. None of them uses class weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import ContractError, SettingsError
from riskscope.models import binned_boosting, binned_forest, binning
from riskscope.models.binned_forest import BinnedForest
from riskscope.models.boosting import BoostedTrees
from riskscope.models.encoder import VECTOR_COLUMN, Encoder, nominal
from riskscope.models.forest import ForestModel
from riskscope.models.linear import (
    LogisticModel,
    LogisticProblem,
    PrevalenceModel,
    fit_logistic,
    fit_packed_logistic,
)
from riskscope.models.packed_rows import PackedRows
from riskscope.operators.contracts import require_both_classes
from riskscope.operators.features import FeatureSet
from riskscope.schema import LABEL
from riskscope.session import run_concurrently, core_count
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources import storage

type Model = PrevalenceModel | LogisticModel | ForestModel | BinnedForest | BoostedTrees

FAMILIES = ("prevalence", "logistic", "forest", "boosting")

# Maximum rows per cached partition when training tree models.
MAX_PARTITION_ROWS = 250_000

# MLlib trains the tree models up to this row count. Above it, trees are trained on binned rows,
# and preprocessing, logistic regression and boosting share one packed copy of the data.
MAX_MLLIB_ROWS = 100_000


def parameters(family: str, settings: Settings) -> dict:
    """Return the family's hyperparameters, as recorded in the model metadata."""
    return {
        "prevalence": {},
        "logistic": {"l2_penalty": 1.0, "max_iterations": settings.logistic_iterations},
        "forest": {
            "trees": settings.forest_trees,
            "max_depth": settings.forest_depth,
            "inputs_per_split": "sqrt",
            "bootstrap": True,
            "bins": settings.tree_bins,
        },
        "boosting": {
            "trees": settings.boosting_trees,
            "max_depth": settings.boosting_depth,
            "learning_rate": settings.learning_rate,
            "loss": "log_loss",
            "bins": settings.tree_bins,
        },
    }[family]


@dataclass(frozen=True)
class Trainer:
    """Trains models on labelled rows, fitting the preprocessing once for all families."""

    train: DataFrame
    id_column: str
    features: FeatureSet
    settings: Settings
    rows: int
    positives: int

    @classmethod
    def of(
        cls,
        train: DataFrame,
        id_column: str,
        features: FeatureSet,
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Create a trainer, counting the training rows and positive labels."""
        counts = train.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
        return cls(train, id_column, features, settings, *counts)

    @cached_property
    def encoder(self) -> Encoder:
        """The feature encoder fitted on the training rows."""
        if self.rows > MAX_MLLIB_ROWS:
            counts = self._packed.number_counts(), self._packed.text_counts()
            return Encoder.from_counts(*counts, self.features, self.settings)
        return Encoder.fit(self.train, self.features, self.settings)

    def fit(self, families: Sequence[str]) -> dict[str, Model]:
        """Fit the given model families concurrently."""
        if unknown := set(families) - set(FAMILIES):
            raise SettingsError(f"unknown model families: {', '.join(sorted(unknown))}")
        require_both_classes("training", self.rows, self.positives)
        if not self.encoder.slots:
            raise ContractError(
                "no_inputs", "no feature has a value in the training rows"
            )
        fit_tasks = [partial(getattr(Trainer, family), self) for family in families]
        return dict(
            zip(
                families,
                run_concurrently(self.train.sparkSession, *fit_tasks),
                strict=True,
            )
        )

    def prevalence(self) -> PrevalenceModel:
        """Fit a baseline model that predicts the training positive rate."""
        self._require_rows()
        return PrevalenceModel(self.positives / self.rows)

    def logistic(self) -> LogisticModel:
        """Fit an L2-regularised logistic regression with standardised numeric features."""
        require_both_classes("training", self.rows, self.positives)
        if self.rows > MAX_MLLIB_ROWS:
            counts = self.rows, self.positives
            return fit_packed_logistic(
                self._packed, self.encoder, *counts, self.settings
            )
        problem = LogisticProblem(self.train, self.encoder, self.rows, self.positives)
        return fit_logistic([problem], self.settings)[0]

    def forest(self) -> ForestModel | BinnedForest:
        """Fit a random forest on few partitions, since each emits statistics for every node."""
        self._require_rows()
        if self.rows > MAX_MLLIB_ROWS:
            imputed = self._filled(self._partitions(binned_forest.PARTITION_ROWS))
            return BinnedForest.fit(
                imputed, self.encoder, self._cuts(imputed), self.settings
            )
        return ForestModel.fit(
            self._vectors(MAX_PARTITION_ROWS), self.encoder, self.settings
        )

    def boosting(self) -> BoostedTrees:
        """Fit gradient-boosted trees."""
        require_both_classes("training", self.rows, self.positives)
        rows_per_partition = self._boosting_partition_rows
        if self.rows > MAX_MLLIB_ROWS:
            splits = self._cuts_by_id(self._partitions(rows_per_partition))
            return binned_boosting.fit(
                self._packed, self.rows, self.encoder, splits, self.settings
            )
        return BoostedTrees.fit(
            self._vectors(rows_per_partition), self.encoder, self.settings
        )

    @property
    def _boosting_partition_rows(self) -> int:
        """The target rows per partition for boosting, which makes hundreds of short passes.

        Scaling the partition size with the square root of the row count balances task launch
        overhead against the work per task.
        """
        return min(MAX_PARTITION_ROWS, 100 * math.isqrt(self.rows))

    @cached_property
    def _packed(self) -> PackedRows:
        """The rows packed into blocks, partitioned so each pass runs in full waves of tasks."""
        cores = core_count(self.train.sparkSession)
        waves = math.ceil(self.rows / (cores * binned_boosting.PARTITION_ROWS))
        num_tasks = min(cores * waves, self._partitions(self._boosting_partition_rows))
        block_rows = binned_boosting.BLOCK_ROWS
        return PackedRows.of(
            self.train, self.id_column, self.features, block_rows, num_tasks
        )

    def _vectors(self, rows_per_partition: int) -> DataFrame:
        """Return checkpointed feature vectors and labels, deterministically partitioned and sorted.

        MLlib generates random numbers per partition, so a seed is only reproducible across
        clusters if the layout depends on the data alone.
        """
        partitions = self._partitions(rows_per_partition)
        encoded = self.encoder.with_sparse_vector(self.train).select(
            self.id_column, VECTOR_COLUMN, LABEL
        )
        partitioned = encoded.repartition(partitions, self.id_column)
        label = F.col(LABEL).cast("double").alias(LABEL, metadata=nominal(2))
        return storage.checkpoint(
            partitioned.sortWithinPartitions(self.id_column).select(
                VECTOR_COLUMN, label
            )
        )

    def _filled(self, partitions: int) -> DataFrame:
        """Return imputed features and labels, partitioned and sorted as in :meth:`_vectors`."""
        imputed = self.train.select(
            self.id_column, *binning.imputed_features(self.encoder), LABEL
        )
        partitioned = imputed.repartition(partitions, self.id_column)
        return partitioned.sortWithinPartitions(*imputed.columns).drop(self.id_column)

    def _cuts(self, imputed: DataFrame) -> binning.CandidateSplits:
        sample = binning.sample_for_bin_edges(imputed, self.rows, self.settings)
        return binning.find_candidate_splits(
            sample, self.rows, self.encoder, self.settings
        )

    def _cuts_by_id(self, partitions: int) -> binning.CandidateSplits:
        """Compute the candidate splits for :meth:`_filled` while shuffling only the ids.

        Falls back to shuffling full rows if a sampled id hash does not identify a unique row.
        """
        ids = self.train.select(F.col(self.id_column).alias("_id"))
        partitioned = ids.repartition(partitions, "_id").sortWithinPartitions("_id")
        sampled_hashes = binning.sample_for_bin_edges(
            partitioned.select(F.xxhash64("_id")), self.rows, self.settings
        )
        matched_rows = self._packed.filled_rows(
            self.encoder, sampled_hashes[0].combine_chunks()
        )
        sample = matched_rows.limit(len(sampled_hashes) + 1).toArrow()
        if len(sample) != len(sampled_hashes):
            return self._cuts(self._filled(partitions))
        return binning.find_candidate_splits(
            sample, self.rows, self.encoder, self.settings
        )

    def _partitions(self, rows_per_partition: int) -> int:
        """Return the partition count, rounded up to a power of two to suit most core counts."""
        return 1 << (math.ceil(self.rows / rows_per_partition) - 1).bit_length()

    def _require_rows(self) -> None:
        if self.rows == 0:
            raise ContractError("empty_split", "there are no labelled training rows")
