"""Random forest candidate model, built as an ensemble of MLlib subforests.

During training, MLlib stores a weight and a node ID per row and tree, and shuffles statistics for
every active node of every tree. Training one subforest at a time needs a fraction of that memory,
while training several concurrently keeps all cores busy when there are fewer partitions than cores.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.models.binned_forest import BinnedForest
from riskscope.models.encoder import VECTOR_COLUMN, Encoder
from riskscope.schema import LABEL, SCORE
from riskscope.session import run_concurrently, core_count, ensure_min_partitions
from riskscope.settings import Settings
from riskscope.sources import storage

SUBFORESTS = 8


@dataclass(frozen=True)
class ForestModel:
    """Random forest that scores a row by averaging its leaf's positive rate across all trees."""

    family: ClassVar[str] = "forest"

    encoder: Encoder
    groves: tuple[RandomForestClassificationModel, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, encoder: Encoder, settings: Settings) -> Self:
        """Train deep trees on bootstrap samples of all rows, with a separate seed per subforest."""
        num_subforests = min(SUBFORESTS, settings.forest_trees)
        estimators = [
            RandomForestClassifier(
                featuresCol=VECTOR_COLUMN,
                labelCol=LABEL,
                numTrees=len(range(index, settings.forest_trees, num_subforests)),
                maxDepth=settings.forest_depth,
                maxBins=settings.tree_bins,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so seeds must be widely spaced.
                seed=settings.seed + (index << 32),
            )
            for index in range(num_subforests)
        ]
        spark = train_df.sparkSession
        fit_tasks = [partial(estimator.fit, train_df) for estimator in estimators]
        parallelism = math.ceil(core_count(spark) / train_df.rdd.getNumPartitions())
        return cls(
            encoder, tuple(run_concurrently(spark, *fit_tasks, at_once=parallelism))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``."""
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        encoded_df = self.encoder.with_sparse_vector(ensure_min_partitions(df))
        votes_df = encoded_df.withColumn("_votes", F.lit(0.0))
        for subforest in self.groves:
            votes = (
                F.col("_votes")
                + vector_to_array(F.col(subforest.getRawPredictionCol()))[1]
            )
            votes_df = subforest.transform(votes_df).select(
                *df.columns, VECTOR_COLUMN, votes.alias("_votes")
            )
        return votes_df.select(*df.columns, (F.col("_votes") / num_trees).alias(SCORE))

    def dump(self, spark: SparkSession, folder: str) -> dict:
        """Save the subforests under ``folder`` and return the model metadata."""
        names = [f"grove-{index}" for index in range(len(self.groves))]
        for name, subforest in zip(names, self.groves, strict=True):
            subforest.write().overwrite().save(storage.join(folder, name))
        return {"slots": self.encoder.to_document(), "groves": names}

    @classmethod
    def restore(
        cls, spark: SparkSession, folder: str, document: dict
    ) -> Self | BinnedForest:
        """Load a model saved by :meth:`dump` or :meth:`BinnedForest.dump`."""
        if "groves" not in document:
            return BinnedForest.restore(spark, folder, document)
        paths = [storage.join(folder, name) for name in document["groves"]]
        subforests = tuple(map(RandomForestClassificationModel.load, paths))
        return cls(Encoder.from_document(document["slots"]), subforests)
