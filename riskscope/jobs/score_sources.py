"""Score sources for reports and charts: the score log, or a model saved by a study.

Both sources return rows in the score log schema, so downstream code can use either one.
Neither trains a model.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.errors import ChecksumError
from riskscope.models import shapley, shuffling, store
from riskscope.models.training import Model
from riskscope.operators import locks
from riskscope.plans.inputs import read_logged_contributions
from riskscope.schema import EMPLOYEE_ID, FEATURES, LABEL, MODEL_ID, SCORE, SCORE_ID
from riskscope.settings import Period, Settings
from riskscope.sources import storage
from riskscope.sources.tables import labelled, read_cases, read_snapshots, read_table

# Study metadata fields that describe the selected model and threshold.
_DECISION_FIELDS = (
    "model_label",
    "family",
    "parameters",
    "operating_threshold",
    "threshold_selected_on",
    "test_used_for_selection",
    "model_sha256",
)


@dataclass(frozen=True)
class LoggedScoreSource:
    """Logged scores and attributions for all models. The serving model has the latest lock."""

    origins: ClassVar[dict[str, str]] = {
        "quality": "the locked model's logged scores",
        "contributions": "the locked model's logged attributions",
        "permutation_importance": "the saved trees, which may be another model than the locked one",
    }
    features: ClassVar[tuple[str, ...]] = FEATURES

    spark: SparkSession
    data_dir: str
    settings: Settings

    @property
    def threshold(self) -> float:
        """The operating threshold used to chart all models."""
        return self.settings.operating_threshold

    def decision(self) -> dict:
        """Return the latest valid lock with its model's registry entry, or raise ``LockError``."""
        lock = locks.current_lock(read_table(self.spark, self.data_dir, "model_locks"))
        registry_df = read_table(self.spark, self.data_dir, "model_registry")
        entry = registry_df.where(F.col(MODEL_ID) == lock.model_id).first()
        model_info = {
            name: entry and entry[name] for name in ("study", "family", "settings")
        }
        return lock.asDict() | model_info

    def cases(self, period: Period) -> DataFrame:
        """Return the period's labelled scores, including duplicates."""
        return read_cases(self.spark, self.data_dir, period)

    def contributions(self) -> DataFrame:
        """Return each explained score's model ID and one contribution column per feature."""
        return read_logged_contributions(self.spark, self.data_dir)

    def model(self) -> Model:
        """Load the model used for permutation importance."""
        return store.load_serving_model(
            self.spark, self.data_dir, settings=self.settings
        )


@dataclass(frozen=True)
class SavedStudyScoreSource:
    """Scores computed by a model that ``persist_final_model`` or ``full_study_run`` saved."""

    origins: ClassVar[dict[str, str]] = {
        "all_figures": "the model that the study saved"
    }

    snapshots: DataFrame
    settings: Settings
    saved: Model
    metadata: Mapping

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings, study_dir: str
    ) -> Self:
        """Load the model and its metadata. Raises ``ChecksumError`` on a checksum mismatch."""
        model_dir = storage.join(study_dir, "model")
        model = store.load_model(spark, model_dir)
        metadata_json = storage.read_text(
            spark, storage.join(study_dir, "model_metadata.json")
        )
        metadata = json.loads(metadata_json)
        if metadata["model_sha256"] != store.read_checksum(spark, model_dir):
            raise ChecksumError(f"the metadata in {study_dir} describes another model")
        return cls(read_snapshots(spark, data_dir, settings), settings, model, metadata)

    @property
    def features(self) -> tuple[str, ...]:
        """The raw features that the model was fitted on."""
        return tuple(self.metadata["feature_list"])

    @property
    def threshold(self) -> float:
        """The study's locked operating threshold."""
        return self.metadata["operating_threshold"]

    def decision(self) -> dict:
        """Return the locked model's details. The model ID is 0 if it has none in the lock table."""
        decision_fields = {name: self.metadata[name] for name in _DECISION_FIELDS}
        return {MODEL_ID: self.metadata["lock_model_id"] or 0, **decision_fields}

    def cases(self, period: Period) -> DataFrame:
        """Score the period's labelled snapshots."""
        scored_df = self.saved.score(self._rows(period)).withColumn(
            SCORE_ID, F.col(EMPLOYEE_ID)
        )
        return storage.checkpoint(
            scored_df.select(SCORE_ID, MODEL_ID, EMPLOYEE_ID, LABEL, SCORE)
        )

    def contributions(self) -> DataFrame:
        """Compute feature contributions for the validation rows."""
        validation_df = self._rows(self.settings.validation).select(
            MODEL_ID, *self.features
        )
        return shapley.with_contributions(
            validation_df, self.saved, self.features, self.settings
        )

    def model(self) -> Model:
        """Return the model used for permutation importance."""
        return self.saved

    def _rows(self, period: Period) -> DataFrame:
        model_id = F.lit(self.decision()[MODEL_ID]).cast("long")
        return labelled(self.snapshots, period).withColumn(MODEL_ID, model_id)


type ScoreSource = LoggedScoreSource | SavedStudyScoreSource


def get_score_source(
    spark: SparkSession, data_dir: str, settings: Settings, study_dir: str | None
) -> ScoreSource:
    """Return a source for the study in ``study_dir`` if given, otherwise for the logged scores."""
    if study_dir:
        return SavedStudyScoreSource.open(spark, data_dir, settings, study_dir)
    return LoggedScoreSource(spark, data_dir, settings)


def compute_validation_importance(
    source: ScoreSource, snapshots_df: DataFrame
) -> DataFrame:
    """The permutation importance of the source's model on the validation snapshots."""
    validation_df = labelled(snapshots_df, source.settings.validation)
    importance_df = shuffling.permutation_importance(
        validation_df, source.model(), source.features, source.settings
    )
    return importance_df.drop("baseline")
