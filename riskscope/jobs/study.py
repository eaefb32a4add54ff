"""Shared steps for study jobs: data validation, training, model selection and result output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskscope.models import store, training
from riskscope.models.training import Model, Trainer
from riskscope.operators import contracts, lift, locks, metrics, splits, thresholds
from riskscope.operators.features import FeatureSet
from riskscope.operators.fingerprint import fingerprint
from riskscope.operators.predictions import with_predictions
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_DATE, TABLE_SCHEMAS
from riskscope.session import run_concurrently, repartition_evenly
from riskscope.settings import Period, Settings
from riskscope.sources.outputs import Outputs, read_json
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import labelled, read_snapshots, read_table

# Default model family to refit when a lock does not specify one.
FINAL_FAMILY = "boosting"

_LOCK_FILE_SCHEMA = (
    StructType([*TABLE_SCHEMAS["model_locks"]])
    .add("family", "string")
    .add("validation_f1", "double")
)


@dataclass(frozen=True)
class Study:
    """Snapshots that meet the data contract, with labelled rows in the periods that a job needs."""

    data_dir: str
    snapshots: DataFrame
    features: FeatureSet
    settings: Settings
    splits: Mapping[str, Row]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        *eval_periods: Period,
    ) -> Self:
        """Read and validate the snapshots. The training period is always required."""
        snapshots_df = contracts.enforce_data_contract(
            read_snapshots(spark, data_dir, settings)
        )
        stats = splits.enforce_split_separation(
            labelled(snapshots_df), [settings.train, *eval_periods], LABEL
        )
        return cls(
            data_dir, snapshots_df, FeatureSet.of(snapshots_df.schema), settings, stats
        )

    @property
    def train_rows(self) -> int:
        """The number of labelled training rows."""
        return self.splits["train"].row_count

    def rows(self, period: Period) -> DataFrame:
        """Return the period's labelled rows."""
        return labelled(self.snapshots, period)

    def fingerprint(self, period: Period) -> str:
        """Hash the ID, date, label and feature columns of the period's labelled rows."""
        columns = EMPLOYEE_ID, SNAPSHOT_DATE, LABEL, *self.features.names
        return fingerprint(self.rows(period).select(*columns))

    def require_both_classes(self, period: Period) -> None:
        """Fail before training unless the period has both classes, which ranking metrics need."""
        stats = self.splits[period.name]
        contracts.require_both_classes(
            period.name, stats.row_count, stats.positive_cases
        )

    def fit(self, *families: str) -> dict[str, Model]:
        """Fit the models and their preprocessing on the training rows only."""
        counts = self.train_rows, self.splits["train"].positive_cases
        train_df = self.rows(self.settings.train)
        return Trainer(
            train_df, EMPLOYEE_ID, self.features, self.settings, *counts
        ).fit(families)

    def reported_model(self, model_dir: str | None) -> Model:
        """Load the model from ``model_dir`` to skip training, or fit a boosting model if unset."""
        if model_dir:
            return store.load_model(self.snapshots.sparkSession, model_dir)
        return self.fit(FINAL_FAMILY)[FINAL_FAMILY]

    def terms(self, lock: Row) -> store.ServingConfig:
        """Build the serving config that is saved with a locked model."""
        return store.ServingConfig(
            lock.model_id, lock.operating_threshold, list(self.features.names)
        )

    def score(
        self, model: Model, period: Period, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Score the period's labelled rows, checkpointing to avoid recomputation downstream."""
        scored_df = model.score(repartition_evenly(self.rows(period), EMPLOYEE_ID))
        return checkpoint(scored_df.select(EMPLOYEE_ID, *extra_cols, LABEL, SCORE))

    def score_each(self, models: Mapping[str, Model], period: Period) -> DataFrame:
        """Score the period with several models in one pass, unpivoted to a row per ``model``."""
        df = repartition_evenly(self.rows(period), EMPLOYEE_ID)
        for index, model in enumerate(models.values()):
            df = model.score(df).withColumnRenamed(SCORE, f"_score_{index}")
        score_cols = [
            F.col(f"_score_{index}").alias(name) for index, name in enumerate(models)
        ]
        unpivoted_df = df.unpivot([EMPLOYEE_ID, LABEL], score_cols, "model", SCORE)
        return checkpoint(unpivoted_df.select("model", EMPLOYEE_ID, LABEL, SCORE))

    def best_threshold(self, scored_df: DataFrame) -> float:
        """Return the grid threshold that maximises F1 on one model's scored rows."""
        sweep_df = thresholds.sweep_thresholds(scored_df, self.settings.threshold_grid)
        return thresholds.best_threshold(sweep_df).first().threshold

    def choose(self, scored_df: DataFrame) -> DataFrame:
        """Return each ``model`` at its best threshold, with the best model marked ``selected``."""
        sweep_df = thresholds.sweep_thresholds(
            scored_df, self.settings.threshold_grid, ["model"]
        )
        best_thresholds_df = checkpoint(thresholds.best_threshold(sweep_df, ["model"]))
        best_model = (
            thresholds.best_model(best_thresholds_df, "model", "model").first().model
        )
        return best_thresholds_df.withColumn("selected", F.col("model") == best_model)

    def metadata(self, lock: Row, model_sha256: str, test_metrics: Row) -> dict:
        """Build the metadata needed to audit or reproduce a saved model."""
        summary_df = splits.split_summary(
            labelled(self.snapshots), self.settings.periods, LABEL
        )
        split_stats = summary_df.where(F.col("split") != splits.UNASSIGNED).collect()
        return {
            "family": lock.family,
            "model_label": lock.model_label,
            "parameters": training.parameters(lock.family, self.settings),
            "random_seed": self.settings.seed,
            "target": self.settings.label_column,
            "prediction_horizon_days": self.settings.horizon_days,
            "lock_model_id": lock.model_id,
            "operating_threshold": lock.operating_threshold,
            "threshold_selected_on": lock.threshold_selected_on,
            "test_used_for_selection": lock.test_used_for_selection,
            "feature_list": self.features.names,
            "excluded_feature_list": self.features.excluded,
            "data_dir": str(self.data_dir),
            "training_fingerprint": self.fingerprint(self.settings.train),
            "splits": {
                row.split: {
                    "start": row.first_date,
                    "end": row.last_date,
                    "rows": row.row_count,
                }
                for row in split_stats
            },
            "test_metrics": test_metrics.asDict(),
            "model_sha256": model_sha256,
            "versions": store.software_versions(self.snapshots.sparkSession),
            "created_at": datetime.now(UTC),
        }


def build_lock_record(candidates_df: DataFrame) -> DataFrame:
    """Build the lock record for the model selected by :meth:`Study.choose`."""
    selected_df = candidates_df.where("selected").withColumnRenamed("model", "family")
    return locks.build_lock_records(selected_df, F.initcap("family"), "family")


def read_lock(spark: SparkSession, data_dir: str, lock_path: str | None = None) -> Row:
    """Read the latest valid lock from ``lock_path`` if given, otherwise from the lock table."""
    if lock_path:
        locks_df = read_json(spark, lock_path, _LOCK_FILE_SCHEMA).fillna(
            {"family": FINAL_FAMILY}
        )
    else:
        table_df = read_table(spark, data_dir, "model_locks")
        locks_df = table_df.withColumn("family", F.lit(FINAL_FAMILY))
    return locks.current_lock(locks_df)


def write_test_results(
    study: Study, model: Model, lock: Row, outputs: Outputs
) -> DataFrame:
    """Score the test period once, write all five outputs from it, and return the metrics."""
    settings = study.settings
    threshold = lock.operating_threshold
    scored_df = study.score(model, settings.test, [SNAPSHOT_DATE])
    metrics_df, deciles_df, top_risk_df = run_concurrently(
        scored_df.sparkSession,
        lambda: checkpoint(
            metrics.evaluate(scored_df, threshold).select(*metrics.METRIC_COLUMNS)
        ),
        lambda: lift.risk_bands(scored_df, EMPLOYEE_ID, bands=settings.bands),
        lambda: lift.top_risk_groups(
            scored_df, EMPLOYEE_ID, fractions=settings.top_fractions
        ),
    )
    outputs.csv_files(
        test_predictions=with_predictions(scored_df, threshold),
        test_confusion_matrix=metrics.confusion_cells(
            metrics.threshold_metrics(scored_df, threshold)
        ),
        test_risk_deciles=deciles_df,
        test_top_risk=top_risk_df,
    )
    return outputs.json("test_metrics", metrics_df)
