"""Run the study end to end as a pipeline of resumable stages."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.errors import ContractError, SettingsError
from riskscope.functions.outcomes import CONFUSION_COUNTS
from riskscope.jobs.study import Study, build_lock_record, read_lock, write_test_results
from riskscope.models import store
from riskscope.models.training import Model
from riskscope.operators import lift, subgroups
from riskscope.operators.predictions import with_errors
from riskscope.operators.thresholds import LOCKABLE_FAMILIES
from riskscope.schema import EMPLOYEE_ID, SNAPSHOT_DATE
from riskscope.settings import DEFAULTS, Period, Settings
from riskscope.sources import storage
from riskscope.sources.outputs import Outputs, json_text

log = logging.getLogger("riskscope.jobs.full_study_run")


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the candidates, then lock, diagnose, test and save the best model.

    Rerunning with the same output directory resumes after the last completed stage. An existing
    lock is never overwritten. Use a new directory to redo model selection, change the settings, or
    run after a change to any rows that an earlier stage used.
    """
    study = Study.open(spark, data_dir, settings, settings.validation, settings.test)
    pipeline = _StudyPipeline(
        spark, study, Outputs(spark, output_dir, "full_study_run")
    )
    pipeline.pin_settings()
    pipeline.pin_rows(settings.train)
    pipeline.pin_rows(settings.validation)
    for stage in (
        pipeline.fit_candidates,
        pipeline.write_lock,
        pipeline.diagnose_validation,
        pipeline.evaluate_test,
        pipeline.save_winner,
    ):
        pipeline.once(stage)
    return pipeline.outcome()


@dataclass(frozen=True)
class _StudyPipeline:
    """The study's stages. They share results only through files, so a run can resume at any one."""

    spark: SparkSession
    study: Study
    outputs: Outputs

    def pin_settings(self) -> None:
        """Record the settings, raising ``SettingsError`` if an earlier run used different ones."""
        if not self._pin("settings.json", json_text(asdict(self.study.settings))):
            raise SettingsError(
                f"the study in {self.outputs.folder} began with other settings"
            )

    def pin_rows(self, period: Period) -> None:
        """Record the period's data fingerprint, raising ``ContractError`` if it has changed."""
        if not self._pin(
            f"_fingerprints/{period.name}", self.study.fingerprint(period)
        ):
            detail = (
                f"the study in {self.outputs.folder} has used other {period.name} rows"
            )
            raise ContractError("changed_rows", detail)

    def once(self, stage: Callable[[], None]) -> None:
        """Run a stage unless an earlier run already completed it."""
        marker_path = self.outputs.path(f"_finished/{stage.__name__}")
        if storage.exists(self.spark, marker_path):
            log.info("%s was finished earlier", stage.__name__)
            return
        stage()
        storage.write_text(self.spark, marker_path, "")

    def fit_candidates(self) -> None:
        for family, model in self.study.fit(*LOCKABLE_FAMILIES).items():
            store.save_model(
                self.spark, model, self.outputs.path(f"candidates/{family}")
            )

    def write_lock(self) -> None:
        candidates = {family: self._candidate(family) for family in LOCKABLE_FAMILIES}
        scored_df = self.study.score_each(candidates, self.study.settings.validation)
        json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        lock_json = (
            build_lock_record(self.study.choose(scored_df)).select(json_col).first()[0]
        )
        storage.publish_text(self.spark, self.outputs.path("lock.json"), lock_json)

    def diagnose_validation(self) -> None:
        lock = self._lock()
        settings = self.study.settings
        features = self.study.features
        extra_cols = [SNAPSHOT_DATE, *features.names]
        scored_df = self.study.score(
            self._candidate(lock.family), settings.validation, extra_cols
        )
        self.outputs.csv_files(
            validation_errors=with_errors(scored_df, lock.operating_threshold),
            validation_risk_deciles=lift.risk_bands(
                scored_df, EMPLOYEE_ID, bands=settings.bands
            ),
            validation_subgroup_metrics=subgroups.subgroup_metrics(
                scored_df,
                features.text,
                lock.operating_threshold,
                settings.minimum_group_size,
            ),
        )

    def evaluate_test(self) -> None:
        """Evaluate on the test rows, which may change until this stage (e.g. late labels)."""
        lock = self._lock()
        self.pin_rows(self.study.settings.test)
        write_test_results(self.study, self._candidate(lock.family), lock, self.outputs)

    def save_winner(self) -> None:
        lock = self._lock()
        self.pin_rows(self.study.settings.test)
        model = self._candidate(lock.family)
        serving_config = self.study.terms(lock)
        checksum = store.save_model(
            self.spark, model, self.outputs.path("model"), serving_config
        )
        metadata = self.study.metadata(lock, checksum, self._test_metrics().first())
        self.outputs.json_document("model_metadata.json", metadata)

    def outcome(self) -> DataFrame:
        """Return the selected model, threshold and test results from the saved outputs."""
        lock = self._lock()
        metadata_df = self.spark.read.json(
            self.outputs.path("model_metadata.json"), multiLine=True
        )
        return metadata_df.select("splits", "test_metrics.*").select(
            F.lit(lock.family).alias("model"),
            F.lit(lock.operating_threshold).alias("threshold"),
            *(
                F.col(f"splits.{name}.rows").alias(f"{name}_rows")
                for name in self.study.splits
            ),
            F.expr("true_positive + false_negative AS test_positives"),
            F.lit(lock.validation_f1).alias("validation_f1"),
            F.expr("double(roc_auc) AS test_roc_auc"),
            F.expr("f1 AS test_f1"),
            *CONFUSION_COUNTS,
        )

    def _pin(self, name: str, text: str) -> bool:
        """Write ``text`` if the file does not exist, and return whether the stored text matches."""
        path = self.outputs.path(name)
        storage.publish_text(self.spark, path, text)
        return storage.read_text(self.spark, path) == text

    def _candidate(self, family: str) -> Model:
        return store.load_model(self.spark, self.outputs.path(f"candidates/{family}"))

    def _lock(self) -> Row:
        return read_lock(
            self.spark, self.study.data_dir, self.outputs.path("lock.json")
        )

    def _test_metrics(self) -> DataFrame:
        return self.spark.read.json(self.outputs.path("test_metrics"))


if __name__ == "__main__":
    cli.run(full_study_run)
