"""Aggregate metrics and metadata for a locked model, shared by its report and fact package.

No models are fitted, and the results contain no employee-level data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import CONFUSION_COUNTS
from riskscope.jobs.score_sources import (
    ScoreSource,
    get_score_source,
    compute_validation_importance,
)
from riskscope.operators import (
    attribution,
    importance,
    lift,
    metrics,
    splits,
    subgroups,
)
from riskscope.operators.features import FeatureSet
from riskscope.plans.inputs import with_employee_columns
from riskscope.schema import LABEL, MODEL_ID, SCORE_ID
from riskscope.session import run_concurrently
from riskscope.settings import Settings
from riskscope.sources.tables import labelled, read_snapshots

# Caveats that must accompany these results, for both readers and downstream systems.
LIMITATIONS = {
    "threshold": "The threshold maximises a statistic. It knows nothing of costs or capacity.",
    "causes": "Importance and contributions describe the model. They do not show why people leave.",
    "fairness": "Differences between groups are prompts to investigate, not findings on fairness.",
    "use": "A score is no ground for a decision against the employee it is about.",
}


@dataclass(frozen=True)
class Evidence:
    """Summary tables for a locked model; :meth:`gather` collects small ones concurrently."""

    source: ScoreSource
    decision: Mapping
    data_dir: str
    snapshots: DataFrame
    validation: DataFrame
    test: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        study_dir: str | None = None,
    ) -> Self:
        """Load evidence for the model in ``study_dir``, or else the logged production model."""
        source = get_score_source(spark, data_dir, settings, study_dir)
        decision = source.decision()
        validation_df, test_df = (
            source.cases(period).where(F.col(MODEL_ID) == decision[MODEL_ID])
            for period in (settings.validation, settings.test)
        )
        snapshots_df = read_snapshots(spark, data_dir, settings)
        return cls(source, decision, data_dir, snapshots_df, validation_df, test_df)

    def gather(
        self, **table_builders: Callable[[], DataFrame]
    ) -> dict[str, list[dict]]:
        """Concurrently collect tables as lists of dicts. Settings must bound their row counts."""

        def collect_rows(name: str) -> list[dict]:
            return [row.asDict() for row in table_builders[name]().collect()]

        tasks = [partial(collect_rows, name) for name in table_builders]
        return dict(
            zip(
                table_builders,
                run_concurrently(self.snapshots.sparkSession, *tasks),
                strict=True,
            )
        )

    def specification(self) -> dict:
        """Return the model's metadata and selection decision."""
        return {
            **self.decision,
            "target": self.source.settings.label_column,
            "prediction_horizon_days": self.source.settings.horizon_days,
            "feature_count": len(self.source.features),
        }

    def splits(self) -> DataFrame:
        """Summarise the labelled snapshots in each split."""
        periods = self.source.settings.periods
        summary_df = splits.split_summary(labelled(self.snapshots), periods, LABEL)
        return summary_df.where(F.col("split") != splits.UNASSIGNED)

    def test_metrics(self) -> DataFrame:
        """Return test set metrics at the locked threshold."""
        metrics_df = metrics.evaluate(self.test, self._threshold, once_per=SCORE_ID)
        return metrics_df.select(*metrics.METRIC_COLUMNS)

    def test_top_risk(self) -> DataFrame:
        """Return capture rate and lift for the highest-risk fractions of the test set."""
        fractions = self.source.settings.top_fractions
        top_risk_df = lift.top_risk_groups(
            self.test, SCORE_ID, fractions=fractions, has_copies=True
        )
        return top_risk_df.orderBy("requested_top_percentage")

    def validation_errors(self) -> DataFrame:
        """Return validation set confusion counts at the locked threshold."""
        counts_df = metrics.threshold_metrics(
            self.validation, self._threshold, once_per=SCORE_ID
        )
        return counts_df.select("row_count", *CONFUSION_COUNTS, "error_count")

    def permutation_ranking(self, top_n: int) -> DataFrame:
        """Return the top features by drop in validation average precision when permuted."""
        ranked_df = compute_validation_importance(self.source, self.snapshots)
        return importance.top_ranked(ranked_df, top_n)

    def contribution_ranking(self, top_n: int) -> DataFrame:
        """Return the top features by mean absolute SHAP contribution."""
        contributions_df = self.source.contributions().where(
            F.col(MODEL_ID) == self.decision[MODEL_ID]
        )
        ranked_df = attribution.summarise_importance(
            contributions_df, self.source.features
        )
        return importance.top_ranked(ranked_df, top_n).drop("row_count")

    def validation_subgroups(self) -> DataFrame:
        """Return metrics at the locked threshold for each subgroup that meets the minimum size."""
        settings = self.source.settings
        return subgroups.subgroup_metrics(
            with_employee_columns(
                self.validation, self.data_dir, settings, self.groupings
            ),
            self.groupings,
            self._threshold,
            settings.minimum_group_size,
        )

    @property
    def groupings(self) -> tuple[str, ...]:
        """The categorical columns that define workforce subgroups."""
        return FeatureSet.of(self.snapshots.schema).text

    @property
    def _threshold(self) -> float:
        return self.decision["operating_threshold"]
