"""Shared helpers for loading and joining query inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskscope.models.encoder import Encoder
from riskscope.operators import attribution
from riskscope.operators.joins import join_lookup
from riskscope.schema import (
    EMPLOYEE_ID,
    FEATURES,
    LABEL,
    MODEL_ID,
    SCORE,
    SCORE_ID,
    TEXT_FEATURES,
)
from riskscope.settings import Settings
from riskscope.sources.tables import read_snapshots, read_table

PER_MODEL = (MODEL_ID,)


def with_employee_columns(
    score_log: DataFrame,
    data_dir: str,
    settings: Settings,
    snapshot_cols: Sequence[str],
    *extra_score_cols: str,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate scores and left join employee snapshot columns, which are null if unmatched."""
    employees = read_snapshots(score_log.sparkSession, data_dir, settings).select(
        EMPLOYEE_ID, *snapshot_cols
    )
    scores = score_log.select(
        SCORE_ID, MODEL_ID, EMPLOYEE_ID, *extra_score_cols, LABEL, SCORE
    )
    return join_lookup(
        scores, employees, [EMPLOYEE_ID], SCORE_ID, has_copies=True, tasks=tasks
    )


def read_logged_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    """Load the encoder that defines the slot layout of the logged attributions."""
    return Encoder.from_table(
        read_table(spark, data_dir, "feature_slots"), TEXT_FEATURES
    )


def read_logged_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate valid attributions, summing slots by feature before the shuffle."""
    slot_features = read_logged_encoder(spark, data_dir).slot_features
    attributions = read_table(spark, data_dir, "slot_attributions")
    valid_rows = attributions.where(
        attribution.invalid_reason(len(slot_features)).isNull()
    )
    return attribution.sum_slots_by_feature(
        valid_rows, slot_features, FEATURES
    ).dropDuplicates([SCORE_ID])
