"""Compute upserts for the snapshot table and the score log from a batch of updates.

Each stored row records the version of its source update and is overwritten only by a newer one.
Merges are therefore idempotent and independent of update order and batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.outcomes import is_binary
from riskscope.operators.contracts import first_violated_rule
from riskscope.operators.joins import join_lookup
from riskscope.operators.picking import best_per_group
from riskscope.schema import (
    EMPLOYEE_ID,
    LABEL,
    SCORE_ID,
    SNAPSHOT_DATE,
    TARGET,
    UPDATE_ID,
)

# Updates are compared by these columns, in order; higher values are newer.
VERSION_COLUMNS = ("updated_at", UPDATE_ID)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with their ``broken_rule``, deduplicated by update id."""
    checked = updates.withColumn("broken_rule", first_violated_rule())
    return checked.where("broken_rule IS NOT NULL").dropDuplicates([UPDATE_ID])


def latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each employee."""
    return best_per_group(
        updates.where(first_violated_rule().isNull()), [EMPLOYEE_ID], VERSION_COLUMNS
    )


def as_stored_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add the initial merge metadata to snapshots that have not been updated yet."""
    return snapshots.withColumns(
        {**_null_version_columns(), "merge_action": F.lit("kept")}
    )


def snapshot_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each employee's latest valid update, unless the stored row is at least as recent.

    Only the key and merge metadata are read from the stored table.
    """
    latest_updates = latest_valid_updates(updates)
    existing = stored.select(
        EMPLOYEE_ID, "merge_action", F.struct(*VERSION_COLUMNS).alias("stored_version")
    )
    action = F.when(F.col("merge_action") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        latest_updates.join(existing, EMPLOYEE_ID, "left")
        .where(
            F.isnull("stored_version")
            | (F.struct(*VERSION_COLUMNS) > F.col("stored_version"))
        )
        .withColumn("merge_action", action)
        .select(*stored.columns)
    )


def as_stored_scores(score_log: DataFrame) -> DataFrame:
    """Convert logged scores to their stored form before backfill; non-binary labels become null."""
    return score_log.withColumns(
        {
            LABEL: F.when(is_binary(), F.col(LABEL)),
            "label_source": F.when(is_binary(), "log").otherwise("none"),
            **_null_version_columns(),
        }
    )


def score_changes(
    stored: DataFrame, score_log: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the scores to upsert: newly logged ones and stored ones with a label to backfill.

    A score without a logged label is backfilled from the latest labelled update for the same
    employee and snapshot date.
    """
    keys = [EMPLOYEE_ID, SNAPSHOT_DATE]
    labels = (
        updates.where(is_binary(TARGET))
        .select(*keys, *VERSION_COLUMNS, TARGET)
        .dropna(subset=keys)
    )
    outcomes = best_per_group(labels, keys, VERSION_COLUMNS).select(
        *keys,
        F.struct(*VERSION_COLUMNS).alias("version"),
        F.col(TARGET).alias("outcome"),
    )
    new_scores = score_log.distinct().join(
        stored.select(SCORE_ID), SCORE_ID, "left_anti"
    )
    scores = as_stored_scores(new_scores).withColumn("is_new", F.lit(True))
    scores = scores.unionByName(stored.withColumn("is_new", F.lit(False)))

    unlabelled = as_stored_scores(score_log).where("label_source != 'log'")
    candidates = join_lookup(
        scores.where("label_source != 'log'"),
        outcomes,
        keys,
        SCORE_ID,
        sample_from=unlabelled,
    )
    backfill_sql = {LABEL: "outcome", "label_source": "'update'"} | {
        c: f"version.{c}" for c in VERSION_COLUMNS
    }
    backfilled = (
        candidates.withColumn("is_newer", F.col("version") > F.struct(*VERSION_COLUMNS))
        .where("is_new OR is_newer")
        .withColumns(
            {
                old: F.expr(f"if(is_newer, {new}, {old})")
                for old, new in backfill_sql.items()
            }
        )
    )
    new_labelled = scores.where("is_new AND label_source = 'log'")
    return new_labelled.select(*stored.columns).unionByName(
        backfilled.select(*stored.columns)
    )


def _null_version_columns() -> dict[str, Column]:
    """Return null version columns, which sort before any real version."""
    return {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        UPDATE_ID: F.lit(None).cast("long"),
    }
