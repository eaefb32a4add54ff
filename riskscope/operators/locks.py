"""Model locks: records that freeze the model and threshold before test-period evaluation."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskscope.errors import LockError
from riskscope.functions.outcomes import is_probability
from riskscope.functions.values import first_failed_rule, utc_now
from riskscope.operators.joins import broadcast_if_small
from riskscope.schema import MODEL_ID

LOCKED = "LOCKED_BEFORE_FINAL_TEST"


def lock_violation() -> Column:
    """Return the first rule a lock violates, or null if it permits test-period evaluation."""
    return first_failed_rule(
        {
            "bad_status": F.col("status") == LOCKED,
            "test_used": ~F.col("test_used_for_selection"),
            "bad_threshold": is_probability("operating_threshold"),
        }
    )


def valid_locks(locks: DataFrame) -> DataFrame:
    """Return the locks that pass every validation rule."""
    return locks.where(lock_violation().isNull())


def current_lock(locks: DataFrame) -> Row:
    """Return the latest valid lock, or raise ``LockError`` if there is none."""
    lock = valid_locks(locks).orderBy(F.desc("locked_at"), F.desc(MODEL_ID)).first()
    if lock is None:
        raise LockError(
            f"no valid lock: one needs status {LOCKED}, test_used_for_selection false "
            "and an operating_threshold from 0 to 1"
        )
    return lock


def with_locked_threshold(scores: DataFrame, locks: DataFrame) -> DataFrame:
    """Filter scores to models with a valid lock and add the lock's ``operating_threshold``."""
    thresholds = valid_locks(locks).select(MODEL_ID, "operating_threshold")
    return scores.join(broadcast_if_small(thresholds), MODEL_ID)


def build_lock_records(
    selections: DataFrame, model_label: Column, *keep_columns: str
) -> DataFrame:
    """Build lock records from validation-set selections, each with a ``threshold`` and ``f1``."""
    return selections.select(
        *keep_columns,
        F.lit(LOCKED).alias("status"),
        F.lit(False).alias("test_used_for_selection"),
        F.col("threshold").alias("operating_threshold"),
        model_label.alias("model_label"),
        F.lit("validation").alias("threshold_selected_on"),
        F.lit(None).cast("string").alias("calibration_method"),
        F.lit(False).alias("hyperparameter_tuning_performed"),
        utc_now().alias("locked_at"),
        F.col("f1").alias("validation_f1"),
    )
