"""Column names and schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EMPLOYEE_ID = "employee_id"
SNAPSHOT_DATE = "snapshot_date"
TARGET = "attrition_within_90_days"
ENGAGEMENT = "engagement_score"
MODEL_ID = "model_id"
SCORE_ID = "score_id"
UPDATE_ID = "update_id"

# Every diagnostic takes a scored DataFrame, meaning any DataFrame with these two columns.
LABEL = "actual_target"
SCORE = "predicted_probability"

# Columns that a snapshot table must have.
REQUIRED_COLUMNS = (
    EMPLOYEE_ID,
    SNAPSHOT_DATE,
    TARGET,
    "department",
    "job_family",
    "job_level",
    "location",
    ENGAGEMENT,
    "tenure_months",
)

# Populated only after an employee leaves, so using them as features would leak the target.
POST_OUTCOME_COLUMNS = (
    "termination_date",
    "termination_reason",
    "exit_interview_complete",
    "final_pay_indicator",
)
NON_FEATURES = (EMPLOYEE_ID, SNAPSHOT_DATE, TARGET, *POST_OUTCOME_COLUMNS)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SNAPSHOT_SCHEMA = _build_schema(
    employee_id=_TEXT,
    snapshot_date=_DATE,
    department=_TEXT,
    job_family=_TEXT,
    job_level=_TEXT,
    location=_TEXT,
    employment_type=_TEXT,
    age=_WHOLE,
    tenure_months=_WHOLE,
    monthly_salary_annualized=_REAL,
    overtime_hours_90d=_REAL,
    absences_90d=_WHOLE,
    performance_score=_REAL,
    engagement_score=_REAL,
    manager_changes_12m=_WHOLE,
    months_since_promotion=_WHOLE,
    commute_minutes=_WHOLE,
    training_hours_12m=_REAL,
    remote_work_ratio=_REAL,
    salary_change_pct_12m=_REAL,
    internal_moves_24m=_WHOLE,
    attrition_within_90_days=_WHOLE,
    termination_date=_TEXT,
    termination_reason=_TEXT,
    exit_interview_complete=_WHOLE,
    final_pay_indicator=_WHOLE,
)

FEATURES = tuple(name for name in SNAPSHOT_SCHEMA.names if name not in NON_FEATURES)
TEXT_FEATURES = tuple(
    name for name in FEATURES if SNAPSHOT_SCHEMA[name].dataType == _TEXT
)

TABLE_SCHEMAS = {
    "employee_snapshots": SNAPSHOT_SCHEMA,
    "snapshot_updates": StructType(
        [*_build_schema(update_id=_WHOLE, updated_at=_TIME), *SNAPSHOT_SCHEMA]
    ),
    "snapshot_lines": _build_schema(
        line_id=_WHOLE, file_name=_TEXT, line_no=_WHOLE, line_text=_TEXT
    ),
    "model_scores": _build_schema(
        score_id=_WHOLE,
        model_id=_WHOLE,
        employee_id=_TEXT,
        snapshot_date=_DATE,
        actual_target=_WHOLE,
        predicted_probability=_REAL,
        scored_at=_TIME,
    ),
    "slot_attributions": _build_schema(
        score_id=_WHOLE, model_id=_WHOLE, slot_values=ArrayType(_REAL)
    ),
    "model_registry": _build_schema(
        model_id=_WHOLE, study=_TEXT, family=_TEXT, settings=_TEXT, registered_at=_TIME
    ),
    "model_locks": _build_schema(
        model_id=_WHOLE,
        status=_TEXT,
        test_used_for_selection=_FLAG,
        operating_threshold=_REAL,
        model_label=_TEXT,
        threshold_selected_on=_TEXT,
        calibration_method=_TEXT,
        hyperparameter_tuning_performed=_FLAG,
        locked_at=_TIME,
    ),
    "feature_policy": _build_schema(column_name=_TEXT, policy=_TEXT, reason=_TEXT),
    "feature_slots": _build_schema(
        slot=_WHOLE, feature=_TEXT, category=_TEXT, fill_value=_REAL
    ),
    "saved_trees": _build_schema(
        tree_no=_WHOLE,
        node_no=_WHOLE,
        left_no=_WHOLE,
        right_no=_WHOLE,
        slot=_WHOLE,
        split_value=_REAL,
        cover=_WHOLE,
        leaf_value=_REAL,
    ),
}
