"""Data contracts for snapshots and scores, as validation reports and as checks that fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.errors import ContractError
from riskscope.functions.outcomes import is_binary, is_probability
from riskscope.functions.values import is_false_or_null, first_failed_rule, observed
from riskscope.operators.copies import distinct_counts
from riskscope.operators.joins import broadcast_if_small
from riskscope.schema import (
    EMPLOYEE_ID,
    ENGAGEMENT,
    LABEL,
    REQUIRED_COLUMNS,
    SCORE,
    SNAPSHOT_SCHEMA,
    TARGET,
)
from riskscope.sources.storage import checkpoint

_SCORE_VIOLATION_MESSAGES = {
    "null_labels": "labels must be binary values, not null",
    "non_binary_labels": "labels must be binary values, 0 or 1",
    "non_finite_scores": "probabilities must be finite",
    "out_of_range_scores": "probabilities must lie between 0 and 1",
}


def row_rules() -> dict[str, Column]:
    """Return the validation rules that each incoming snapshot row must pass."""
    return {
        "id_present": F.isnotnull(EMPLOYEE_ID),
        "binary_target": F.isnull(TARGET) | is_binary(TARGET),
        "engagement_range": F.col(ENGAGEMENT).between(0, 100),
    }


def first_violated_rule() -> Column:
    """Return the name of the first rule in :func:`row_rules` that a row violates, or null."""
    return first_failed_rule(row_rules())


def data_contract(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot rule with its ``violations`` count, computed in a single pass.

    ``first_failure`` marks the rule on which :func:`enforce_data_contract` would raise. Row-level
    rules treat a missing column as all null.
    """
    missing = _missing_columns(snapshots)
    null_columns = {
        name: F.lit(None).cast(SNAPSHOT_SCHEMA[name].dataType) for name in missing
    }
    df = snapshots.withColumns(null_columns)
    rules, row_count = row_rules(), F.count("*")
    distinct_id_count = F.count_distinct(EMPLOYEE_ID) + (
        F.count(EMPLOYEE_ID) < row_count
    ).cast("long")
    violations = {
        "required_columns": F.lit(len(missing)).cast("long"),
        "non_empty": (row_count == 0).cast("long"),
        "unique_id": row_count - distinct_id_count,
        "binary_target": F.count_if(is_false_or_null(rules["binary_target"])),
        "engagement_range": F.count_if(is_false_or_null(rules["engagement_range"])),
    }
    violation_counts = df.agg(
        *(count.alias(rule) for rule, count in violations.items())
    )
    first_failed = first_failed_rule({rule: F.col(rule) == 0 for rule in violations})
    per_rule = violation_counts.withColumn("first_failed", first_failed).unpivot(
        "first_failed", list(violations), "rule", "violations"
    )
    return per_rule.select(
        F.array_position(F.lit(list(violations)), F.col("rule")).alias("rule_no"),
        "rule",
        "violations",
        F.expr("violations = 0 AS passed"),
        F.expr("rule <=> first_failed AS first_failure"),
    )


def enforce_data_contract(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots, or raise a ``ContractError`` naming the first violated rule."""
    if missing := _missing_columns(snapshots):
        raise ContractError("required_columns", f"the table lacks {', '.join(missing)}")
    if _passes_fast_validation(snapshots):
        return snapshots
    if failure := data_contract(snapshots).where("first_failure").first():
        raise ContractError(failure.rule, f"{failure.violations:,} violation(s)")
    return snapshots


def score_contract(
    scored: DataFrame, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's duplicates, invalid labels, invalid scores and valid rows.

    Duplicates and single-class groups are reported, but do not fail validation.
    """
    is_finite = observed(SCORE).isNotNull()
    is_valid = is_binary() & is_probability()
    flags = {
        "null_labels": F.isnull(LABEL),
        "non_binary_labels": ~is_binary(),
        "non_finite_scores": ~is_finite,
        "out_of_range_scores": is_finite & ~is_probability(),
        "usable_rows": is_valid,
        "usable_positives": is_valid & (F.col(LABEL) == 1),
    }
    partial_counts = distinct_counts(
        scored.withColumns(flags), [*by, *flags], id_column
    )
    measures = {"row_count": "rows", "repeated_rows": "deliveries - rows"}
    measures |= {flag: f"if({flag}, rows, 0)" for flag in flags}
    return (
        partial_counts.groupBy(*by)
        .agg(
            *(
                F.expr(f"coalesce(sum({sql}), 0) AS {name}")
                for name, sql in measures.items()
            )
        )
        .withColumn(
            "has_both_classes", F.expr("usable_positives BETWEEN 1 AND usable_rows - 1")
        )
        .withColumn("passed", F.expr("usable_rows = row_count"))
        .drop("usable_positives")
    )


def enforce_score_contract(
    scored: DataFrame, id_column: str, need_both_classes: bool = False
) -> DataFrame:
    """Return the scores, or raise a ``ContractError`` naming the first violated rule."""
    report = score_contract(scored, id_column).first()
    if report.row_count == 0:
        raise ContractError("non_empty", "there are no scores")
    for violation, message in _SCORE_VIOLATION_MESSAGES.items():
        if report[violation]:
            raise ContractError(
                violation, f"{message}; {report[violation]:,} row(s) are not"
            )
    if need_both_classes and not report.has_both_classes:
        raise ContractError("both_classes", "the scored rows hold only one class")
    return scored


def with_score_assertions(scored: DataFrame) -> DataFrame:
    """Add inline assertions that fail any job that reads an invalid label or probability.

    Unlike :func:`enforce_score_contract`, this needs no extra pass and also works on streams.
    """

    def assert_column(name: str, condition: Column, message: str) -> Column:
        actual = F.coalesce(F.col(name).cast("string"), F.lit("null"))
        return F.when(condition, F.col(name)).otherwise(
            F.raise_error(F.concat(F.lit(message), actual))
        )

    return scored.withColumns(
        {
            LABEL: assert_column(LABEL, is_binary(), "labels must be 0 or 1, not "),
            SCORE: assert_column(
                SCORE, is_probability(), "probabilities must be from 0 to 1, not "
            ),
        }
    )


def filter_two_class_groups(scored: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is non-null and whose group contains both classes."""
    class_flags = scored.groupBy(key).agg((F.min(LABEL) < F.max(LABEL)).alias("both"))
    return scored.join(
        broadcast_if_small(checkpoint(class_flags.where("both"))), key, "left_semi"
    )


def require_both_classes(dataset_name: str, rows: int, positives: int) -> None:
    """Raise a ``ContractError`` unless there are both positive and negative rows."""
    if not 0 < positives < rows:
        raise ContractError(
            "both_classes",
            f"the {rows:,} {dataset_name} rows hold fewer than two classes",
        )


def _passes_fast_validation(snapshots: DataFrame) -> bool:
    """Return whether the table is non-empty, all rows pass the rules and id hashes are unique.

    Hashes are cheaper to group than ids. Equal hashes may be a collision, so the caller must then
    check the actual ids.
    """
    rules = row_rules()
    id_hash = F.when(
        rules["binary_target"] & rules["engagement_range"], F.xxhash64(EMPLOYEE_ID)
    )
    row_count, hash_count = snapshots.agg(
        F.count("*"), F.count_distinct(id_hash)
    ).first()
    return 0 < row_count == hash_count


def _missing_columns(snapshots: DataFrame) -> list[str]:
    return [name for name in REQUIRED_COLUMNS if name not in snapshots.columns]
