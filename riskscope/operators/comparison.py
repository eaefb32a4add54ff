"""Like-for-like comparisons between models on the same employees, and between periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.outcomes import has_both_classes
from riskscope.operators import metrics, thresholds
from riskscope.operators.calibration import GAP_DECIMALS
from riskscope.operators.joins import broadcast_if_small, join_lookup
from riskscope.operators.picking import best_per_group
from riskscope.schema import EMPLOYEE_ID, LABEL, MODEL_ID, SCORE, SCORE_ID
from riskscope.sources.storage import checkpoint

GAP_METRICS = ("roc_auc", "pr_auc", "brier_score", "precision", "recall", "f1")


def latest_cases(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest case per group and employee, as repeat scores are not independent."""
    projected = cases.select(*by, EMPLOYEE_ID, "scored_at", SCORE_ID, LABEL, SCORE)
    return best_per_group(projected, [*by, EMPLOYEE_ID], ["scored_at", SCORE_ID])


def common_cases(cases: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each model's latest case for employees scored by every candidate in its study.

    Candidates are the registered models with at least one case. Adds ``study`` and ``family``.
    """
    models_with_cases = registry.join(cases.select(MODEL_ID).distinct(), MODEL_ID)
    candidates = models_with_cases.select(
        MODEL_ID,
        "study",
        "family",
        F.count("*").over(Window.partitionBy("study")).alias("rivals"),
    )
    latest = latest_cases(cases, [MODEL_ID])

    # Cases are already deduplicated, so each window partition has at most one row per model.
    model_count = F.count("*").over(Window.partitionBy(EMPLOYEE_ID, "study"))
    return (
        latest.join(broadcast_if_small(candidates), MODEL_ID)
        .withColumn("scored_by", model_count)
        .where("scored_by = rivals")
        .drop("scored_by", "rivals")
    )


def auc_gaps_to_best_model(shared_cases: DataFrame) -> DataFrame:
    """Compute each candidate's ROC-AUC gap to its study's best model, and the gap's z-score.

    ``shared_cases`` comes from :func:`common_cases`. Models that score the same employees have
    correlated errors, so ``standard_error`` is computed from paired differences (DeLong, DeLong and
    Clarke-Pearson, 1988). Ties for best model go to the lowest model id. An employee is included
    only if all candidates logged the same label, and a study needs at least two cases per class.
    """
    # Each window partition has at most one row per model.
    employee_window = Window.partitionBy(EMPLOYEE_ID, "study")
    labels_agree = F.min(LABEL).over(employee_window) == F.max(LABEL).over(
        employee_window
    )
    cases = shared_cases.withColumn("undisputed", labels_agree).where("undisputed")
    projected = checkpoint(cases.select("study", MODEL_ID, EMPLOYEE_ID, LABEL, SCORE))
    concordance = checkpoint(_with_concordance_points(projected).drop(SCORE))

    # A study's candidates share the same pairs, so exact totals give the same ranking as ROC-AUC.
    total_points = F.sum(F.col("points").cast("decimal(38, 0)")).alias("points")
    model_totals = concordance.groupBy("study", MODEL_ID).agg(total_points)
    best_models = model_totals.groupBy("study").agg(
        F.min_by(MODEL_ID, F.struct(-F.col("points"), MODEL_ID)).alias("leader_id")
    )
    best_model_points = F.max(
        F.when(F.col(MODEL_ID) == F.col("leader_id"), F.col("points"))
    )
    paired = concordance.join(broadcast_if_small(checkpoint(best_models)), "study")
    return (
        paired.withColumn(
            "behind", best_model_points.over(employee_window) - F.col("points")
        )
        .groupBy("study", MODEL_ID, "leader_id")
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS positives"),
            F.expr(f"count_if({LABEL} = 0) AS negatives"),
            F.expr(f"avg(points / 2) FILTER (WHERE {LABEL} = 1) AS pairs_won"),
            F.expr(f"avg(behind / 2) FILTER (WHERE {LABEL} = 1) AS pairs_behind"),
            F.expr(
                f"var_samp(behind / 2) FILTER (WHERE {LABEL} = 1) AS among_positives"
            ),
            F.expr(
                f"var_samp(behind / 2) FILTER (WHERE {LABEL} = 0) AS among_negatives"
            ),
        )
        .where("positives > 1 AND negatives > 1")
        .selectExpr(
            "study",
            MODEL_ID,
            "leader_id",
            "positives + negatives AS row_count",
            "pairs_won / negatives AS roc_auc",
            "pairs_behind / negatives AS shortfall",
            """sqrt((among_positives / negatives + among_negatives / positives)
                / positives / negatives) AS standard_error""",
        )
        .withColumn("z_score", F.try_divide("shortfall", "standard_error"))
    )


def _with_concordance_points(cases: DataFrame) -> DataFrame:
    """Add each case's ``points`` against the opposite class: 2 per concordant pair, 1 per tie.

    Points are computed from running totals, so the pairs are never materialised.
    """
    levels = metrics.score_levels(cases, [MODEL_ID]).to_frame()
    points_lookup = levels.selectExpr(
        MODEL_ID,
        SCORE,
        "2 * (total_negatives - running_negatives) + negatives AS if_positive",
        "2 * running_positives - positives AS if_negative",
    )
    points_sql = f"if({LABEL} = 1, if_positive, if_negative) AS points"
    return join_lookup(cases, points_lookup, [MODEL_ID, SCORE], EMPLOYEE_ID).selectExpr(
        *cases.columns, points_sql
    )


def holdout_gap(
    scored: DataFrame, key: str, grid: Sequence[float], once_per: str | None = None
) -> DataFrame:
    """Compare ``GAP_METRICS`` between validation and test, at the threshold chosen on validation.

    ``scored`` must have a ``split`` column. A value of ``key`` is included only if it has both
    classes in both splits.
    """
    by = [key, "split"]
    sweep = checkpoint(
        thresholds.sweep_thresholds(scored, sorted(set(grid)), by, once_per)
    )
    best_thresholds = thresholds.best_threshold(
        sweep.where("split = 'validation'"), [key]
    )
    threshold_metrics = sweep.join(
        best_thresholds.select(key, "threshold"), [key, "threshold"]
    )
    ranking_metrics = checkpoint(
        metrics.ranking_metrics(scored, by, once_per).where(has_both_classes())
    )
    return (
        threshold_metrics.select(*by, "threshold", "precision", "recall", "f1")
        .join(ranking_metrics, by)
        .unpivot([*by, "threshold"], list(GAP_METRICS), "metric", "value")
        .groupBy(key, "metric", "threshold")
        .agg(
            F.expr(
                "max(value) FILTER (WHERE split = 'validation') AS validation_value"
            ),
            F.expr("max(value) FILTER (WHERE split = 'test') AS test_value"),
        )
        .withColumn(
            "gap", F.round(F.expr("test_value - validation_value"), GAP_DECIMALS)
        )
        .where("gap IS NOT NULL")
    )
