"""Column expressions for binary classification outcomes and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscope.schema import LABEL, SCORE
from riskscope.settings import validate_thresholds

type Threshold = float | Column

# Scores are clipped to [epsilon, 1 - epsilon] to keep their log-odds finite.
CLIP_EPSILON = 1e-6

CONFUSION_COUNTS = (
    "true_positive",
    "false_positive",
    "true_negative",
    "false_negative",
)

_POSITIVES = "(true_positive + false_negative)"
_NEGATIVES = "(false_positive + true_negative)"
_FLAGGED = "(true_positive + false_positive)"
_ROWS = f"({_POSITIVES} + {_NEGATIVES})"

# With a zero denominator, precision, recall and F1 are 0, while the two error rates are null.
_METRIC_EXPRESSIONS = {
    "row_count": _ROWS,
    "positive_cases": _POSITIVES,
    "target_prevalence": f"try_divide({_POSITIVES}, {_ROWS})",
    "predicted_positive_count": _FLAGGED,
    "predicted_positive_rate": f"try_divide({_FLAGGED}, {_ROWS})",
    "error_count": "false_positive + false_negative",
    "precision": f"coalesce(try_divide(true_positive, {_FLAGGED}), 0D)",
    "recall": f"coalesce(try_divide(true_positive, {_POSITIVES}), 0D)",
    "f1": f"coalesce(try_divide(2 * true_positive, {_FLAGGED} + {_POSITIVES}), 0D)",
    "false_positive_rate": f"try_divide(false_positive, {_NEGATIVES})",
    "false_negative_rate": f"try_divide(false_negative, {_POSITIVES})",
}


def is_binary(name: str = LABEL) -> Column:
    """Return whether the label is 0 or 1."""
    return F.col(name).isin(0, 1)


def is_probability(name: str = SCORE) -> Column:
    """Return whether the value is in [0, 1]. NaN fails, as Spark orders it above every number."""
    return F.col(name).between(0.0, 1.0)


def threshold_column(threshold: Threshold) -> Column:
    """Convert a scalar threshold to a validated literal; pass a per-row column through as is."""
    if isinstance(threshold, Column):
        return threshold
    validate_thresholds([threshold])
    return F.lit(float(threshold))


def is_flagged(threshold: Threshold) -> Column:
    """Return whether the score is at or above the threshold."""
    return F.col(SCORE) >= threshold_column(threshold)


def predicted_class(threshold: Threshold) -> Column:
    """Return 1 for a score at or above the threshold and 0 for a score below it."""
    return is_flagged(threshold).cast("long")


def error_category(threshold: Threshold) -> Column:
    """Return TRUE_POSITIVE, FALSE_POSITIVE, TRUE_NEGATIVE or FALSE_NEGATIVE; null if unlabelled."""
    flagged = is_flagged(threshold)
    label = F.col(LABEL)
    category_if_positive = F.when(flagged, "TRUE_POSITIVE").otherwise("FALSE_NEGATIVE")
    category_if_negative = F.when(flagged, "FALSE_POSITIVE").otherwise("TRUE_NEGATIVE")
    return F.when(label == 1, category_if_positive).when(
        label == 0, category_if_negative
    )


def confusion_counts(flagged: Column) -> list[Column]:
    """Build the four confusion matrix aggregates from ``positives`` and ``negatives`` counts."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    unflagged = ~flagged
    cells = [
        (flagged, positives),
        (flagged, negatives),
        (unflagged, negatives),
        (unflagged, positives),
    ]
    return [
        F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).alias(name)
        for name, (condition, count) in zip(CONFUSION_COUNTS, cells, strict=True)
    ]


def confusion_rates() -> dict[str, Column]:
    """Return the totals and rates derived from the confusion counts, for ``withColumns``."""
    return {name: F.expr(formula) for name, formula in _METRIC_EXPRESSIONS.items()}


def has_both_classes() -> Column:
    """Return whether a summary row has both classes: ``0 < positive_cases < row_count``."""
    return F.expr("positive_cases > 0 AND positive_cases < row_count")


def squared_error(probability: Column | None = None) -> Column:
    """Return the per-row Brier score term for ``probability``, which defaults to the score."""
    error = (F.col(SCORE) if probability is None else probability) - F.col(LABEL)
    return error * error


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clipped_log_odds() -> Column:
    """Return the log-odds of the score clipped to ``[CLIP_EPSILON, 1 - CLIP_EPSILON]``."""
    clipped = (
        f"least(greatest(double({SCORE}), {CLIP_EPSILON!r}D), {1 - CLIP_EPSILON!r}D)"
    )
    return F.expr(f"ln({clipped} / (1 - {clipped}))")


def score_bin(bins_per_logit: int) -> Column:
    """Return the score's bin index. Bins are equal-width in log-odds, which span under 28 units."""
    return F.floor(clipped_log_odds() * bins_per_logit)
