"""Row-level predictions, error categories, and example selection for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.outcomes import (
    Threshold,
    error_category,
    predicted_class,
    threshold_column,
)
from riskscope.operators.picking import top_n_lists
from riskscope.schema import LABEL, SCORE


def with_predictions(scored: DataFrame, threshold: Threshold) -> DataFrame:
    """Add ``operating_threshold`` and ``predicted_class``. Needs no label; supports streaming."""
    return scored.withColumns(
        {
            "operating_threshold": threshold_column(threshold),
            "predicted_class": predicted_class(threshold),
        }
    )


def with_errors(scored: DataFrame, threshold: Threshold) -> DataFrame:
    """Add the predicted class, threshold, distance from it, correctness flag and error category."""
    threshold_col = threshold_column(threshold)
    return scored.withColumns(
        {
            "predicted_class": predicted_class(threshold_col),
            "operating_threshold": threshold_col,
            "distance_from_threshold": F.abs(F.col(SCORE) - threshold_col),
            "prediction_correct": predicted_class(threshold_col) == F.col(LABEL),
            "error_category": error_category(threshold_col),
        }
    )


def representative_errors(
    errors: DataFrame, id_column: str, by: Sequence[str] = (), length: int = 5
) -> DataFrame:
    """Select the most confident false positives and negatives, and errors nearest the threshold.

    Expects the output of :func:`with_errors`. Boundary errors can be fixed by adjusting the
    threshold; high-confidence errors require a different model.
    """
    score = F.col(SCORE)
    category = F.col("error_category")
    list_specs = {
        "high_confidence_false_positives": (category == "FALSE_POSITIVE", -score),
        "high_confidence_false_negatives": (category == "FALSE_NEGATIVE", score),
        "boundary_errors": (F.lit(True), F.col("distance_from_threshold")),
    }
    return top_n_lists(
        errors.where("NOT prediction_correct"), by, list_specs, [id_column], length
    )


def select_examples(
    errors: DataFrame, id_column: str, by: Sequence[str] = (), length: int = 2
) -> DataFrame:
    """Select example predictions to explain, tagged with ``example_type`` and ``example_rank``."""
    score = F.col(SCORE)
    category = F.col("error_category")
    list_specs = {
        "HIGHEST_RISK": (F.lit(True), -score),
        "HIGH_CONFIDENCE_FALSE_POSITIVE": (category == "FALSE_POSITIVE", -score),
        "HIGH_CONFIDENCE_FALSE_NEGATIVE": (category == "FALSE_NEGATIVE", score),
    }
    examples = top_n_lists(errors, by, list_specs, [id_column], length)
    return examples.withColumnsRenamed(
        {"list_name": "example_type", "rank": "example_rank"}
    )
