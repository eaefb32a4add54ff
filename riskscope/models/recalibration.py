"""Sigmoid recalibration (Platt scaling) of scores from multiple models, fitted in shared passes.

Each model's two weights are stored in one DataFrame row. A pass is a single aggregation, and the
Newton step for two weights has a closed form, so only the count of unconverged models is collected
to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import ConvergenceError
from riskscope.functions.outcomes import clipped_log_odds, has_both_classes, sigmoid
from riskscope.models.newton import STEP_TOLERANCE
from riskscope.operators.copies import class_counts
from riskscope.operators.joins import join_summary
from riskscope.settings import DEFAULTS
from riskscope.sources.storage import checkpoint

# Line search state: (a, b) are the accepted weights, and (a - da, b - db) are the trial weights.
_INITIAL_STATE = {
    "a": "ln(positive_cases / (row_count - positive_cases))",
    **dict.fromkeys(["b", "da", "db"], "0D"),
    "loss": "double('Infinity')",
    "done": "false",
}
_ROW_TERMS = {
    "u": "(x - centre) / span",
    "z": "a - da + (b - db) * u",
    "target": """positives * ((positive_cases + 1) / (positive_cases + 2))
        + negatives / (row_count - positive_cases + 2)""",
    "normaliser": "greatest(z, 0D) + log1p(exp(-abs(z)))",
    "miss": "(positives + negatives) * exp(z - normaliser) - target",
    "curvature": "(positives + negatives) * exp(z - 2 * normaliser)",
}
_SUM_TERMS = {
    "tried_loss": "(positives + negatives) * normaliser - target * z",
    "ga": "miss",
    "gb": "miss * u",
    "haa": "curvature",
    "hab": "curvature * u",
    "hbb": "curvature * u * u",
}
_STATE_UPDATES = {
    "a": "if(better, a - da, a)",
    "b": "if(better, b - db, b)",
    "da": "if(better, (hbb * ga - hab * gb) / (haa * hbb - hab * hab), if(done, da, da / 2))",
    "db": "if(better, (haa * gb - hab * ga) / (haa * hbb - hab * hab), if(done, db, db / 2))",
    "loss": "if(better, tried_loss, loss)",
}


def fit_sigmoid_layers(
    scored_df: DataFrame,
    key: str,
    minimum_rows: int = DEFAULTS.minimum_group_size,
    max_passes: int = DEFAULTS.logistic_iterations,
) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` on the log-odds scale for each value of a non-null key.

    A group needs at least ``minimum_rows`` rows, both classes and two distinct scores. Targets are
    smoothed away from 0 and 1 so that the weights stay finite even if the classes are separable.
    Raises ``ConvergenceError`` if any fit fails to converge.
    """
    counts_df = checkpoint(
        class_counts(scored_df.withColumn("x", clipped_log_odds()), [key, "x"])
    )
    stats_df = counts_df.groupBy(key).agg(
        F.expr("sum(positives + negatives) AS row_count"),
        F.expr("sum(positives) AS positive_cases"),
        F.expr(
            "sum((positives + negatives) * x) / sum(positives + negatives) AS centre"
        ),
        F.expr("max(x) - min(x) AS span"),
    )
    is_eligible = (
        (F.col("row_count") >= minimum_rows) & has_both_classes() & (F.col("span") > 0)
    )
    state_df = checkpoint(
        stats_df.where(is_eligible).withColumns(_formulas_to_columns(_INITIAL_STATE))
    )
    passes = 0
    while num_unconverged := state_df.where("NOT done").count():
        if passes == max_passes:
            raise ConvergenceError(
                f"{num_unconverged} layers did not converge in {passes} passes"
            )
        state_df = checkpoint(
            _take_newton_step(state_df, counts_df, key, num_unconverged)
        )
        passes = passes + 1
    return state_df.selectExpr(
        key,
        "row_count AS fitted_rows",
        "(b - db) / span AS slope",
        "a - da - (b - db) / span * centre AS intercept",
    )


def with_recalibrated(
    scored_df: DataFrame, calibrators_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Add ``recalibrated_probability``, dropping rows whose group has no fitted calibrator."""
    recalibrated = sigmoid(F.col("slope") * clipped_log_odds() + F.col("intercept"))
    joined_df = join_summary(
        scored_df, calibrators_df, [key], id_column, calibrators_df.count()
    )
    matched_df = joined_df.where("slope IS NOT NULL")
    return matched_df.select(
        *scored_df.columns, recalibrated.alias("recalibrated_probability")
    )


def _take_newton_step(
    state_df: DataFrame, counts_df: DataFrame, key: str, num_unconverged: int
) -> DataFrame:
    """Run one Newton iteration with backtracking for each unconverged group.

    If the loss did not increase, accept the trial step and compute the next. Otherwise halve it.
    """
    terms_df = join_summary(
        counts_df, state_df.where("NOT done"), [key], "x", num_unconverged
    )
    terms_df = terms_df.where("NOT done")
    for name, formula in _ROW_TERMS.items():
        terms_df = terms_df.withColumn(name, F.expr(formula))
    sums_df = terms_df.groupBy(key).agg(
        *(F.expr(f"sum({s}) AS {name}") for name, s in _SUM_TERMS.items())
    )
    is_converged = f"done OR better AND greatest(abs(da), abs(db)) < {STEP_TOLERANCE}"
    return (
        state_df.join(sums_df, key, "left")
        .withColumn("better", F.expr("NOT done AND tried_loss <= loss * (1 + 1e-12)"))
        .withColumns(_formulas_to_columns(_STATE_UPDATES))
        .withColumn("done", F.expr(is_converged))
        .select(*state_df.columns)
    )


def _formulas_to_columns(formulas: dict[str, str]) -> dict:
    return {name: F.expr(formula) for name, formula in formulas.items()}
