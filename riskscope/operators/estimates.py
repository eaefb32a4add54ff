"""Approximate versions of the exact ranking operators: cheaper, with bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.outcomes import has_both_classes, score_bin
from riskscope.operators.copies import partial_class_counts
from riskscope.operators.joins import broadcast_if_small, join_summary
from riskscope.operators.metrics import ranking_metrics
from riskscope.operators.quantiles import SKETCH_ACCURACY
from riskscope.schema import SCORE
from riskscope.settings import validate_count
from riskscope.sources.storage import checkpoint

# Yields at most about 7,000 bins per group.
BINS_PER_LOG_ODDS = 256


def binned_ranking_metrics(
    scored: DataFrame, by: Sequence[str] = (), once_per: str | None = None
) -> DataFrame:
    """Estimate ROC-AUC and PR-AUC with error bounds from binned scores, without sorting the rows.

    Binning loses only the row order within each bin. Each estimate is the midpoint of the
    best-case and worst-case orderings; ``roc_auc_error`` and ``pr_auc_error`` are the distance to
    either. A bin with one distinct score adds no error. Single-class groups are dropped.
    """
    partial_counts = partial_class_counts(scored, [*by, SCORE], once_per)
    bins = partial_counts.groupBy(
        *by, score_bin(BINS_PER_LOG_ODDS).alias("bin_no")
    ).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr(f"min({SCORE}) < max({SCORE}) AS mixed"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin_no"))
    cumulative = bins.withColumns(
        {
            "hits": F.sum("positives").over(window),
            "alarms": F.sum("negatives").over(window),
        }
    )
    first_tp = "(hits - positives + 1)"
    precision_sql = {
        "best": "try_divide(hits, hits + alarms - if(mixed, negatives, 0))",
        "worst": f"if(mixed, {first_tp} / ({first_tp} + alarms), hits / (hits + alarms))",
    }
    pairs = "double(sum(positives)) * sum(negatives)"
    metric_sql = {
        "row_count": "sum(positives + negatives)",
        "positive_cases": "sum(positives)",
        "roc_auc": f"try_divide(sum(negatives * (hits - positives / 2D)), {pairs})",
        "pr_auc": "try_divide(sum(positives * (best + worst) / 2), sum(positives))",
        "roc_auc_error": f"try_divide(sum(if(mixed, positives / 2D * negatives, 0D)), {pairs})",
        "pr_auc_error": "try_divide(sum(positives * (best - worst) / 2), sum(positives))",
    }
    return (
        cumulative.withColumns(
            {name: F.expr(formula) for name, formula in precision_sql.items()}
        )
        .groupBy(*by)
        .agg(*(F.expr(f"{formula} AS {name}") for name, formula in metric_sql.items()))
        .where(has_both_classes())
    )


def approximate_ranking_metrics(
    scored: DataFrame,
    key: str,
    once_per: str | None = None,
    roc_auc_error: float = 0.002,
    pr_auc_error: float = 0.005,
) -> DataFrame:
    """Compute ROC-AUC and PR-AUC per non-null ``key``, guaranteed within the given tolerances.

    Each tolerance is widened by ``1 / positive_cases``. The rare group whose scores are too
    tightly clustered for :func:`binned_ranking_metrics` to meet it falls back to exact metrics.
    """
    columns = [key, "row_count", "positive_cases", "roc_auc", "pr_auc"]
    estimates = checkpoint(binned_ranking_metrics(scored, [key], once_per))
    margin = 1 / F.col("positive_cases")
    within_tolerance = (F.col("roc_auc_error") <= roc_auc_error + margin) & (
        F.col("pr_auc_error") <= pr_auc_error + margin
    )
    accepted = estimates.where(within_tolerance).select(*columns)
    fallback_keys = estimates.where(~within_tolerance).select(key)
    if fallback_keys.count() == 0:
        return accepted
    fallback_rows = scored.join(broadcast_if_small(fallback_keys), key, "left_semi")
    return accepted.unionByName(
        ranking_metrics(fallback_rows, [key], once_per).select(*columns)
    )


def with_approximate_bands(
    scored: DataFrame, id_column: str, key: str, key_count: int, bands: int = 10
) -> DataFrame:
    """Add a ``risk_band`` from each group's approximate quantiles; tied scores share a band.

    ``key_count`` is the number of distinct values of ``key``.
    """
    validate_count("bands", bands, minimum=2)
    quantiles = [i / bands for i in range(1, bands)]
    approx_quantiles = F.percentile_approx(SCORE, quantiles, SKETCH_ACCURACY)
    # A struct is never null, so the join filters neither side and both reuse one upstream shuffle.
    join_key = F.struct(key).alias("_group")
    cutoffs = (
        scored.groupBy(key)
        .agg(approx_quantiles.alias("_cuts"))
        .select(join_key, "_cuts")
    )
    cutoffs_above = " + ".join(
        f"bigint(_cuts[{i}] > {SCORE})" for i in range(bands - 1)
    )
    joined = join_summary(
        scored.select("*", join_key), cutoffs, ["_group"], id_column, key_count
    )
    return joined.select(*scored.columns, F.expr(f"1 + {cutoffs_above} AS risk_band"))
