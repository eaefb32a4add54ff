"""Rolling backtest that refits each month on the outcomes known at the start of that month."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.models.encoder import Encoder
from riskscope.models.linear import LogisticProblem, fit_logistic
from riskscope.operators.features import FeatureSet
from riskscope.operators.metrics import ranking_metrics
from riskscope.schema import LABEL, SCORE
from riskscope.settings import Period, Settings
from riskscope.sources.local import local_frame
from riskscope.sources.storage import checkpoint

METRICS = ("roc_auc", "pr_auc", "brier_score")


def months_until(last_day: date, num_months: int) -> list[Period]:
    """Return ``num_months`` calendar months, earliest first, the last ending on ``last_day``."""
    months = []
    for _ in range(num_months):
        first_day = last_day.replace(day=1)
        months.insert(0, Period(f"{first_day:%Y-%m}", first_day, last_day))
        last_day = first_day - timedelta(days=1)
    return months


def rolling_backtest(
    labelled: DataFrame,
    features: FeatureSet,
    months: Sequence[Period],
    settings: Settings,
) -> DataFrame:
    """Evaluate a logistic model for each month, trained on the outcomes known at its start.

    An outcome is known once its horizon has passed. Preprocessing and models for all months are
    fitted in shared passes. Metrics are null unless the train and test sets each have both classes.
    """
    label_delay = timedelta(days=settings.horizon_days + 1)
    train_periods = {
        month: Period(f"before {month.name}", None, month.start - label_delay)
        for month in months
    }
    counts = _count_classes_by_period(labelled, [*months, *train_periods.values()])
    fold_rows = [
        (month.start, counts[train_periods[month]][0], counts[month][0])
        for month in months
    ]
    schema = "month_start date, train_rows long, row_count long"
    folds = local_frame(labelled.sparkSession, fold_rows, schema)

    two_class_periods = {
        period for period, (total, positives) in counts.items() if 0 < positives < total
    }
    valid_months = [
        month for month in months if {month, train_periods[month]} <= two_class_periods
    ]
    if not valid_months:
        return folds.withColumns(dict.fromkeys(METRICS, F.lit(None).cast("double")))

    training_sets = [
        labelled.where(train_periods[month].holds()) for month in valid_months
    ]
    encoders = Encoder.fit_each(training_sets, features, settings)
    problems = [
        LogisticProblem(train, encoder, *counts[train_periods[month]])
        for month, train, encoder in zip(
            valid_months, training_sets, encoders, strict=True
        )
    ]
    models = fit_logistic(problems, settings)
    scored = [
        model.score(labelled.where(month.holds())).select(
            F.lit(month.start).alias("month_start"), LABEL, SCORE
        )
        for month, model in zip(valid_months, models, strict=True)
    ]
    metrics = ranking_metrics(
        checkpoint(reduce(DataFrame.unionByName, scored)), ["month_start"]
    )
    return folds.join(metrics.select("month_start", *METRICS), "month_start", "left")


def _count_classes_by_period(
    labelled: DataFrame, periods: Sequence[Period]
) -> dict[Period, tuple[int, int]]:
    """Count total and positive rows per period in a single pass. Periods may overlap."""
    is_positive = F.col(LABEL) == 1
    aggs = [
        F.struct(F.count_if(p.holds()), F.count_if(p.holds() & is_positive))
        for p in periods
    ]
    return dict(zip(periods, map(tuple, labelled.agg(*aggs).first()), strict=True))
