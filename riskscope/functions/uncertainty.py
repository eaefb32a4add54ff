"""Confidence intervals and significance tests for proportions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def wilson_bounds(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson (1927) score interval, which has nonzero width at rates of 0 and 1."""
    centre = successes + Z_95**2 / 2
    margin = Z_95 * F.sqrt(
        successes * F.try_divide(trials - successes, trials) + Z_95**2 / 4
    )
    lower = F.when(successes == 0, 0.0).otherwise(
        (centre - margin) / (trials + Z_95**2)
    )
    upper = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + Z_95**2)
    )
    return lower, upper


def gap_z_score(
    successes: Column, trials: Column, total_successes: Column, total_trials: Column
) -> Column:
    """Return the pooled two-proportion z-score of a subgroup's rate minus that of all other rows.

    The result is null if either group is empty or all rows have the same outcome.
    """
    pooled_rate = F.try_divide(total_successes, total_trials)
    other_trials = total_trials - trials
    rate_diff = F.try_divide(successes, trials) - F.try_divide(
        total_successes - successes, other_trials
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(total_trials, trials.cast("double") * other_trials)
    )
    return F.try_divide(rate_diff, F.sqrt(variance))
