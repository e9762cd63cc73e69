"""Confidence intervals and comparisons for binomial proportions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, signum, sqrt, try_divide, when

from doorstep.functions.columns import WIDE_INTEGER

Z_95 = 1.96


def wald_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the 95% Wald interval, not clipped at 0."""
    proportion = successes / trials
    return proportion - Z_95 * sqrt(proportion * (1 - proportion) / trials)


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval, which is reliable for small samples and is 0..1 for zero trials."""
    adjusted_trials = trials + Z_95**2
    centre = (successes + Z_95**2 / 2) / adjusted_trials
    margin = (
        Z_95
        * sqrt(successes * (1 - try_divide(successes, trials)) + Z_95**2 / 4)
        / adjusted_trials
    )
    return when(successes == 0, 0.0).otherwise(centre - margin), when(
        successes == trials, 1.0
    ).otherwise(centre + margin)


def pooled_z_score(
    successes: Column, trials: Column, base_successes: Column, base_trials: Column
) -> Column:
    """Return the pooled two-proportion z-score, positive when the proportion exceeds the baseline."""
    pooled = try_divide(successes + base_successes, trials + base_trials)
    variance = (
        pooled
        * (1 - pooled)
        * (try_divide(lit(1), base_trials) + try_divide(lit(1), trials))
    )
    return try_divide(
        try_divide(successes, trials) - try_divide(base_successes, base_trials),
        sqrt(variance),
    )


def compare_gap(
    successes: Column,
    trials: Column,
    base_successes: Column,
    base_trials: Column,
    threshold_pp: int,
) -> Column:
    """Return the sign of ``proportion - baseline - threshold_pp / 100``; null if either group has no trials.

    Cross-multiplies integers to avoid floating-point error, so a gap of exactly ``threshold_pp`` percentage points
    returns 0.
    """
    size = trials.cast(WIDE_INTEGER)
    base_size = base_trials.cast(WIDE_INTEGER)
    excess = (
        base_size * successes - size * base_successes
    ) * 100 - size * base_size * threshold_pp
    return when((trials > 0) & (base_trials > 0), signum(excess))
