"""Difference-in-means estimators.

Randomisation is per user but metrics are per session, so standard errors are clustered by user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from doorstep.experiment.design import ARMS
from doorstep.functions.columns import named_struct, sum_or_zero
from doorstep.functions.proportions import Z_95

EFFECT_COLUMNS = (
    "control_sessions",
    "variant_sessions",
    "control_mean",
    "variant_mean",
    "effect",
    "ci_low",
    "ci_high",
)

# A residual sum of squares this small relative to the raw sum of squares is floating-point cancellation error.
_CANCELLATION_TOLERANCE = 1e-14


def arm_sum(arm: str, value: Column | str) -> Column:
    """Sum a numeric column, or count a boolean column's true values, for one ``arm``. Returns 0 if it has no rows."""
    column = col(value) if isinstance(value, str) else value
    return sum_or_zero(when(col("arm") == arm, column.cast("bigint")))


def clustered_mean(total: Column, size: Column) -> Column:
    """Aggregate per-user totals into a per-session mean with cluster-robust variance.

    ``total`` is a user's sum over ``size`` sessions, or null if none were measured. Returns a struct of ``sessions``,
    ``users``, ``mean`` and the ``variance`` of that mean, which is null for fewer than two users. The residual sum of
    squares is expanded algebraically so it can be computed in a single pass.
    """
    size = when(total.isNotNull(), size)
    weight = size.cast("double")
    n_users = count(total)
    mean = F.sum(total) / F.sum(weight)
    sum_squares = F.sum(total * total)
    rss = (
        sum_squares
        - 2 * mean * F.sum(total * weight)
        + mean * mean * F.sum(weight * weight)
    )
    clamped_rss = when(rss > sum_squares * _CANCELLATION_TOLERANCE, rss).otherwise(0.0)
    variance = try_divide(n_users, n_users - 1) * clamped_rss / F.sum(weight) ** 2
    return named_struct(
        sessions=sum_or_zero(size), users=n_users, mean=mean, variance=variance
    )


def arm_means(user_totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``control`` and ``variant`` clustered means per group from per-user ``arm``, ``total`` and ``size``."""
    total = col("total").cast("double")
    means = (
        clustered_mean(when(col("arm") == arm, total), col("size")).alias(prefix)
        for prefix, arm in ARMS.items()
    )
    return user_totals.groupBy(*group_cols).agg(*means)


def with_effect(means: DataFrame) -> DataFrame:
    """Flatten the ``arm_means`` structs and add the treatment effect, standard error and 95% confidence interval."""
    control = col("control")
    variant = col("variant")
    effect = variant["mean"] - control["mean"]
    std_error = sqrt(control["variance"] + variant["variance"])
    arm_cols = {
        f"{prefix}_{field}": col(prefix)[field]
        for field in ("sessions", "users", "mean")
        for prefix in ARMS
    }
    effect_cols = {
        "effect": effect,
        "std_error": std_error,
        "ci_low": effect - Z_95 * std_error,
        "ci_high": effect + Z_95 * std_error,
        "relative_lift": try_divide(effect, F.abs(control["mean"])),
    }
    return means.withColumns(arm_cols | effect_cols).drop(*ARMS)
