"""Sample size and duration estimates for the experiment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from doorstep.experiment.design import (
    ARMS,
    CONTROL,
    DEFAULT_DESIGN,
    ExperimentDesign,
    session_sort_key,
)
from doorstep.experiment.estimates import clustered_mean
from doorstep.functions.bands import MEDIUM_MAX, is_elevated
from doorstep.functions.columns import named_struct, sum_or_zero
from doorstep.functions.economics import DEFAULT_ECONOMICS, Economics
from doorstep.operators.policies import with_live_scores
from doorstep.operators.sessions import realized_profit
from doorstep.operators.summaries import build_aggregate_report
from doorstep.sources.scratch import materialize

# Normal quantiles for a two-sided alpha of 0.05 and a power of 0.80, and the relative minimum detectable effect (MDE).
Z_ALPHA, Z_POWER = 1.959964, 0.841621
MIN_RELATIVE_LIFT = 0.05

# Experiment day on which the sample size is first re-estimated from live sessions.
RESIZING_DAY = 3


def _eligible_profits(
    orders: DataFrame, scores: DataFrame, economics: Economics
) -> DataFrame:
    """Return the expected profit of each high-risk order with no intervention."""
    eligible = with_live_scores(orders, scores).filter(col("live_score") > MEDIUM_MAX)
    profit = economics.placed_profit(
        col("order_value_inr"), economics.remaining_risk(col("rto_prob"), 0.0)
    )
    return eligible.dropna(subset=["order_date", "order_value_inr"]).select(
        "user_id", profit.alias("profit")
    )


def _required_orders_per_arm(stddev: Column, mean: Column) -> Column:
    return ceil(
        2
        * try_divide((Z_ALPHA + Z_POWER) * stddev, MIN_RELATIVE_LIFT * F.abs(mean)) ** 2
    )


def _with_duration(size_estimate: DataFrame, orders: DataFrame) -> DataFrame:
    days = orders.agg(datediff(F.max("order_date"), F.min("order_date")) + 1).scalar()
    with_daily_rate = size_estimate.withColumn(
        "eligible_per_day", col("eligible_orders") / days
    )
    return with_daily_rate.withColumn(
        "duration_days", ceil(try_divide("orders_per_arm", col("eligible_per_day") / 2))
    )


def sample_size(
    orders: DataFrame, scores: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return one row with the size and duration of a two-sample test for the MDE, assuming independent orders."""
    mean = avg("profit")
    stddev = stddev_samp("profit")
    size_estimate = _eligible_profits(orders, scores, economics).agg(
        count("*").alias("eligible_orders"),
        mean.alias("mean_profit_inr"),
        stddev.alias("sd_profit_inr"),
        (MIN_RELATIVE_LIFT * F.abs(mean)).alias("mde_inr"),
        _required_orders_per_arm(stddev, mean).alias("orders_per_arm"),
    )
    return _with_duration(size_estimate, orders)


def clustered_sample_size(
    orders: DataFrame, scores: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return one row with the sample size and duration, adjusted for user-level randomisation.

    ``design_effect`` is the factor by which within-user correlation inflates the variance and the required sample size.
    """
    profits = materialize(_eligible_profits(orders, scores, economics))
    per_user = profits.groupBy("user_id").agg(
        F.sum("profit").alias("total"), count("*").alias("size")
    )
    # Orders with a null user_id cannot be linked, so treat each as its own cluster.
    anonymous = profits.filter(col("user_id").isNull()).withColumn("size", lit(1))
    clusters = per_user.dropna(subset="user_id").union(anonymous)
    stats = col("stats")
    effective_variance = stats["variance"] * stats["sessions"]
    size_estimate = clusters.agg(
        clustered_mean(col("total"), col("size")).alias("stats")
    ).select(
        stats["sessions"].alias("eligible_orders"),
        stats["users"].alias("eligible_users"),
        try_divide(effective_variance, profits.agg(var_samp("profit")).scalar()).alias(
            "design_effect"
        ),
        _required_orders_per_arm(sqrt(effective_variance), stats["mean"]).alias(
            "orders_per_arm"
        ),
    )
    return _with_duration(size_estimate, orders)


def reestimate_sample_size(
    session_log: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Re-estimate ``clustered_sample_size`` from live sessions, as of ``RESIZING_DAY`` and over the whole log.

    Uses only the control arm's realised profit and the eligible volume, so the interim check cannot bias the readout.
    """
    day = design.day_of(col("started_at"))
    variant = col("experiment_variant")
    period_filters = {
        f"day_{RESIZING_DAY}": day.between(1, RESIZING_DAY),
        "whole_log": day >= 1,
    }
    is_enrolled = variant.isin(*ARMS.values())

    def aggregate_user_stats(in_period: Column) -> Column:
        profit = when(in_period & is_enrolled, realized_profit(economics))
        sums = {
            "size": count(profit),
            "total": F.sum(profit),
            "squares": F.sum(profit * profit),
        }
        return named_struct(
            sessions=count_if(in_period),
            **sums,
            lowest=F.min(profit),
            highest=F.max(profit),
        )

    arm = min_by(variant, when(is_enrolled, session_sort_key()))
    user_aggs = (
        aggregate_user_stats(in_period).alias(name)
        for name, in_period in period_filters.items()
    )
    eligible = session_log.filter(is_elevated()).dropna(subset="user_id")
    users = eligible.groupBy("user_id").agg(
        arm.alias("arm"), F.max(day).alias("last_day"), *user_aggs
    )

    def summarize_period(name: str, days: Column) -> Column:
        control = when(col("arm") == CONTROL, col(name))
        sessions = sum_or_zero(f"{name}.sessions")
        stats = clustered_mean(control["total"], control["size"])
        raw_sum_of_squares = greatest(
            F.sum(control["squares"]) - stats["mean"] * F.sum(control["total"]),
            lit(0.0),
        )
        sum_of_squares = when(
            F.min(control["lowest"]) < F.max(control["highest"]), raw_sum_of_squares
        ).otherwise(0.0)
        variance = when(stats["sessions"] > 1, sum_of_squares / (stats["sessions"] - 1))
        per_day = try_divide(sessions, days)
        return named_struct(
            basis=name,
            sessions=sessions,
            per_day=per_day,
            stats=stats,
            variance=variance,
        )

    last_day = F.max(when(col("last_day") >= 1, col("last_day")))
    stats = col("stats")
    last_ramp_day = design.ramp_end.date() - timedelta(1)
    effective_variance = stats["variance"] * stats["sessions"]
    sessions_per_arm = _required_orders_per_arm(sqrt(effective_variance), stats["mean"])
    duration = ceil(try_divide(sessions_per_arm, col("per_day") / 2))
    valid_duration = when(duration <= (date.max - last_ramp_day).days, duration).cast(
        "int"
    )
    return build_aggregate_report(
        users, map(summarize_period, period_filters, (lit(RESIZING_DAY), last_day))
    ).select(
        "basis",
        col("sessions").alias("eligible_sessions"),
        col("per_day").alias("eligible_per_day"),
        stats["sessions"].alias("baseline_sessions"),
        stats["users"].alias("baseline_users"),
        stats["mean"].alias("mean_profit_inr"),
        sqrt("variance").alias("sd_profit_inr"),
        (MIN_RELATIVE_LIFT * F.abs(stats["mean"])).alias("mde_inr"),
        try_divide(effective_variance, "variance").alias("design_effect"),
        sessions_per_arm.alias("sessions_per_arm"),
        duration.alias("duration_days"),
        date_add(lit(last_ramp_day.isoformat()), valid_duration).alias("end_date"),
    )
