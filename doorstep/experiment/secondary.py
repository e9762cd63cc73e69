"""Secondary metrics: conversion, returns, payment mix and retention. Expects the output of ``eligible_sessions``."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, try_divide

from doorstep.experiment.design import ARMS, CONTROL, VARIANT, session_sort_key
from doorstep.experiment.estimates import arm_sum
from doorstep.experiment.population import (
    after_ramp,
    readout_count,
    aggregate_readout_users,
)
from doorstep.functions.clock import hours_interval
from doorstep.functions.columns import named_struct
from doorstep.functions.economics import (
    COD_RESTRICTION,
    NO_FRICTION,
    DEFAULT_ECONOMICS,
    Action,
    Economics,
)
from doorstep.functions.orders import COD, PREPAID
from doorstep.operators.sessions import is_returned, is_settled
from doorstep.operators.skew import lookup
from doorstep.operators.summaries import build_aggregate_report
from doorstep.sources.scratch import materialize

REPEAT_HORIZON_DAYS = (30, 60)


def _share_counts(
    sessions: DataFrame, metrics: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count each rate metric's denominator (``<name>_base``) and numerator (``<name>_hits``) per user.

    ``metrics`` maps each name to a (base condition, hit condition) pair. The numerator requires both conditions.
    """
    denominators = {
        f"{name}_base": readout_count(base) for name, (base, _) in metrics.items()
    }
    numerators = {
        f"{name}_hits": readout_count(base & hit)
        for name, (base, hit) in metrics.items()
    }
    return aggregate_readout_users(sessions, **denominators, **numerators)


def _arm_rate(arm: str, metric: str) -> Column:
    return try_divide(arm_sum(arm, f"{metric}_hits"), arm_sum(arm, f"{metric}_base"))


def secondary_metrics(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute five session-level rates per arm, with the difference between variant and control."""
    method = col("final_payment_method")
    is_paid = col("completed") & method.isin(COD, PREPAID)
    metrics = {
        "conversion": (lit(True), col("completed")),
        "rto": (is_settled(), is_returned()),
        "prepaid_share": (is_paid, method == PREPAID),
        "cod_to_prepaid": (
            is_paid & (col("default_payment_method") == COD),
            method == PREPAID,
        ),
        "fee_refund": (col("fee_charged_inr") > 0, col("refunded_inr") > 0),
    }

    def build_metric_row(metric: str) -> Column:
        stats = {}
        for prefix, arm in ARMS.items():
            stats |= {
                f"{prefix}_{suffix}": arm_sum(arm, f"{metric}_{suffix}")
                for suffix in ("base", "hits")
            }
            stats[f"{prefix}_rate"] = try_divide(
                stats[f"{prefix}_hits"], stats[f"{prefix}_base"]
            )
        return named_struct(
            metric=metric,
            **stats,
            difference=stats["variant_rate"] - stats["control_rate"],
        )

    checkouts = sessions.join(
        requests.select("order_session_id", "default_payment_method"),
        "order_session_id",
        "left",
    )
    return build_aggregate_report(
        _share_counts(checkouts, metrics), map(build_metric_row, metrics)
    )


def measured_action_effects(
    sessions: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compare each tested action's observed conversion drop and return reduction with the profit model's assumptions.

    Actions are selected per order rather than randomised, so these estimates include selection bias.
    """
    actions = [
        action
        for action in economics.actions
        if action.name not in (NO_FRICTION, COD_RESTRICTION)
    ]
    groups = {"all": lit(True)} | {
        action.name: col("intervention_type") == action.name for action in actions
    }
    metrics = {
        f"{name}_conversion": (in_group, col("completed"))
        for name, in_group in groups.items()
    }
    metrics |= {
        f"{name}_rto": (in_group & is_settled(), is_returned())
        for name, in_group in groups.items()
    }
    baseline_conversion = _arm_rate(CONTROL, "all_conversion")
    baseline_rto = _arm_rate(CONTROL, "all_rto")

    def build_action_row(action: Action) -> Column:
        conversion = _arm_rate(VARIANT, f"{action.name}_conversion")
        rto = _arm_rate(VARIANT, f"{action.name}_rto")
        return named_struct(
            intervention_type=action.name,
            sessions=arm_sum(VARIANT, f"{action.name}_conversion_base"),
            conversion_rate=conversion,
            rto_rate=rto,
            measured_conversion_drop=1 - try_divide(conversion, baseline_conversion),
            assumed_conversion_drop=action.conversion_drop,
            measured_rto_reduction=1 - try_divide(rto, baseline_rto),
            assumed_rto_reduction=action.return_reduction,
        )

    return build_aggregate_report(
        _share_counts(sessions, metrics), map(build_action_row, actions)
    )


def repeat_purchase_rates(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of users per arm who reorder within 30 and 60 days of their first readout session.

    Right-censored users, whose horizon ends after the latest order in ``orders``, are excluded for that horizon.
    """
    first_session = min_by(
        struct("started_at", "order_id"), after_ramp(session_sort_key())
    )
    users = materialize(aggregate_readout_users(sessions, anchor=first_session))
    start = col("anchor.started_at")
    next_orders = (
        lookup(orders, users, "user_id", spread_by="order_id", how="inner")
        .filter(
            (col("order_date") > start)
            & ~col("order_id").eqNullSafe(col("anchor.order_id"))
        )
        .groupBy("user_id")
        .agg(F.min("order_date").alias("next_order_at"))
    )
    last_order_at = orders.agg(F.max("order_date")).scalar()
    cohort = users.join(next_orders, "user_id", "left").withColumn(
        "seen_until", last_order_at
    )

    def build_retention_row(arm: str, days: int) -> Column:
        horizon_end = start + hours_interval(24 * days)
        observed = horizon_end <= col("seen_until")
        reordered = observed & (col("next_order_at") <= horizon_end)
        return named_struct(
            arm=arm,
            horizon_days=days,
            observed_users=arm_sum(arm, observed),
            repeat_users=arm_sum(arm, reordered),
        )

    report = build_aggregate_report(
        cohort,
        (
            build_retention_row(*pair)
            for pair in product(ARMS.values(), REPEAT_HORIZON_DAYS)
        ),
    )
    return report.withColumn(
        "repeat_rate", try_divide("repeat_users", "observed_users")
    )
