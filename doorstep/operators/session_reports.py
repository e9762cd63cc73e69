"""Checkout funnel and profit reports. Unless stated otherwise, the input comes from ``sessions.build_session_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from doorstep.functions.columns import first_match, sum_or_zero
from doorstep.functions.economics import DEFAULT_ECONOMICS, Economics
from doorstep.functions.payloads import COMPLETED, RETURNED, SHOWN
from doorstep.operators.events import event_sort_key, select_events, is_event
from doorstep.operators.ordered import quantile, rank_values, value_counts
from doorstep.operators.sessions import (
    is_returned,
    is_settled,
    realized_profit,
    summarize_sessions,
)
from doorstep.operators.skew import broadcast_if_small, lookup
from doorstep.sources.scratch import materialize

FUNNEL_STEPS = (
    "scored",
    "assigned",
    "shown",
    "interacted",
    "selected",
    "completed",
    "abandoned",
    "resolved",
)

# Return causes that are the shop's fault and entitle the customer to a fee refund.
REFUNDABLE_CAUSES = ("courier", "logistics")


def build_funnel(session_log: DataFrame) -> DataFrame:
    """Count the sessions that reach each step, by experiment arm and risk band. Sessions may skip steps."""
    return session_log.groupBy("experiment_variant", "risk_band").agg(
        count("*").alias("sessions"),
        *(count_if(step).alias(step) for step in FUNNEL_STEPS),
        (count_if("completed") / count("*")).alias("conversion_rate"),
    )


def summarize_abandonment_by_step(session_log: DataFrame) -> DataFrame:
    """Return the abandonment count, share and median time on step for each intervention and step."""
    group_cols = ["intervention_type", "abandoned", "abandonment_step"]
    step_stats = (
        rank_values(
            value_counts(session_log, group_cols, "time_on_step_ms"), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("sessions"),
            quantile(0.5).alias("median_time_on_step_ms"),
        )
    )
    share = col("sessions") / F.sum("sessions").over(
        Window.partitionBy("intervention_type")
    )
    return (
        step_stats.withColumn("share_of_sessions", share)
        .filter("abandoned")
        .select(
            "intervention_type",
            "abandonment_step",
            col("sessions").alias("abandoned_sessions"),
            "share_of_sessions",
            "median_time_on_step_ms",
        )
    )


def summarize_realized_profit(
    session_log: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Aggregate profit from actual delivery outcomes by intervention and risk band."""
    return (
        session_log.withColumn("profit", realized_profit(economics))
        .groupBy("intervention_type", "risk_band")
        .agg(
            count("*").alias("sessions"),
            count("profit").alias("measured_sessions"),
            count_if("completed").alias("completed_orders"),
            count_if(is_returned()).alias("rto_count"),
            sum_or_zero("profit").alias("total_profit_inr"),
            avg("profit").alias("profit_per_session_inr"),
        )
    )


def reconcile_refunds(session_log: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return the refund amounts due, paid and outstanding for each session with a fee or a refund."""
    fee = col("fee_charged_inr")
    refunded = col("refunded_inr")
    due = col("refund_due_inr")
    status = first_match(
        [
            (refunded > fee, "over_refunded"),
            (due > refunded, "owed"),
            (due > 0, "settled"),
            (refunded > 0, "goodwill"),
        ],
        "kept",
    )
    return (
        session_log.fillna({"fee_charged_inr": 0})
        .filter((fee > 0) | (refunded > 0))
        .withColumn(
            "rto_reason_code", when(col("outcome") == RETURNED, col("rto_reason_code"))
        )
        .join(broadcast_if_small(reasons), "rto_reason_code", "left")
        .withColumn(
            "refund_due_inr",
            when(col("cause").isin(*REFUNDABLE_CAUSES), fee).otherwise(0),
        )
        .select(
            "order_session_id",
            "order_id",
            fee,
            refunded,
            "cause",
            due,
            greatest(due - refunded, lit(0)).alias("outstanding_inr"),
            status.alias("refund_status"),
        )
    )


def audit_fee_disclosure(
    events: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compare each charged fee with the session's latest notice at or before order time. Takes raw events."""
    fee = col("fee_charged_inr")
    notice = col("notice")
    sessions = summarize_sessions(
        events, F.min(when(is_event(COMPLETED), col("event_time"))).alias("ordered_at")
    )
    charged = materialize(
        sessions.filter(fee > 0).select(
            "order_session_id", "user_id", "order_id", fee, "ordered_at"
        )
    )
    shown = select_events(events, SHOWN, "intervention_type")
    orders = charged.select("order_session_id", "ordered_at")
    latest_notices = (
        lookup(shown, orders, "order_session_id", spread_by="event_id", how="inner")
        .filter(col("event_time") <= col("ordered_at"))
        .groupBy("order_session_id")
        .agg(max_by(struct("intervention_type"), event_sort_key()).alias("notice"))
    )
    shown_type = notice["intervention_type"]
    fee_shown = first_match(
        ((shown_type == action.name, int(action.fee)) for action in economics.actions),
        0,
    )
    violations = [
        (notice.isNull(), "not_shown"),
        (shown_type.isNull(), "unreadable"),
        (fee > fee_shown, "above_shown"),
    ]
    return charged.join(latest_notices, "order_session_id", "left").select(
        "order_session_id",
        "user_id",
        "order_id",
        fee,
        shown_type.alias("shown_intervention"),
        first_match(violations, "disclosed").alias("disclosure"),
        when(
            notice.isNull() | shown_type.isNotNull(), greatest(fee - fee_shown, lit(0))
        ).alias("undisclosed_inr"),
    )


def summarize_return_losses(
    session_log: DataFrame,
    requests: DataFrame,
    reasons: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Aggregate return counts and losses by item category and cause. Unknown categories and causes are null."""
    loss = economics.flat_return_cost + economics.restock_rate * coalesce(
        "order_value_inr", lit(0)
    )
    totals = materialize(
        session_log.filter(is_settled())
        .join(
            requests.select("order_session_id", "item_category"),
            "order_session_id",
            "left",
        )
        .join(broadcast_if_small(reasons), "rto_reason_code", "left")
        .groupBy("item_category", "cause")
        .agg(
            count("*").alias("orders"),
            count_if(is_returned()).alias("rto_count"),
            F.sum(when(is_returned(), loss)).alias("loss_inr"),
        )
    )
    resolved_orders = F.sum("orders").over(Window.partitionBy("item_category"))
    return totals.select(
        "item_category",
        "cause",
        "rto_count",
        resolved_orders.alias("resolved_orders"),
        (col("rto_count") / resolved_orders).alias("rto_rate"),
        "loss_inr",
        try_divide("loss_inr", totals.agg(F.sum("loss_inr")).scalar()).alias(
            "loss_share"
        ),
    ).filter(col("rto_count") > 0)
