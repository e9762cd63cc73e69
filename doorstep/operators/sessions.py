"""The session log: one row per checkout, with its decision, result, delivery outcome and refunds.

Every column is an order-independent aggregate with a single value as its state. The log therefore needs no window
functions, partially aggregates skewed sessions before the shuffle, and uses the same code in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from doorstep.functions import payloads
from doorstep.functions.columns import is_true
from doorstep.functions.economics import NO_FRICTION, DEFAULT_ECONOMICS, Economics
from doorstep.operators.events import (
    EVENT_ORDER,
    select_events,
    deduplicate_events,
    payload_of,
)

LOG_COLUMNS = (
    "order_session_id",
    "started_at",
    "user_id",
    "risk_score",
    "risk_band",
    "experiment_variant",
    "intervention_type",
    "completed",
    "abandoned",
    "order_id",
    "order_value_inr",
    "fee_charged_inr",
    "final_payment_method",
    "outcome",
    "rto_reason_code",
    "refunded_inr",
)

# Fields expected on every event; a session takes the first non-null value of each.
SHARED_FIELDS = ("user_id", "risk_score", "risk_band", "experiment_variant")

# Maps each funnel step flag to the event that sets it.
STEP_EVENTS = {
    "scored": payloads.SCORED,
    "assigned": payloads.ASSIGNED,
    "shown": payloads.SHOWN,
    "interacted": payloads.INTERACTED,
    "selected": payloads.SELECTED,
    "completed": payloads.COMPLETED,
    "resolved": payloads.RESOLVED,
}

# Maps each event type to its aggregate function and the properties to extract. Order details come from the earliest
# completion event; all other types use the latest event.
_EVENT_PROPERTY_AGGREGATES = {
    payloads.COMPLETED: (
        "min",
        ("order_id", "order_value_inr", "fee_charged_inr", "final_payment_method"),
    ),
    payloads.ASSIGNED: ("max", ("intervention_type",)),
    payloads.RESOLVED: ("max", ("outcome", "rto_reason_code")),
    payloads.ABANDONED: ("max", ("abandonment_step", "time_on_step_ms")),
}


def get_session_refunds(events: DataFrame) -> DataFrame:
    """Return deduplicated refunds with their session ID and ``refund_amount_inr``.

    Duplicates of other event types do not affect the session log.
    """
    return deduplicate_events(
        select_events(events, payloads.REFUNDED, "refund_amount_inr"),
        "order_session_id",
        "refund_amount_inr",
    )


def _first_or_last_value_sql(agg_func: str, condition: str, column: str) -> str:
    return f"{agg_func}(if({condition}, struct({', '.join(EVENT_ORDER)}, {column}), null)).{column}"


def _has_event_sql(event: str, condition: str = "true") -> str:
    return f"bool_or(event_name = '{event}' and {condition})"


def summarize_sessions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate batch or streaming events into all session log columns except refunds, plus ``extra_aggs``.

    Payloads are parsed into typed properties first, so no raw payload is sorted, shuffled or kept as state.
    """
    agg_exprs = {"started_at": "min(event_time)"}
    agg_exprs |= {
        name: _first_or_last_value_sql("min", f"{name} is not null", name)
        for name in SHARED_FIELDS
    }
    for event, (agg_func, _) in _EVENT_PROPERTY_AGGREGATES.items():
        agg_exprs[event] = _first_or_last_value_sql(
            agg_func, f"event_name = '{event}'", event
        )
    agg_exprs |= {step: _has_event_sql(event) for step, event in STEP_EVENTS.items()}
    agg_exprs["abandoned"] = (
        f"{_has_event_sql(payloads.ABANDONED)} and not {_has_event_sql(payloads.COMPLETED)}"
    )
    agg_exprs["got_score"] = _has_event_sql(payloads.SCORED, "risk_score is not null")
    parsed = {
        event: payload_of(event, *properties)
        for event, (_, properties) in _EVENT_PROPERTY_AGGREGATES.items()
    }
    return (
        events.filter("order_session_id is not null")
        .withColumns(parsed)
        .groupBy("order_session_id")
        .agg(
            *(F.expr(f"{expr} as {name}") for name, expr in agg_exprs.items()),
            *extra_aggs,
        )
        .selectExpr("*", *(f"{event}.*" for event in parsed))
        .drop(*parsed)
    )


def build_session_log(events: DataFrame) -> DataFrame:
    """Build the session log with ``LOG_COLUMNS``, the ``STEP_EVENTS`` flags, abandonment details and ``got_score``.

    Column pruning skips parsing unused payloads and removes the refund join when refunds are not selected.
    """
    refunds = (
        get_session_refunds(events)
        .groupBy("order_session_id")
        .agg(F.sum("refund_amount_inr").alias("refunded_inr"))
    )
    return (
        summarize_sessions(events)
        .join(refunds, "order_session_id", "left")
        .fillna({"refunded_inr": 0})
    )


def had_friction() -> Column:
    return is_true(col("intervention_type") != NO_FRICTION)


def is_settled() -> Column:
    """Check whether the session produced an order that was either delivered or returned."""
    return col("completed") & col("outcome").isin(payloads.DELIVERED, payloads.RETURNED)


def is_returned() -> Column:
    return col("completed") & (col("outcome") == payloads.RETURNED)


def realized_profit(economics: Economics = DEFAULT_ECONOMICS) -> Column:
    """Return a session's realized profit: 0 if it did not convert or was cancelled, null if not yet known."""
    order_profit = economics.placed_profit(
        col("order_value_inr"), is_returned().cast("int")
    )
    net_fee = coalesce("fee_charged_inr", lit(0)).cast("double") - col("refunded_inr")
    is_lost_sale = ~col("completed") | (col("outcome") == payloads.CANCELLED)
    return when(is_lost_sale, 0.0).when(is_settled(), order_profit + net_fee)
