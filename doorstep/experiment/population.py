"""Experiment population. Each user's arm is fixed by their earliest eligible session, regardless of later exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, min_by, when

from doorstep.experiment.design import (
    ARMS,
    DEFAULT_DESIGN,
    VARIANT,
    ExperimentDesign,
    session_sort_key,
)
from doorstep.functions.bands import is_elevated
from doorstep.functions.economics import NO_FRICTION, DEFAULT_ECONOMICS, Economics
from doorstep.operators.actions import ActionProfitModel
from doorstep.operators.checkout_rules import is_top_value_customer
from doorstep.operators.sessions import realized_profit
from doorstep.operators.skew import lookup
from doorstep.sources.scratch import materialize


def eligible_sessions(
    session_log: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Filter to high-risk sessions with a user id and a valid arm. This is the input to every experiment metric.

    Adds ``experiment_day``, ``in_readout`` (true after the ramp) and the realised ``net_profit_inr``.
    """
    is_enrolled = col("user_id").isNotNull() & col("experiment_variant").isin(
        *ARMS.values()
    )
    day = design.day_of(col("started_at"))
    return session_log.filter(is_elevated() & is_enrolled).withColumns(
        {
            "experiment_day": day,
            "in_readout": day > design.ramp_days,
            "net_profit_inr": realized_profit(economics),
        }
    )


def materialize_sessions(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialise the arm assignment columns and ``extra_cols`` so the event log is scanned only once."""
    assignment_cols = (
        "order_session_id",
        "user_id",
        "started_at",
        "experiment_variant",
        "in_readout",
    )
    return materialize(sessions.select(*assignment_cols, *extra_cols))


def _first_assigned_arm() -> Column:
    return min_by("experiment_variant", session_sort_key()).alias("arm")


def user_arms(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(_first_assigned_arm())


def after_ramp(value: Column) -> Column:
    """Return ``value`` for sessions in the readout period and null otherwise."""
    return when(col("in_readout"), value)


def aggregate_readout_users(sessions: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return one row per user with a post-ramp session, containing their ``arm`` and the given aggregates.

    Ramp sessions are included because they can determine the arm; use ``after_ramp`` to exclude them from an
    aggregate. Deriving the arm in the same aggregation avoids a join on the skewed ``user_id`` key.
    """
    aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    users = sessions.groupBy("user_id").agg(
        _first_assigned_arm(), bool_or("in_readout").alias("in_readout"), *aggs
    )
    return users.filter("in_readout").drop("in_readout")


def readout_count(condition: Column) -> Column:
    """Count a user's post-ramp sessions that match ``condition``, for use with ``aggregate_readout_users``."""
    return count_if(after_ramp(condition))


def build_analysis_table(sessions: DataFrame) -> DataFrame:
    """Join each eligible session to its user's assigned arm."""
    extra_cols = (
        "risk_band",
        "intervention_type",
        "completed",
        "abandoned",
        "net_profit_inr",
    )
    sessions = materialize_sessions(sessions, "experiment_day", *extra_cols)
    joined = lookup(
        sessions, user_arms(sessions), "user_id", spread_by="order_session_id"
    )
    return joined.select(
        "order_session_id",
        "user_id",
        "arm",
        "started_at",
        "experiment_day",
        "in_readout",
        *extra_cols,
    )


def compare_planned_actions(
    sessions: DataFrame,
    requests: DataFrame,
    profiles: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compare each session's logged intervention with the one expected for its arm."""
    profit_model = ActionProfitModel(economics)
    sessions = materialize_sessions(sessions, "risk_score", "intervention_type")
    users = user_arms(sessions).join(profiles, "user_id", "left")
    checkouts = lookup(sessions, users, "user_id", spread_by="order_session_id").join(
        requests.select("order_session_id", "order_value_inr"),
        "order_session_id",
        "left",
    )
    best_action = profit_model.best(
        profit_model.without_restriction, is_top_value_customer(profiles)
    )
    return (
        profit_model.attach(checkouts, col("risk_score") / 100)
        .select(
            "order_session_id",
            "arm",
            when(col("arm") == VARIANT, best_action)
            .otherwise(NO_FRICTION)
            .alias("planned_intervention"),
            col("intervention_type").alias("logged_intervention"),
        )
        .withColumn(
            "as_planned",
            col("planned_intervention").eqNullSafe(col("logged_intervention")),
        )
    )
