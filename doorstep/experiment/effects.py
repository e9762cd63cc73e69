"""Treatment effects on profit: overall, by period and by segment. Expects the output of ``eligible_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from doorstep.experiment.design import DEFAULT_DESIGN, VARIANT, ExperimentDesign
from doorstep.experiment.estimates import EFFECT_COLUMNS, arm_means, with_effect
from doorstep.experiment.population import (
    after_ramp,
    materialize_sessions,
    aggregate_readout_users,
    user_arms,
)
from doorstep.functions.columns import explode_records, named_struct
from doorstep.functions.orders import user_stage
from doorstep.operators.skew import lookup
from doorstep.operators.summaries import append_null_row


def estimate_primary_effect(sessions: DataFrame) -> DataFrame:
    """Return one row with the effect on realised net profit per eligible checkout. Unconverted checkouts count as 0."""
    profit = after_ramp(col("net_profit_inr"))
    return with_effect(
        arm_means(
            aggregate_readout_users(sessions, total=F.sum(profit), size=count(profit))
        )
    )


def estimate_novelty_effects(
    sessions: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate effects on profit, abandonment and UI interaction for the full readout and the post-novelty period."""
    periods = {
        "full": lit(True),
        "post_novelty": col("experiment_day") > design.novelty_days,
    }
    metrics = {
        "net_profit": "net_profit_inr",
        "abandonment": "abandoned",
        "ui_interaction": "interacted",
    }
    sums, rows = {}, []
    for period, in_period in periods.items():
        for metric, column in metrics.items():
            value = after_ramp(when(in_period, col(column).cast("double")))
            name = f"{period}_{metric}"
            sums[name] = named_struct(total=F.sum(value), size=count(value))
            rows.append(named_struct(period=period, metric=metric, sums=col(name)))
    user_totals = (
        append_null_row(aggregate_readout_users(sessions, **sums))
        .select("arm", explode_records(rows))
        .select("*", "sums.*")
    )
    return with_effect(arm_means(user_totals, ["period", "metric"])).select(
        "period", "metric", *EFFECT_COLUMNS
    )


def estimate_segment_effects(
    sessions: DataFrame, requests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Estimate the profit effect within each pre-registered segment.

    Results are exploratory and never drive the launch decision. Control has no interventions to segment by, so each
    variant intervention is compared with the entire control arm.
    """
    sessions = materialize_sessions(
        sessions, "risk_band", "intervention_type", "net_profit_inr"
    )
    measured_sessions = sessions.filter(
        col("in_readout") & col("net_profit_inr").isNotNull()
    )
    users = user_arms(sessions).join(profiles, "user_id", "left")
    dimensions = {
        "risk_band": col("risk_band"),
        "city_tier": col("city_tier"),
        "new_vs_returning_user": user_stage(),
        "intervention_type": when(col("arm") == VARIANT, col("intervention_type")),
    }
    segments = explode_records(
        named_struct(cut=dimension, cut_value=value)
        for dimension, value in dimensions.items()
    )
    user_totals = (
        lookup(measured_sessions, users, "user_id", spread_by="order_session_id")
        .join(
            requests.select("order_session_id", "city_tier"), "order_session_id", "left"
        )
        .select("user_id", "arm", "net_profit_inr", segments)
        .groupBy("cut", "cut_value", "user_id", "arm")
        .agg(F.sum("net_profit_inr").alias("total"), count("*").alias("size"))
    )
    is_intervention_segment = col("cut") == "intervention_type"
    overall_control = max_by("control", "control.sessions").over(
        Window.partitionBy("cut")
    )
    means = (
        arm_means(user_totals, ["cut", "cut_value"])
        .withColumn(
            "control",
            when(is_intervention_segment, overall_control).otherwise(col("control")),
        )
        .filter(~is_intervention_segment | (col("variant.sessions") > 0))
    )
    return with_effect(means).select(
        "cut", "cut_value", *EFFECT_COLUMNS, lit(True).alias("exploratory")
    )
