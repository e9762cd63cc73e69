"""Data quality and health metrics for the event log and its upstream scoring service. Duplicate events count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from doorstep.functions.clock import hour_start, hours_interval
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.payloads import EVENT_PROPERTIES, SCORED, SHOWN, parse_payload
from doorstep.operators.events import (
    select_events,
    is_event,
    deduplicate_events,
    deduplicate_rows,
)
from doorstep.operators.ordered import quantile, rank_values, value_counts

LATENCY_BUDGET_MS = 150
LATE_AFTER_HOURS = 1

REQUIRED_FIELDS = {
    "no_session": "order_session_id",
    "no_user": "user_id",
    "no_score": "risk_score",
    "no_band": "risk_band",
    "no_variant": "experiment_variant",
}

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def audit_event_fields(events: DataFrame) -> DataFrame:
    """Report duplicates, missing required fields, malformed payloads, and late or early arrivals per event name."""
    event_time = col("event_time")
    received_at = col("received_at")
    checks = {name: col(field).isNull() for name, field in REQUIRED_FIELDS.items()} | {
        "bad_payloads": parse_payload([]).isNull(),
        "late_events": received_at > event_time + hours_interval(LATE_AFTER_HOURS),
        "early_events": received_at < event_time,
    }
    delivery_counts = (
        events.withColumns(checks).groupBy("event_id", "event_name", *checks).count()
    )
    return delivery_counts.groupBy("event_name").agg(
        is_event(*EVENT_PROPERTIES).alias("known_type"),
        F.sum("count").alias("delivered_rows"),
        count("*").alias("event_count"),
        *(count_if(name).alias(name) for name in checks),
    )


def summarize_latency(
    events: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute exact latency percentiles and count calls at or over the budget for each model version."""
    calls = deduplicate_events(
        select_events(events, SCORED, "model_version", "latency_ms"),
        "model_version",
        "latency_ms",
    )
    latencies = rank_values(
        value_counts(calls, ["model_version"], "latency_ms"), ["model_version"]
    )
    over_budget = sum_or_zero(when(col("value") >= budget_ms, col("weight")))
    return latencies.groupBy("model_version").agg(
        F.sum("weight").alias("calls"),
        F.sum("ranks").alias("timed_calls"),
        *(
            quantile(percentile / 100).alias(f"p{percentile}_ms")
            for percentile in (50, 95, 99)
        ),
        F.max("value").alias("max_ms"),
        over_budget.alias("over_budget_calls"),
        try_divide(over_budget, F.sum("ranks")).alias("over_budget_share"),
    )


def timed_calls(events: DataFrame) -> DataFrame:
    """Select scoring events with a non-null latency, projected for ``compute_hourly_latency``. Supports streaming."""
    calls = select_events(events, SCORED, "latency_ms").dropna(subset="latency_ms")
    return calls.select(
        hour_start(col("event_time")).alias("hour_start"), "event_id", "latency_ms"
    )


def compute_hourly_latency(
    calls: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Aggregate ``timed_calls`` output by hour: exact total and over-budget counts, and approximate p95."""
    latency = col("latency_ms")
    return (
        deduplicate_rows(calls, "event_id")
        .groupBy("hour_start")
        .agg(
            count("*").alias("timed_calls"),
            count_if(latency >= budget_ms).alias("over_budget_calls"),
            percentile_approx(latency.cast("double"), 0.95, _PERCENTILE_ACCURACY).alias(
                "approx_p95_ms"
            ),
        )
    )


def count_risk_factors(events: DataFrame) -> DataFrame:
    """Count how often the live model reports each risk factor per band, and how often the factor ranks first."""
    top_factors = col("top_risk_factors")
    calls = deduplicate_events(
        select_events(events, SCORED, "top_risk_factors"), "risk_band", top_factors
    )
    # Give every call exactly one null sentinel factor, so its count is the total number of calls in the band.
    factors = array_union(coalesce(top_factors, array()), array(lit(None)))
    counts = (
        calls.select(
            "risk_band",
            get(top_factors, 0).alias("leading"),
            explode(factors).alias("factor"),
        )
        .groupBy("risk_band", "factor")
        .agg(
            count("*").alias("event_count"),
            count_if(col("factor") == col("leading")).alias("first_place_count"),
        )
    )
    band_size = F.max("event_count").over(Window.partitionBy("risk_band"))
    return counts.withColumn("share_of_band", col("event_count") / band_size).dropna(
        subset="factor"
    )


def estimate_friction_reach(events: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct users shown each intervention, using daily HyperLogLog sketches."""
    shown = select_events(events, SHOWN, "intervention_type").dropna(
        subset=["user_id", "intervention_type"]
    )
    # Hash the user ID because the sketch ignores empty strings.
    daily_sketches = shown.groupBy(
        "intervention_type", col("event_time").cast("date").alias("event_day")
    ).agg(hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION).alias("sketch"))
    cumulative_window = Window.partitionBy("intervention_type").orderBy("event_day")
    return daily_sketches.withColumn(
        "merged", hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "intervention_type",
        "event_day",
        _estimate_distinct_count("sketch").alias("daily_users"),
        _estimate_distinct_count("merged").alias("users_so_far"),
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of input order."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
