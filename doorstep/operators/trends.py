"""Return rates over time. Windows run on one row per tier and day, so partition size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    hour,
    lag,
    lit,
    sequence,
    try_divide,
    weekday,
)

from doorstep.functions.clock import day_part
from doorstep.functions.columns import rounded_percent, rounded_quotient
from doorstep.functions.orders import COD, PREPAID, is_cod
from doorstep.sources.scratch import materialize

WINDOW_DAYS = 7
SPIKE_THRESHOLD_POINTS = 3


def compute_daily_tier_counts(orders: DataFrame) -> DataFrame:
    """Count orders and returns per city tier and day. Undated orders are grouped under a null day."""
    return orders.groupBy(
        "city_tier", col("order_date").cast("date").alias("order_day")
    ).agg(count("*").alias("daily_orders"), count_if("rto_status").alias("daily_rtos"))


def _tier_day_window() -> WindowSpec:
    return Window.partitionBy("city_tier").orderBy(asc_nulls_last("order_day"))


def _with_rolling_7d_rate(daily_counts: DataFrame) -> DataFrame:
    window = _tier_day_window().rowsBetween(1 - WINDOW_DAYS, Window.currentRow)
    rolling_counts = daily_counts.withColumns(
        {
            "rolling_7d_orders": F.sum("daily_orders").over(window),
            "rolling_7d_rtos": F.sum("daily_rtos").over(window),
        }
    )
    rate = rounded_percent(col("rolling_7d_rtos"), col("rolling_7d_orders"))
    return rolling_counts.withColumn("rolling_7d_rto_rate_pct", rate)


def compute_rolling_rate_by_trading_day(orders: DataFrame) -> DataFrame:
    """Compute each tier's return rate over its last seven days with orders, and the change from the previous rate.

    The change is the current row's unrounded rate minus the previous row's rounded (published) rate.
    """
    order_count = col("rolling_7d_orders")
    rto_count = col("rolling_7d_rtos")
    previous_rate_bps = lag(rounded_quotient(rto_count * 10_000, order_count)).over(
        _tier_day_window()
    )
    change = (
        rounded_quotient(
            rto_count * 10_000 - col("previous_hundredths") * order_count, order_count
        )
        / 100
    )
    return (
        _with_rolling_7d_rate(compute_daily_tier_counts(orders))
        .withColumn("previous_hundredths", previous_rate_bps)
        .select(
            "city_tier",
            "order_day",
            "daily_orders",
            rounded_percent(col("daily_rtos"), col("daily_orders")).alias(
                "daily_rto_rate_pct"
            ),
            order_count,
            rto_count,
            "rolling_7d_rto_rate_pct",
            change.alias("rolling_rate_change_vs_prior_day_pp"),
        )
    )


def compute_rolling_rate_by_calendar_day(orders: DataFrame) -> DataFrame:
    """Compute each tier's return rate over seven calendar days, with a row for every day in the table's date range."""
    daily_counts = materialize(
        compute_daily_tier_counts(orders.filter(col("order_date").isNotNull()))
    )
    date_spine = daily_counts.agg(
        sequence(F.min("order_day"), F.max("order_day"))
    ).scalar()
    tiers = (
        daily_counts.select("city_tier").distinct().withColumn("calendar", date_spine)
    )
    zero_counts = tiers.select("city_tier", explode("calendar"), lit(0), lit(0))
    gap_filled = daily_counts.union(zero_counts).groupBy("city_tier", "order_day")
    return _with_rolling_7d_rate(
        gap_filled.agg(
            *(F.sum(name).alias(name) for name in ("daily_orders", "daily_rtos"))
        )
    )


def detect_rate_spikes(
    orders: DataFrame, threshold_pp: float = SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Return the days on which a tier's rolling rate rose by more than ``threshold_pp`` percentage points."""
    change = col("rolling_rate_change_vs_prior_day_pp")
    spikes = compute_rolling_rate_by_trading_day(orders).filter(
        col("order_day").isNotNull() & (change > threshold_pp)
    )
    return spikes.select(
        "city_tier", "order_day", "daily_orders", "rolling_7d_rto_rate_pct", change
    )


def compute_weekday_hour_profile(orders: DataFrame) -> DataFrame:
    """Compute the COD share and return rate by weekday and hour. Monday is day 0."""
    is_known_method = col("payment_method").isin(COD, PREPAID)
    return (
        orders.filter(col("order_date").isNotNull())
        .withColumns(
            {"order_dow": weekday("order_date"), "order_hour": hour("order_date")}
        )
        .groupBy("order_dow", "order_hour")
        .agg(
            day_part(col("order_hour")).alias("day_part"),
            count("*").alias("orders"),
            try_divide(count_if(is_cod()), count_if(is_known_method)).alias(
                "cod_share"
            ),
            try_divide(count_if("rto_status"), count("rto_status")).alias("rto_rate"),
        )
    )
