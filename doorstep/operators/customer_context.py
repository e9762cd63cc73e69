"""Customer history and profile features at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from doorstep.functions.clock import day_part
from doorstep.functions.columns import is_true
from doorstep.functions.economics import PREPAID_INCENTIVE
from doorstep.functions.orders import NEW, RETURNING, is_cod, user_stage
from doorstep.functions.proportions import wilson_interval
from doorstep.operators.ordered import with_running_totals
from doorstep.operators.skew import lookup, lookup_summary

# Columns that define the cohort used to estimate a new user's prior return rate.
PRIOR_COHORT_COLUMNS = ("city_tier", "item_category", "time_of_day")


def with_prior_order_history(orders: DataFrame) -> DataFrame:
    """For each order, compute running totals over the user's earlier orders, sorted by date and then ID.

    Unlike the snapshot columns stored on an order, these cannot leak future data into a model. Orders
    with a null user or date get an empty history and are excluded from other orders' totals.
    """
    is_rto = col("rto_status")
    metrics = {
        "orders": lit(1),
        "rtos": is_true(is_rto).cast("int"),
        "value_inr": coalesce("order_value_inr", lit(0)),
        "cod_orders": is_true(is_cod()).cast("int"),
        "cod_rtos": is_true(is_cod() & is_rto).cast("int"),
    }
    has_user_and_date = col("user_id").isNotNull() & col("order_date").isNotNull()
    valid_orders = orders.filter(has_user_and_date).withColumns(metrics)
    increments = valid_orders.select("order_id", "user_id", "order_date", *metrics)
    running_totals = with_running_totals(
        increments, ["user_id"], ["order_date", "order_id"], list(metrics)
    )
    prior_cols = (
        (col(f"running_{name}") - col(name)).alias(f"prior_{name}") for name in metrics
    )
    empty_history = orders.filter(~has_user_and_date).select(
        "order_id", *(lit(0) for _ in metrics)
    )
    return (
        running_totals.select("order_id", *prior_cols)
        .union(empty_history)
        .select(
            "order_id",
            "prior_orders",
            "prior_rtos",
            coalesce(try_divide("prior_rtos", "prior_orders"), lit(0.0)).alias(
                "prior_rto_rate"
            ),
            "prior_value_inr",
            "prior_cod_orders",
            "prior_cod_rtos",
            when(col("prior_orders") == 0, NEW)
            .otherwise(RETURNING)
            .alias("user_stage"),
        )
    )


def compute_new_user_priors(orders: DataFrame) -> DataFrame:
    """For each first order, compute the return rate and Wilson interval of resolved cohort orders from earlier days."""
    dated_orders = orders.withColumn("order_day", col("order_date").cast("date"))
    cohort_day = struct(*PRIOR_COHORT_COLUMNS, "order_day").alias("cohort_day")
    prior_window = (
        Window.partitionBy(*PRIOR_COHORT_COLUMNS)
        .orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cohort_history = (
        dated_orders.filter(col("order_day").isNotNull())
        .groupBy(*PRIOR_COHORT_COLUMNS, "order_day")
        .agg(
            count("rto_status").alias("resolved"),
            count_if("rto_status").alias("returned"),
        )
        .select(
            cohort_day,
            *(
                F.sum(name).over(prior_window).alias(name)
                for name in ("resolved", "returned")
            ),
        )
    )
    first_orders = dated_orders.filter("is_first_order").select("order_id", cohort_day)
    joined = lookup_summary(
        first_orders, cohort_history, "cohort_day", spread_by="order_id"
    )
    lower_bound, upper_bound = wilson_interval(col("returned"), col("resolved"))
    return joined.fillna(0, ["resolved", "returned"]).select(
        "order_id",
        col("resolved").alias("evidence_orders"),
        try_divide("returned", "resolved").alias("prior_rto_rate"),
        lower_bound.alias("prior_low"),
        upper_bound.alias("prior_high"),
        lit(PREPAID_INCENTIVE).alias("default_intervention"),
    )


def with_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join checkout requests to user profiles; unmatched users get nulls and ``has_profile`` set to false."""
    joined = lookup(
        requests,
        profiles.withColumn("has_profile", lit(True)),
        "user_id",
        spread_by="order_session_id",
    )
    return joined.fillna({"has_profile": False})


def build_checkout_context(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich each checkout with the profile and calendar features needed for risk scoring."""
    hour = F.hour("requested_at")
    return with_profiles(requests, profiles).select(
        "order_session_id",
        "user_id",
        "city_tier",
        "item_category",
        "order_value_inr",
        "has_profile",
        "user_tenure_days",
        "historical_orders",
        "customer_lifetime_value",
        "previous_cod_rtos",
        try_divide("historical_rto_count", "historical_orders").alias(
            "historical_rto_rate"
        ),
        user_stage().alias("new_vs_returning_user"),
        hour.alias("order_hour"),
        weekday("requested_at").alias("order_dow"),
        day_part(hour).alias("time_of_day"),
    )
