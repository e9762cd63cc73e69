"""Return rates and losses by cohort. Unresolved orders count as not returned unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    try_divide,
    when,
)

from doorstep.functions.columns import (
    WIDE_INTEGER,
    explode_records,
    named_struct,
    rounded_percent,
    rounded_quotient,
)
from doorstep.functions.economics import FLAT_RETURN_COST
from doorstep.functions.orders import PREPAID, in_spike_cohort, is_cod, is_labelled
from doorstep.functions.proportions import wald_lower_bound
from doorstep.operators.summaries import build_aggregate_report, append_null_row

# The order attributes that the product team can act on.
COHORT_DIMENSIONS = ("payment_method", "city_tier", "item_category", "time_of_day")

# Below this many orders a cohort's rate is too noisy to act on.
MIN_COHORT_ORDERS = 1_000


def _count_aggregates() -> list[Column]:
    return [count("*").alias("order_count"), count_if("rto_status").alias("rto_count")]


def _sum_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("order_count", "rto_count")]


def compute_cohort_stats(orders: DataFrame) -> DataFrame:
    """Compute each cohort's order count, rounded return rate and its lower bound, average order value and loss."""
    order_count = col("order_count")
    rto_count = col("rto_count")
    avg_value = rounded_quotient(
        F.sum(col("order_value_inr").cast(WIDE_INTEGER)), count("order_value_inr")
    )
    # Round to nine places first so that floating-point error from the square root does not affect exact halves.
    lower_bound = F.round(F.round(100 * wald_lower_bound(rto_count, order_count), 9), 2)
    return (
        orders.groupBy(*COHORT_DIMENSIONS)
        .agg(*_count_aggregates(), avg_value.alias("avg_order_value"))
        .select(
            *COHORT_DIMENSIONS,
            order_count,
            rto_count,
            rounded_percent(rto_count, order_count).alias("rto_rate_pct"),
            lower_bound.alias("rto_rate_lower_bound_95ci_pct"),
            "avg_order_value",
            (rto_count * FLAT_RETURN_COST).alias("estimated_rto_loss_inr"),
        )
    )


def top_risk_cohorts(
    orders: DataFrame, min_orders: int = MIN_COHORT_ORDERS, top_n: int = 5
) -> DataFrame:
    """Return the top cohorts by rounded return rate among those with at least ``min_orders``, breaking ties by name."""
    eligible = compute_cohort_stats(orders).filter(col("order_count") >= min_orders)
    return eligible.orderBy(
        desc("rto_rate_pct"), *map(asc_nulls_last, COHORT_DIMENSIONS)
    ).limit(top_n)


def build_cohort_drilldown(
    orders: DataFrame, min_orders: int = MIN_COHORT_ORDERS
) -> DataFrame:
    """Compute return rate, lift over the overall rate and loss for every subset of dimensions, named in ``grain``."""
    order_count = col("order_count")
    rto_count = col("rto_count")
    # The cube expands its input sixteen times, so pre-aggregate the orders to the finest grain first.
    cohort_counts = orders.groupBy(*COHORT_DIMENSIONS).agg(*_count_aggregates())
    overall_rate = cohort_counts.agg(F.sum(rto_count) / F.sum(order_count)).scalar()
    grain = concat_ws(
        "+",
        *(when(grouping(dimension) == 0, dimension) for dimension in COHORT_DIMENSIONS),
    )
    return (
        cohort_counts.cube(*COHORT_DIMENSIONS)
        .agg(grain.alias("grain"), *_sum_count_aggregates())
        .select(
            when(col("grain") == "", "all").otherwise(col("grain")).alias("grain"),
            *COHORT_DIMENSIONS,
            order_count,
            rto_count,
            (rto_count / order_count).alias("rto_rate"),
            wald_lower_bound(rto_count, order_count).alias("rate_lower_bound"),
            try_divide(rto_count / order_count, overall_rate).alias("lift"),
            (rto_count * FLAT_RETURN_COST).alias("estimated_rto_loss_inr"),
            (order_count >= min_orders).alias("large_enough"),
        )
    )


def build_loss_report(orders: DataFrame) -> DataFrame:
    """Report return losses in INR overall, by payment method and by city tier, in a single scan."""
    order_count = col("order_count")
    rto_count = col("rto_count")
    grains = [
        named_struct(grain="Overall", grain_value=lit(None).cast("string")),
        named_struct(grain="By Payment Method", grain_value=col("payment_method")),
        named_struct(grain="By City Tier", grain_value=col("city_tier")),
    ]
    loss = rto_count * FLAT_RETURN_COST
    return (
        append_null_row(
            orders.groupBy("payment_method", "city_tier").agg(*_count_aggregates())
        )
        .select(explode_records(grains), order_count, rto_count)
        .groupBy("grain", "grain_value")
        .agg(*_sum_count_aggregates())
        .filter(order_count.isNotNull() | (col("grain") == "Overall"))
        .select(
            "grain",
            "grain_value",
            coalesce(order_count, lit(0)).alias("total_orders"),
            rto_count.alias("total_rtos"),
            rounded_percent(rto_count, order_count).alias("rto_rate_pct"),
            loss.alias("total_rto_loss_inr"),
            (rounded_quotient(loss * 100, order_count) / 100).alias(
                "rto_loss_per_order_inr"
            ),
        )
        .orderBy("grain", desc_nulls_last("total_rto_loss_inr"))
    )


def compute_base_rates(orders: DataFrame) -> DataFrame:
    """Compute the baseline return rate of each population, using resolved orders only."""
    populations = {
        "overall": lit(True),
        "cod": is_cod(),
        "prepaid": col("payment_method") == PREPAID,
        "spike_cohort": in_spike_cohort(),
    }
    counts = build_aggregate_report(
        orders,
        (
            named_struct(
                population=name,
                orders=count_if(condition),
                labelled_orders=count_if(condition & is_labelled()),
                rto_count=count_if(condition & col("rto_status")),
            )
            for name, condition in populations.items()
        ),
    )
    return counts.withColumn("rto_rate", try_divide("rto_count", "labelled_orders"))
