"""Validate and recompute derived order fields."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hour,
    least,
    lit,
    rint,
    try_divide,
    try_subtract,
    weekday,
    when,
)

from doorstep.functions.clock import day_part
from doorstep.functions.columns import (
    WIDE_INTEGER,
    clip,
    named_struct,
    rounded_quotient,
)
from doorstep.functions.orders import NEW, RETURNING, user_stage
from doorstep.operators.summaries import build_aggregate_report

# Order value limits in INR, and a tolerance matching the stored precision of the historical RTO rate.
FREE_SHIPPING_THRESHOLD = 500
MIN_ORDER_VALUE = 150
MAX_ORDER_VALUE = 150_000
ORDER_VALUE_STEP = 10
HISTORY_RATE_TOLERANCE = 0.001


def _check_if_not_null(*inputs: Column, check: Column) -> Column:
    return when(reduce(and_, (column.isNotNull() for column in inputs)), check)


def _build_rule_checks() -> dict[str, Column]:
    """Return a boolean column per rule: true if the order passes, null if a required field is missing."""
    order_date = col("order_date")
    time_of_day = col("time_of_day")
    order_value = col("order_value_inr")
    cart_value = col("cart_value")
    discount = col("discount_amount")
    shipping_fee = col("shipping_fee")
    is_first_order = col("is_first_order")
    user_label = col("new_vs_returning_user")
    order_count = col("historical_orders")
    rto_count = col("historical_rto_count")
    rto_rate = col("historical_rto_rate")
    cod_orders = col("previous_cod_orders")
    cod_rtos = col("previous_cod_rtos")
    rate_error = F.abs(rto_rate - try_divide(rto_count, order_count))
    in_range = order_value.between(MIN_ORDER_VALUE, MAX_ORDER_VALUE)
    return {
        "time_of_day": _check_if_not_null(
            time_of_day, order_date, check=time_of_day == day_part(hour(order_date))
        ),
        "discount": _check_if_not_null(
            cart_value,
            order_value,
            check=discount
            == greatest(cart_value.cast(WIDE_INTEGER) - order_value, lit(0)),
        ),
        "shipping": _check_if_not_null(
            shipping_fee,
            order_value,
            check=(shipping_fee == 0) | (order_value < FREE_SHIPPING_THRESHOLD),
        ),
        "order_value": _check_if_not_null(
            order_value, check=in_range & (order_value % ORDER_VALUE_STEP == 0)
        ),
        "first_order": _check_if_not_null(
            is_first_order, order_count, check=is_first_order == (order_count <= 1)
        ),
        "user_label": _check_if_not_null(
            user_label,
            is_first_order,
            check=user_label == when(is_first_order, NEW).otherwise(RETURNING),
        ),
        "cod_returns": _check_if_not_null(
            cod_rtos,
            rto_count,
            cod_orders,
            check=cod_rtos <= least(rto_count, cod_orders),
        ),
        "history_rate": _check_if_not_null(
            order_count,
            rto_rate,
            rto_count,
            check=(order_count > 0) & (rate_error <= HISTORY_RATE_TOLERANCE),
        ),
    }


def audit_order_fields(orders_df: DataFrame) -> DataFrame:
    """Return the checked, skipped and failed order counts and the lowest failing order ID for each rule."""
    rule_checks = _build_rule_checks()
    results_df = orders_df.select(
        "order_id", *(check.alias(rule) for rule, check in rule_checks.items())
    )
    return build_aggregate_report(
        results_df,
        (
            named_struct(
                rule_name=rule,
                checked=count(rule),
                skipped=count("*") - count(rule),
                failed=count_if(~col(rule)),
                first_failed_order_id=F.min(when(~col(rule), col("order_id"))),
            )
            for rule in rule_checks
        ),
    )


def compute_derived_fields(orders_df: DataFrame) -> DataFrame:
    """Recompute each order's derived fields for use in repairs. A field is null if one of its inputs is missing."""
    order_hour = hour("order_date")
    order_count = col("historical_orders")
    discount = try_subtract("cart_value", "order_value_inr")
    rto_rate_per_mille = rounded_quotient(
        col("historical_rto_count").cast(WIDE_INTEGER) * 1000,
        when(order_count > 0, order_count),
    )
    clipped_value = clip(col("order_value_inr"), MIN_ORDER_VALUE, MAX_ORDER_VALUE)
    cod_bounds = [
        col(name)
        for name in ("previous_cod_rtos", "previous_cod_orders", "historical_rto_count")
    ]
    return orders_df.select(
        "order_id",
        order_hour.alias("order_hour"),
        weekday("order_date").alias("order_dow"),
        day_part(order_hour).alias("time_of_day"),
        when(discount < 0, 0).otherwise(discount).alias("discount_amount"),
        (col("order_value_inr") >= FREE_SHIPPING_THRESHOLD).alias("ships_free"),
        (rto_rate_per_mille / 1000).alias("historical_rto_rate"),
        (order_count <= 1).alias("is_first_order"),
        user_stage().alias("new_vs_returning_user"),
        (
            rint(clipped_value / ORDER_VALUE_STEP).cast("bigint") * ORDER_VALUE_STEP
        ).alias("order_value_inr"),
        _check_if_not_null(*cod_bounds, check=least(*cod_bounds)).alias(
            "previous_cod_rtos"
        ),
    )


def find_field_violations(orders_df: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, listing the failures counted by ``audit_order_fields``."""
    violated_rules = array(
        *(when(~check, rule) for rule, check in _build_rule_checks().items())
    )
    return orders_df.select(
        "order_id", explode(violated_rules).alias("rule_name")
    ).dropna(subset="rule_name")
