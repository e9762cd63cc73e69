"""Predicates and derived columns for orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from doorstep.functions.clock import LATE_NIGHT

COD, PREPAID = "CoD", "Prepaid"
NEW, RETURNING = "New", "Returning"


def is_cod() -> Column:
    return col("payment_method") == COD


def is_labelled() -> Column:
    """Return whether the delivery outcome is known."""
    return col("rto_status").isNotNull()


def in_spike_cohort() -> Column:
    """Match late-night CoD electronics orders from Tier 3 cities, a cohort with a known spike in returns."""
    return (
        is_cod()
        & (col("city_tier") == "Tier 3")
        & (col("item_category") == "Electronics")
        & (col("time_of_day") == LATE_NIGHT)
    )


def user_stage() -> Column:
    """Classify the user as New or Returning by ``historical_orders`` (includes the current order); null if unknown."""
    order_count = col("historical_orders")
    return when(order_count <= 1, NEW).when(order_count > 1, RETURNING)
