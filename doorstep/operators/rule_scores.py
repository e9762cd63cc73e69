"""Rule-based RTO probabilities, used as a fallback for a trained model or as a baseline for auditing one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, hour, lit, when

from doorstep.functions.clock import LATE_NIGHT
from doorstep.functions.columns import clip, is_true, total
from doorstep.functions.orders import in_spike_cohort, is_cod

# Heuristic model: weights of the six risk indicators, and the output probability range.
HEURISTIC_WEIGHTS = {
    "cod": 0.30,
    "tier_3": 0.20,
    "electronics_or_mobiles": 0.15,
    "last_two_hours": 0.15,
    "first_order": 0.10,
    "past_return_rate": 0.10,
}
HEURISTIC_RANGE = (0.01, 0.9)

# Logit model: intercept, risk indicator weights, and the output probability range.
LOGIT_INTERCEPT = -2.6
LOGIT_WEIGHTS = {
    "cod": 0.55,
    "not_cod": -0.35,
    "tier_1": -0.25,
    "tier_2": 0.05,
    "tier_3": 0.45,
    "electronics": 0.30,
    "mobiles": 0.20,
    "fashion": 0.10,
    "late_night": 0.35,
    "first_order": 0.30,
    "not_first_order": -0.10,
    "past_return_rate_above_mean": 2.2,
    "extra_delivery_attempts": 0.15,
    "small_seller": 0.20,
    "spike_cohort": 1.55,
    "large_first_cod_order": 0.65,
}
# Clipped linear terms of the logit, per column: (center, units per point of log-odds, min effect, max effect).
LOGIT_RAMPS = {
    "delivery_distance_km": (10, 40, -0.2, 0.4),
    "order_value_inr": (3000, 15000, -0.15, 0.5),
    "historical_orders": (0, -25, -0.5, 0.0),
}
LARGE_ORDER_THRESHOLD = 5000
LOGIT_RANGE = (0.01, 0.92)


def _build_risk_indicators(orders_df: DataFrame) -> dict[str, Column]:
    tier = col("city_tier")
    category = col("item_category")
    historical_rto_rate = col("historical_rto_rate")
    is_cod_order = is_true(is_cod())
    is_first_order = is_true(col("is_first_order"))
    return {
        "cod": is_cod_order,
        "not_cod": ~is_cod_order,
        "tier_1": tier == "Tier 1",
        "tier_2": tier == "Tier 2",
        "tier_3": tier == "Tier 3",
        "electronics": category == "Electronics",
        "mobiles": category == "Mobiles",
        "fashion": category == "Fashion",
        "electronics_or_mobiles": category.isin("Electronics", "Mobiles"),
        "late_night": col("time_of_day") == LATE_NIGHT,
        "last_two_hours": hour("order_date") >= 22,
        "first_order": is_first_order,
        "not_first_order": ~is_first_order,
        "past_return_rate": historical_rto_rate,
        "past_return_rate_above_mean": historical_rto_rate
        - orders_df.agg(avg(historical_rto_rate)).scalar(),
        "extra_delivery_attempts": col("delivery_attempts") - 1.0,
        "small_seller": col("seller_type") == "Local_SmallSeller",
        "spike_cohort": in_spike_cohort(),
        "large_first_cod_order": is_cod_order
        & is_first_order
        & (col("order_value_inr") > LARGE_ORDER_THRESHOLD),
    }


def _coalesce_to_zero(column: Column) -> Column:
    return coalesce(column.cast("double"), lit(0.0))


def _sum_weighted_indicators(orders_df: DataFrame, weights: dict[str, float]) -> Column:
    """Return the weighted sum of the indicators named in ``weights``, treating nulls as zero."""
    indicators = _build_risk_indicators(orders_df)
    return total(
        _coalesce_to_zero(indicators[name]) * weight for name, weight in weights.items()
    )


def with_heuristic_risk(orders_df: DataFrame) -> DataFrame:
    """Add ``raw_score`` and ``rto_prob``, the score normalized by its global maximum and clipped to ``HEURISTIC_RANGE``."""
    scored_df = orders_df.withColumn(
        "raw_score", _sum_weighted_indicators(orders_df, HEURISTIC_WEIGHTS)
    )
    max_score = scored_df.agg(when(F.max("raw_score") > 0, F.max("raw_score"))).scalar()
    return scored_df.withColumn(
        "rto_prob",
        clip(_coalesce_to_zero(col("raw_score") / max_score), *HEURISTIC_RANGE),
    )


def with_rule_logit_risk(orders_df: DataFrame) -> DataFrame:
    """Add the rule-based log-odds as ``logit`` and the probability, clipped to ``LOGIT_RANGE``, as ``rto_prob``."""
    linear_terms = total(
        _coalesce_to_zero(
            clip((col(name).cast("double") - center) / scale, min_effect, max_effect)
        )
        for name, (center, scale, min_effect, max_effect) in LOGIT_RAMPS.items()
    )
    scored_df = orders_df.withColumn(
        "logit",
        LOGIT_INTERCEPT
        + _sum_weighted_indicators(orders_df, LOGIT_WEIGHTS)
        + linear_terms,
    )
    return scored_df.withColumn(
        "rto_prob", clip(1 / (1 + exp(-col("logit"))), *LOGIT_RANGE)
    )
