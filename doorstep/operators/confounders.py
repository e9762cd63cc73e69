"""Check whether couriers, geography, season or self-selection confound the effect of cash on delivery on returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from doorstep.functions.columns import (
    explode_records,
    clip,
    first_match,
    named_struct,
    sum_or_zero,
)
from doorstep.functions.orders import COD, PREPAID, is_cod, is_labelled
from doorstep.operators.skew import lookup_summary
from doorstep.operators.summaries import build_aggregate_report

# Assumed COD share of orders: a base share per tier, adjusted by category and clipped to the limits.
COD_SHARE_BY_TIER = {"Tier 1": 0.35, "Tier 2": 0.55, "Tier 3": 0.72}
HIGH_VALUE_CATEGORIES = ("Electronics", "Mobiles", "Appliances")
BIG_TICKET_SHIFT = 0.05
OTHER_CATEGORY_SHIFT = -0.03
COD_SHARE_LIMITS = (0.05, 0.95)


def compute_pincode_excess_returns(orders: DataFrame) -> DataFrame:
    """Compare each pincode's observed returns with those expected from its payment method, tier and category mix."""
    labelled = orders.filter(is_labelled()).withColumn(
        "mix", struct("payment_method", "city_tier", "item_category")
    )
    mix_rates = labelled.groupBy("mix").agg(
        (count_if("rto_status") / count("*")).alias("mix_rate")
    )
    joined = lookup_summary(
        labelled.filter(col("pincode").isNotNull()),
        mix_rates,
        "mix",
        spread_by="order_id",
    )
    rate = col("mix_rate")
    rto_count = count_if("rto_status")
    return joined.groupBy("pincode").agg(
        count("*").alias("labelled_orders"),
        rto_count.alias("rto_count"),
        F.sum(rate).alias("expected_rtos"),
        try_divide(rto_count, F.sum(rate)).alias("rto_ratio"),
        try_divide(rto_count - F.sum(rate), sqrt(F.sum(rate * (1 - rate)))).alias(
            "z_score"
        ),
    )


def compute_adjusted_cod_gap(orders: DataFrame) -> DataFrame:
    """Compute the return rate difference between COD and prepaid orders within strata that contain both.

    Each output row controls for one attribute and weights its strata by order count.
    """
    controls = {
        "nothing": lit("all"),
        "city_tier": col("city_tier"),
        "pincode": col("pincode"),
        "month": year("order_date") * 100 + month("order_date"),
        "user_id": col("user_id"),
    }
    stratum_keys = (
        named_struct(held_constant=name, stratum=value.cast("string"))
        for name, value in controls.items()
    )
    rto_flag = col("rto_status").cast("int")
    strata = (
        orders.filter(is_labelled() & col("payment_method").isin(COD, PREPAID))
        .select(explode_records(stratum_keys), "payment_method", "rto_status")
        .filter(col("stratum").isNotNull())
        .groupBy("held_constant", "stratum")
        .agg(
            count("*").alias("size"),
            avg(when(is_cod(), rto_flag)).alias("cod_rate"),
            avg(when(~is_cod(), rto_flag)).alias("prepaid_rate"),
        )
        .dropna(subset=["cod_rate", "prepaid_rate"])
    )

    def pool_strata(name: str) -> Column:
        weight = when(col("held_constant") == name, col("size"))
        return named_struct(
            held_constant=name,
            strata=count(weight),
            orders=sum_or_zero(weight),
            cod_rate=F.sum(weight * col("cod_rate")) / F.sum(weight),
            prepaid_rate=F.sum(weight * col("prepaid_rate")) / F.sum(weight),
        )

    report = build_aggregate_report(strata, map(pool_strata, controls))
    return report.withColumn("rate_gap", col("cod_rate") - col("prepaid_rate"))


def compare_cod_shares(orders: DataFrame) -> DataFrame:
    """Compare the assumed and observed COD share for each city tier and item category."""
    base_share = first_match(
        (col("city_tier") == tier, share) for tier, share in COD_SHARE_BY_TIER.items()
    )
    is_high_value = col("item_category").isin(*HIGH_VALUE_CATEGORIES)
    assumed = clip(
        base_share
        + when(is_high_value, BIG_TICKET_SHIFT).otherwise(OTHER_CATEGORY_SHIFT),
        *COD_SHARE_LIMITS,
    )
    actual = count_if(is_cod()) / count("*")
    return (
        orders.filter(col("payment_method").isin(COD, PREPAID))
        .groupBy("city_tier", "item_category")
        .agg(
            count("*").alias("orders"),
            count_if(is_cod()).alias("cod_orders"),
            assumed.alias("assumed_cod_share"),
            actual.alias("actual_cod_share"),
            (actual / assumed).alias("actual_to_assumed"),
        )
    )
