"""Production monitoring for the live model. The input is the output of ``policies.with_live_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    least,
    ln,
    min_by,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from doorstep.functions.bands import BANDS, MEDIUM_MAX, risk_band
from doorstep.functions.columns import explode_records, named_struct, sum_or_zero, total
from doorstep.functions.orders import is_labelled
from doorstep.operators.actions import meets_cutoff
from doorstep.operators.ordered import compute_upper_quartile
from doorstep.operators.score_quality import roc_auc, sweep_thresholds
from doorstep.operators.skew import lookup_summary
from doorstep.sources.scratch import materialize

FAIRNESS_DIMENSIONS = (
    "city_tier",
    "new_vs_returning_user",
    "device_os",
    "model_version",
)

# Pseudocount added to every band so that the logarithm stays finite for empty bands.
BAND_SMOOTHING = 0.5


def compute_monthly_drift(scored_df: DataFrame) -> DataFrame:
    """Return monthly mean score, RTO rate, ROC-AUC and risk band population stability index (PSI) vs. the first month."""
    predictions_df = scored_df.filter(col("order_date").isNotNull()).select(
        trunc("order_date", "month").alias("order_month"),
        col("live_score").alias("probability"),
        "rto_status",
    )
    sweep_df = sweep_thresholds(predictions_df, ["order_month"]).withColumn(
        "risk_band", risk_band(col("probability"))
    )
    order_count = col("orders")
    smoothed_total = F.sum(order_count) + BAND_SMOOTHING * len(BANDS)
    band_counts = (
        sum_or_zero(when(col("risk_band") == band, order_count)) for band in BANDS
    )
    monthly_df = sweep_df.groupBy("order_month").agg(
        F.sum(order_count).alias("orders"),
        (F.sum(order_count * col("probability")) / F.sum(order_count)).alias(
            "mean_score"
        ),
        try_divide(F.sum("rtos"), F.sum("rtos") + F.sum("goods")).alias("rto_rate"),
        roc_auc().alias("roc_auc"),
        array(
            *((count + BAND_SMOOTHING) / smoothed_total for count in band_counts)
        ).alias("mix"),
    )
    current_dist = col("mix")
    baseline_dist = col("first_mix")
    psi = total(
        (current_dist[i] - baseline_dist[i]) * ln(current_dist[i] / baseline_dist[i])
        for i in range(len(BANDS))
    )
    with_baseline_df = monthly_df.withColumn(
        "first_mix", monthly_df.agg(min_by("mix", "order_month")).scalar()
    )
    return with_baseline_df.withColumn("band_psi", psi).drop("mix", "first_mix")


def audit_false_positives(scored_df: DataFrame) -> DataFrame:
    """Return the false positive rate of the high-risk flag per customer group, and its ratio to the overall rate."""
    labelled_df = scored_df.filter(is_labelled())
    is_high_ltv = meets_cutoff(
        col("customer_lifetime_value"),
        compute_upper_quartile(labelled_df, "customer_lifetime_value"),
    )
    dimensions = (*FAIRNESS_DIMENSIONS, "ltv_group")
    is_negative = ~col("rto_status")
    count_exprs = {
        "orders": F.count("*"),
        "good_orders": count_if(is_negative),
        "false_positives": count_if(is_negative & (col("live_score") > MEDIUM_MAX)),
    }
    grouped = labelled_df.withColumn(
        "ltv_group", when(is_high_ltv, "top_quartile").otherwise("rest")
    ).groupBy(*dimensions)
    counts_df = materialize(
        grouped.agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    false_positive_rate = try_divide(F.sum("false_positives"), F.sum("good_orders"))
    return (
        counts_df.select(
            explode_records(
                named_struct(dimension=name, dimension_value=col(name))
                for name in dimensions
            ),
            *count_exprs,
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            false_positive_rate.alias("false_positive_rate"),
        )
        .withColumn(
            "rate_ratio",
            try_divide(
                "false_positive_rate", counts_df.agg(false_positive_rate).scalar()
            ),
        )
    )


def _group_periods_by_day(calendar_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Collect the periods that overlap each day in the orders' date range, highest precedence first.

    This turns the range join into an equi-join with one row per join key, so overlapping periods cannot duplicate orders.
    """
    date_range = orders_df.agg(
        named_struct(first=F.min("order_date"), last=F.max("order_date"))
    ).scalar()
    first_day = greatest("valid_from", "span.first").cast("date")
    last_day = least("valid_to", "span.last").cast("date")
    period = struct(
        "valid_from", "period_id", "valid_to", "low_max", "medium_max", "high_max"
    )
    days = when(
        col("span.first").isNotNull() & (first_day <= last_day),
        sequence(first_day, last_day),
    )
    return (
        calendar_df.withColumn("span", date_range)
        .select(explode(days).alias("order_day"), period.alias("period"))
        .groupBy("order_day")
        .agg(sort_array(collect_list("period"), asc=False).alias("periods"))
    )


def with_band_period(orders_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the calendar ``period`` active at order time, resolving overlaps by latest start, then highest ID."""
    order_date = col("order_date")
    keyed_df = orders_df.withColumn("order_day", order_date.cast("date"))
    joined_df = lookup_summary(
        keyed_df,
        _group_periods_by_day(calendar_df, orders_df),
        "order_day",
        spread_by="order_id",
    )
    active_periods = F.filter(
        "periods",
        lambda period: (period.valid_from <= order_date)
        & (period.valid_to.isNull() | (period.valid_to > order_date)),
    )
    return joined_df.select(*orders_df.columns, get(active_periods, 0).alias("period"))


def compare_seasonal_bands(scored_df: DataFrame) -> DataFrame:
    """Return each order's risk band under standard and seasonal cutoffs. Expects the output of ``with_band_period``."""
    score = col("live_score")
    period = col("period")
    seasonal_band = risk_band(
        score, (period.low_max, period.medium_max, period.high_max)
    )
    return scored_df.select(
        "order_id",
        period.period_id.alias("period_id"),
        risk_band(score).alias("standard_band"),
        when(period.isNotNull(), seasonal_band)
        .otherwise(risk_band(score))
        .alias("seasonal_band"),
    )
