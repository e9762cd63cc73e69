"""Reports on return-to-origin (RTO) rates, trends and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import cohorts, confounders, trends
from doorstep.sources.tables import ORDERS


def top_risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cohorts by RTO rate among those with at least 1,000 orders."""
    return cohorts.top_risk_cohorts(ORDERS.read(spark, data_dir))


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RTO rate, its lower bound, mean order value and loss for every cohort, regardless of size."""
    return cohorts.compute_cohort_stats(ORDERS.read(spark, data_dir))


def cohort_risk_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RTO rate, lift and loss for every combination of payment method, tier, category and time of day."""
    return cohorts.build_cohort_drilldown(ORDERS.read(spark, data_dir))


def rto_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RTO losses in INR overall, by payment method and by city tier."""
    return cohorts.build_loss_report(ORDERS.read(spark, data_dir))


def base_rto_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RTO rate overall and for cash-on-delivery (COD), prepaid and spike-cohort orders."""
    return cohorts.compute_base_rates(ORDERS.read(spark, data_dir))


def rolling_rto_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's daily RTO rate, rolling rate over the last seven days with orders, and rolling rate change."""
    return trends.compute_rolling_rate_by_trading_day(ORDERS.read(spark, data_dir))


def rolling_rto_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's rolling RTO rate over seven calendar days, including rows for days without orders."""
    return trends.compute_rolling_rate_by_calendar_day(ORDERS.read(spark, data_dir))


def rto_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a tier's rolling RTO rate rose by more than three percentage points."""
    return trends.detect_rate_spikes(ORDERS.read(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute COD share and RTO rate by weekday and hour."""
    return trends.compute_weekday_hour_profile(ORDERS.read(spark, data_dir))


def pincode_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pincode's returns with those expected from its order mix; an excess suggests courier issues."""
    return confounders.compute_pincode_excess_returns(ORDERS.read(spark, data_dir))


def cod_gap_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RTO rate gap between COD and prepaid orders, controlling for tier, pincode, month or customer."""
    return confounders.compute_adjusted_cod_gap(ORDERS.read(spark, data_dir))


def cod_propensity_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assumed and observed COD share by tier and category."""
    return confounders.compare_cod_shares(ORDERS.read(spark, data_dir))
