"""Queries for evaluating and monitoring live and shadow model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.functions.bands import risk_band, score_and_band
from doorstep.models.calibration import calibrate_shadow_model
from doorstep.operators import score_monitoring, score_quality
from doorstep.operators.policies import with_live_scores
from doorstep.plans.inputs import scored_orders
from doorstep.sources.tables import BAND_CALENDAR, ORDERS, SCORES

_BY_MODEL = ["model"]


def _build_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = score_quality.get_external_predictions(
        ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir)
    )
    return score_quality.sweep_thresholds(predictions, _BY_MODEL)


def risk_scores_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the shadow model's probabilities to 0-100 scores and risk bands."""
    return SCORES.read(spark, data_dir).select(
        "order_id", *score_and_band(col("shadow_probability"))
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the shadow model's raw outputs against actual outcomes using isotonic regression."""
    return calibrate_shadow_model(
        ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir)
    )


def score_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC, average precision, precision, recall, F1 and Brier score for both models."""
    return score_quality.compute_quality_metrics(
        _build_threshold_sweep(spark, data_dir), _BY_MODEL
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve over all possible thresholds."""
    return score_quality.compute_precision_recall_curve(
        _build_threshold_sweep(spark, data_dir), _BY_MODEL
    )


def operating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold for each model that maximizes recall at a precision of at least 35%."""
    return score_quality.operating_threshold(
        _build_threshold_sweep(spark, data_dir), _BY_MODEL
    )


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted RTO rates in each of the live model's risk bands."""
    prediction_columns = {
        "probability": col("rto_prob"),
        "risk_band": risk_band(col("live_score")),
    }
    return score_quality.compute_band_calibration(
        scored_orders(spark, data_dir).withColumns(prediction_columns)
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's monthly drift metrics: mean score, RTO rate, ranking quality and shift in band mix."""
    return score_monitoring.compute_monthly_drift(scored_orders(spark, data_dir))


def false_positive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate (non-returned orders flagged as high risk) for each customer group."""
    return score_monitoring.audit_false_positives(scored_orders(spark, data_dir))


def seasonal_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored order a band using the thresholds in effect at order time, which are looser during sales."""
    orders = score_monitoring.with_band_period(
        ORDERS.read(spark, data_dir), BAND_CALENDAR.read(spark, data_dir)
    )
    return score_monitoring.compare_seasonal_bands(
        with_live_scores(orders, SCORES.read(spark, data_dir))
    )
