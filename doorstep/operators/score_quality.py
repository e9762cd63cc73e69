"""Exact ranking, classification and calibration metrics for predicted probabilities.

The input has one row per prediction, with a ``probability``, the ``rto_status`` label and any columns that identify
the model. Predictions are first aggregated by distinct probability, with no binning or sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    try_divide,
    when,
)

from doorstep.functions.columns import explode_records, named_struct, sum_or_zero
from doorstep.functions.orders import is_labelled
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Minimum share of the orders flagged for checkout friction that must be actual RTOs.
MIN_PRECISION = 0.35


def get_external_predictions(orders_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return the ``live`` and ``shadow`` model predictions for labelled orders."""
    model_predictions = [
        named_struct(model="live", probability=col("live_score") / 100),
        named_struct(model="shadow", probability=col("shadow_probability")),
    ]
    labelled_df = orders_df.filter(is_labelled()).join(scores_df, "order_id")
    return labelled_df.select(explode_records(model_predictions), "rto_status").dropna(
        subset="probability"
    )


def sweep_thresholds(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative label counts per group, using each distinct probability as a threshold.

    Each row counts the ``orders``, positives (``rtos``) and negatives (``goods``) at its probability. For both
    classes, ``running_`` columns hold the count at or above that probability and ``total_`` columns the group total.
    """
    counts_df = predictions_df.groupBy(*group_cols, "probability").agg(
        count("*").alias("orders"),
        count_if("rto_status").alias("rtos"),
        count_if(~col("rto_status")).alias("goods"),
    )
    return with_running_totals(
        materialize(counts_df), group_cols, [desc("probability")], ["rtos", "goods"]
    )


def _divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _flagged_count() -> Column:
    return col("running_rtos") + col("running_goods")


def roc_auc() -> Column:
    """Aggregate a threshold sweep to ROC-AUC: the share of correctly ranked positive/negative pairs, with ties as half."""
    positives_above = col("running_rtos") - col("rtos") / 2
    return try_divide(
        F.sum(col("goods") * positives_above),
        F.sum("rtos").cast("double") * F.sum("goods"),
    )


def compute_quality_metrics(
    sweep_df: DataFrame, group_cols: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ROC-AUC, average precision and Brier score, plus precision, recall and F1 for ``probability >= threshold``."""
    probability = col("probability")
    positives = col("rtos")
    negatives = col("goods")
    true_positives = sum_or_zero(when(probability >= threshold, positives))
    predicted_positives = sum_or_zero(
        when(probability >= threshold, positives + negatives)
    )
    squared_error = positives * (1 - probability) ** 2 + negatives * probability**2
    return sweep_df.groupBy(*group_cols).agg(
        F.sum(positives + negatives).alias("orders"),
        F.sum(positives).alias("rto_count"),
        roc_auc().alias("roc_auc"),
        try_divide(
            F.sum(positives * _divide_or_zero("running_rtos", _flagged_count())),
            F.sum(positives),
        ).alias("pr_auc"),
        _divide_or_zero(true_positives, predicted_positives).alias("precision"),
        _divide_or_zero(true_positives, F.sum(positives)).alias("recall"),
        _divide_or_zero(
            2 * true_positives, predicted_positives + F.sum(positives)
        ).alias("f1"),
        try_divide(F.sum(squared_error), F.sum(positives + negatives)).alias(
            "brier_score"
        ),
    )


def compute_precision_recall_curve(
    sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return precision, recall and false positive rate at every distinct threshold."""
    return sweep_df.select(
        *group_cols,
        col("probability").alias("threshold"),
        _flagged_count().alias("flagged_orders"),
        col("running_rtos").alias("flagged_rtos"),
        _divide_or_zero("running_rtos", _flagged_count()).alias("precision"),
        _divide_or_zero("running_rtos", "total_rtos").alias("recall"),
        _divide_or_zero("running_goods", "total_goods").alias("false_positive_rate"),
    )


def operating_threshold(
    sweep_df: DataFrame, group_cols: Sequence[str], min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Select the threshold that maximizes recall subject to ``min_precision``, or the default if none qualifies.

    Recall never increases with the threshold, so this is the lowest threshold that meets ``min_precision``.
    """
    candidate_threshold = when(col("precision") >= min_precision, col("threshold"))
    return (
        compute_precision_recall_curve(sweep_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            coalesce(F.min(candidate_threshold), lit(DEFAULT_THRESHOLD)).alias(
                "threshold"
            ),
            min_by("precision", candidate_threshold).alias("precision"),
            min_by("recall", candidate_threshold).alias("recall"),
            F.min(candidate_threshold).isNotNull().alias("floor_reached"),
        )
    )


def compute_band_calibration(predictions_df: DataFrame) -> DataFrame:
    """Return the actual and mean predicted RTO rate per ``risk_band`` for labelled predictions."""
    return (
        predictions_df.filter(is_labelled())
        .groupBy("risk_band")
        .agg(
            count("*").alias("orders"),
            count_if("rto_status").alias("rto_count"),
            (count_if("rto_status") / count("*")).alias("actual_rto_rate"),
            avg("probability").alias("mean_predicted_rate"),
        )
    )
