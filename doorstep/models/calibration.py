"""Isotonic calibration: fit a monotonic mapping from raw model outputs to observed return rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from doorstep.functions.orders import is_labelled
from doorstep.sources.scratch import materialize


def fit_calibration(
    outcomes: DataFrame, input_col: str, output_col: str
) -> IsotonicRegressionModel | None:
    """Fit an exact isotonic regression of ``rto_status`` on ``input_col``, or return None if there are no rows.

    The fitted model adds ``output_col``. Equal inputs are first aggregated into one weighted point, so a frequent
    value cannot skew one range partition of the fit.
    """
    points = outcomes.groupBy(input_col).agg(
        avg(col("rto_status").cast("double")).alias("label"),
        count("*").cast("double").alias("weight"),
    )
    # Materialize because the estimator evaluates its input twice, which would rerun the upstream model.
    model = IsotonicRegression(
        featuresCol=input_col, weightCol="weight", predictionCol=output_col
    ).fit(materialize(points))
    return model if len(model.boundaries) else None


def identity_calibration(
    spark: SparkSession, output_col: str
) -> IsotonicRegressionModel:
    """Return a calibration model that leaves probabilities unchanged."""
    return fit_calibration(
        spark.range(2).selectExpr("double(id) as raw", "id = 1 as rto_status"),
        "raw",
        output_col,
    )


def calibrate_shadow_model(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each non-null shadow probability with its calibrated value, fitted on resolved orders."""
    shadow_scores = scores.select("order_id", "shadow_probability").filter(
        col("shadow_probability").isNotNull()
    )
    outcomes = orders.filter(is_labelled()).join(shadow_scores, "order_id")
    calibration = fit_calibration(
        outcomes, "shadow_probability", "calibrated_probability"
    )
    if calibration is None:
        return shadow_scores.withColumn(
            "calibrated_probability", lit(None).cast("double")
        )
    return calibration.transform(shadow_scores)
