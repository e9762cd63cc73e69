"""Tests for the computational cost of model calibration."""

from pyspark.sql.functions import col, udf

from doorstep.models.calibration import fit_calibration


def test_calibration_scores_each_order_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def predict(order_id):
        call_count.add(1)
        return order_id / 100

    outcomes_df = spark.range(100).select(
        predict("id").alias("raw"), (col("id") >= 60).alias("rto_status")
    )
    calibration = fit_calibration(outcomes_df, "raw", "calibrated")
    assert (calibration.predict(0.2), calibration.predict(0.8), call_count.value) == (
        0,
        1,
        100,
    )
