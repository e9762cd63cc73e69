"""Check that logistic regression converges in a few passes on large datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, when

from doorstep.models import logistic
from doorstep.models.logistic import (
    INVERSE_REGULARIZATION,
    LogisticRiskModel,
    compute_class_weights,
)
from doorstep.models.training import prepare_training_set
from tests.test_large_fits import FEATURES, generate_synthetic_orders


def assert_optimal(model, training_set):
    """Assert that the gradient is approximately zero, which implies a minimum because the objective is convex."""
    examples = training_set.examples.select(
        vector_to_array(col("features")).alias("inputs"), "label"
    ).toArrow()
    inputs = np.stack(examples["inputs"].to_numpy())
    labels = examples["label"].to_numpy()
    weights = np.where(
        labels == 1, *compute_class_weights(training_set.returned, training_set.kept)
    )
    probabilities = np.exp(
        -np.logaddexp(0, -(inputs @ model.coefficients + model.intercept))
    )
    residuals = INVERSE_REGULARIZATION * weights * (probabilities - labels)
    assert np.append(
        residuals @ inputs + model.coefficients, residuals.sum()
    ) == pytest.approx(0, abs=1e-5)


def test_large_fit_converges_in_few_passes(spark, monkeypatch):
    training_set = prepare_training_set(
        generate_synthetic_orders(spark, 260_000), FEATURES
    )
    sc = spark.sparkContext
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("held every row as a vector")
    )
    job_ids_before = set(sc.statusTracker().getJobIdsForGroup())
    model = LogisticRiskModel.fit(training_set)
    assert 0 < len(set(sc.statusTracker().getJobIdsForGroup()) - job_ids_before) <= 8
    assert_optimal(model, training_set)
    assert model.coefficients[training_set.encoder.names.index("fee")] == 0


def test_packed_fit_converges_with_separable_labels_and_outlier(spark, monkeypatch):
    amount = when(col("order_id") == "O5", 10**9).otherwise(col("amount"))
    orders_df = generate_synthetic_orders(spark, 3_000).withColumns(
        {"rto_status": col("visits") > 7, "amount": amount}
    )
    training_set = prepare_training_set(orders_df, FEATURES)
    monkeypatch.setattr(logistic, "MAX_ROWS_UNPACKED", 0)
    assert_optimal(LogisticRiskModel.fit(training_set), training_set)
