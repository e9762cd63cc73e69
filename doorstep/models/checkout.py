"""Models that use only features available at checkout: the request and the customer's profile."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, hour, lit

from doorstep.functions.clock import day_part
from doorstep.functions.columns import is_true
from doorstep.functions.orders import NEW, in_spike_cohort, is_cod, user_stage
from doorstep.functions.payloads import DELIVERED, RETURNED
from doorstep.models.features import FeatureSet
from doorstep.models.training import prepare_training_set
from doorstep.operators.customer_context import with_profiles
from doorstep.operators.rule_scores import LARGE_ORDER_THRESHOLD

# Amounts and counts are heavy-tailed, so they are log-scaled. Return rates are smoothed with a prior of one return
# in five orders, so that a single order cannot give an extreme rate, and are bounded to guard against bad counts.
CHECKOUT_FEATURES = FeatureSet(
    numeric={
        "log_order_value": "asinh(order_value_inr)",
        "log_tenure_days": "asinh(user_tenure_days)",
        "log_orders": "asinh(historical_orders)",
        "log_lifetime_value": "asinh(customer_lifetime_value)",
        "return_rate": "tanh(try_divide(historical_rto_count + 1D, historical_orders + 5D))",
        "cod_return_rate": "tanh(try_divide(previous_cod_rtos + 1D, previous_cod_orders + 5D))",
        "in_spike_cohort": "in_spike_cohort",
        "large_first_cod_order": "large_first_cod_order",
    },
    categorical=(
        "city_tier",
        "item_category",
        "payment_method",
        "time_of_day",
        "new_vs_returning_user",
    ),
)

# The feedback model also uses the risk score and intervention logged in production.
FEEDBACK_FEATURES = FeatureSet(
    numeric={
        **CHECKOUT_FEATURES.numeric,
        "logged_log_odds": "ln((risk_score + 0.5D) / (100.5D - risk_score))",
    },
    categorical=(*CHECKOUT_FEATURES.categorical, "intervention_type"),
)

# L2 penalty relative to the summed log-loss, so its effect shrinks as the training set grows.
RIDGE_PENALTY = 10.0


def _with_derived_inputs(checkouts: DataFrame, timestamp_col: str) -> DataFrame:
    enriched = checkouts.withColumns(
        {
            "time_of_day": day_part(hour(timestamp_col)),
            "new_vs_returning_user": user_stage(),
        }
    )
    is_large_first_cod = (
        is_cod()
        & (col("new_vs_returning_user") == NEW)
        & (col("order_value_inr") > LARGE_ORDER_THRESHOLD)
    )
    interactions = {
        "in_spike_cohort": is_true(in_spike_cohort()),
        "large_first_cod_order": is_true(is_large_first_cod),
    }
    return enriched.withColumns(interactions)


def order_inputs(orders: DataFrame) -> DataFrame:
    """Add checkout-time features to historical orders, using the same logic as for live requests."""
    return _with_derived_inputs(orders, "order_date")


def request_inputs(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add model inputs to checkout requests, using the default payment method as a proxy for the final one."""
    checkouts = with_profiles(requests, profiles).withColumnRenamed(
        "default_payment_method", "payment_method"
    )
    return _with_derived_inputs(checkouts, "requested_at")


def feedback_examples(
    scoring_log: DataFrame, requests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return scored checkouts with a known delivery outcome, labelled with that outcome as ``rto_status``."""
    resolved = scoring_log.filter(
        col("outcome").isin(DELIVERED, RETURNED) & col("risk_score").isNotNull()
    ).select(
        "order_session_id",
        "risk_score",
        "intervention_type",
        (col("outcome") == RETURNED).alias("rto_status"),
    )
    return request_inputs(requests, profiles).join(resolved, "order_session_id")


def fit_checkout_model(
    labelled: DataFrame, features: FeatureSet, key: str
) -> PipelineModel:
    """Fit a ridge logistic regression. Classes are not reweighted, so the probabilities need no calibration.

    One all-zero example per class acts as a prior, so that checkouts can be scored on a cold start.
    """
    training = prepare_training_set(labelled, features, key)
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(training.encoder.inputs)))
    prior = labelled.sparkSession.range(0, 2, 1, 1).select(
        zero_vector, col("id").cast("double")
    )
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY / (training.size + 2), standardization=False
    )
    return PipelineModel(
        [*training.encoder.stages(), estimator.fit(training.examples.union(prior))]
    )


def score_checkouts(model: PipelineModel, checkouts: DataFrame) -> DataFrame:
    """Add the model's predicted ``rto_probability`` to each checkout."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(checkouts).select(
        *checkouts.columns, probability.alias("rto_probability")
    )
