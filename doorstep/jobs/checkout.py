"""Jobs that publish checkout decisions and retrain the checkout model on observed outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.functions.clock import timestamp_ntz_literal
from doorstep.models.checkout import (
    FEEDBACK_FEATURES,
    feedback_examples,
    fit_checkout_model,
    score_checkouts,
)
from doorstep.operators.checkout_rules import assign_interventions
from doorstep.operators.sessions import build_session_log
from doorstep.sources.scratch import materialize
from doorstep.sources.versioned import publish_table


def publish_decisions(
    requests: DataFrame, events: DataFrame, profiles: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Publish all ``decisions``, plus a ``manual_review`` table of restricted checkouts with their user IDs."""
    decisions = publish_table(
        assign_interventions(requests, events, profiles), f"{folder}/decisions"
    )
    customers = requests.select("order_session_id", "user_id", "requested_at")
    restricted = decisions.filter("needs_review").join(customers, "order_session_id")
    return {
        "decisions": decisions,
        "manual_review": publish_table(restricted, f"{folder}/manual_review"),
    }


def retrain_on_outcomes(
    events: DataFrame, requests: DataFrame, profiles: DataFrame, test_start: datetime
) -> DataFrame:
    """Train on checkouts before ``test_start`` and return the logged and retrained probabilities for the test set."""
    examples = materialize(
        feedback_examples(build_session_log(events), requests, profiles)
    )
    in_test_set = col("requested_at") >= timestamp_ntz_literal(test_start)
    model = fit_checkout_model(
        examples.filter(~in_test_set), FEEDBACK_FEATURES, key="order_session_id"
    )
    return score_checkouts(model, examples.filter(in_test_set)).select(
        "order_session_id",
        col("rto_status").cast("int").alias("actual_rto"),
        (col("risk_score") / 100).alias("logged_probability"),
        col("rto_probability").alias("retrained_probability"),
    )
