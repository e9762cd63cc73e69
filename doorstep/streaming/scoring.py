"""Streaming model scoring for checkout requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from doorstep.functions.bands import score_and_band
from doorstep.functions.clock import timestamp_ntz_literal
from doorstep.functions.orders import is_labelled
from doorstep.models import checkout
from doorstep.operators.skew import broadcast_if_small
from doorstep.sources.scratch import held
from doorstep.sources.versioned import VersionedModel
from doorstep.streaming.job import StreamJob, build_update_writer


class CheckoutScoringJob(StreamJob):
    """Enriches each request with the customer's profile, scores it with the saved model and upserts the result."""

    def __init__(self, spark: SparkSession, folder: str, profiles: DataFrame) -> None:
        super().__init__(spark, folder)
        self.profiles = profiles
        self.model = VersionedModel(spark, f"{self.folder}/model")
        self.scores = self._table("scores", "order_session_id")

    def train_once(self, orders: DataFrame, before: datetime) -> None:
        """Fit and save a model on labelled orders placed earlier than ``before``.

        Training is skipped if a saved model exists, so scores stay stable across restarts.
        """
        if not self.model.exists():
            training_df = checkout.order_inputs(
                orders.filter(
                    is_labelled() & (col("order_date") < timestamp_ntz_literal(before))
                )
            )
            self.model.replace(
                checkout.fit_checkout_model(
                    training_df, checkout.CHECKOUT_FEATURES, key="order_id"
                )
            )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        model = self.model.read()
        probability = col("rto_probability")

        def score_batch(requests: DataFrame) -> None:
            with held(requests):
                scored_df = checkout.score_checkouts(
                    model, checkout.request_inputs(requests, self.profiles_of(requests))
                )
                self.scores.upsert(
                    scored_df.select(
                        "order_session_id", probability, *score_and_band(probability)
                    )
                )

        return build_update_writer(source, score_batch)

    def read(self) -> DataFrame:
        return self.scores.read()

    def profiles_of(self, requests: DataFrame) -> DataFrame:
        """Return the profiles of users in ``requests``, filtering with a semi join to avoid shuffling the rest."""
        return self.profiles.join(
            broadcast_if_small(requests.select("user_id").distinct()),
            "user_id",
            "left_semi",
        )
