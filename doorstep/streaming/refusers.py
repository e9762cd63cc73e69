"""The manual-review queue of customers who repeatedly refuse deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.operators.refusals import get_reported_refusals, build_review_queue
from doorstep.operators.skew import broadcast_if_small
from doorstep.sources.scratch import held, materialize_as_parquet
from doorstep.streaming.job import StatefulJob, build_update_writer


class RefusalReviewQueueJob(StatefulJob):
    """Tracks each session's latest outcome and recomputes queue rows only for users affected by a micro-batch.

    A correction affects both the session's current and previous user. A user removed from the queue gets a
    tombstone row of nulls.
    """

    def __init__(self, spark: SparkSession, folder: str, reasons: DataFrame) -> None:
        super().__init__(spark, folder)
        self.reasons = reasons
        self.refusals = self._table("refusals", "order_session_id")
        self.queue = self._table("queue", "user_id")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return build_update_writer(
            get_reported_refusals(source, self.reasons), self._apply
        )

    def read(self) -> DataFrame:
        return self.queue.read().dropna(subset="refusals")

    def _apply(self, updates_df: DataFrame) -> None:
        updates_df = materialize_as_parquet(updates_df, "changed-refusals")
        existing_df = (
            self.refusals.read() if self.refusals.exists() else updates_df.limit(0)
        )
        updated_sessions = broadcast_if_small(updates_df.select("order_session_id"))
        previous_df = existing_df.join(
            updated_sessions, "order_session_id", "left_semi"
        )
        with held(
            updates_df.unionByName(previous_df).select("user_id").dropna().distinct()
        ) as affected_users:
            user_history_df = existing_df.join(
                broadcast_if_small(affected_users), "user_id", "left_semi"
            )
            merged_df = user_history_df.join(
                updated_sessions, "order_session_id", "left_anti"
            ).unionByName(updates_df)
            # Write the queue first: after the refusals upsert, a retried batch could not find the previous users.
            self.queue.upsert(
                affected_users.join(build_review_queue(merged_df), "user_id", "left")
            )
        self.refusals.upsert(updates_df)
