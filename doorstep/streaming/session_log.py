"""Incremental updates to the session log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.functions.columns import sum_or_zero
from doorstep.operators.sessions import get_session_refunds, summarize_sessions
from doorstep.streaming.job import StatefulJob, build_update_writer


class LiveSessionLog(StatefulJob):
    """Upserts sessions into the session log. Each micro-batch reads and writes only the affected sessions.

    The table has all columns of ``sessions.build_session_log``, so reports and experiment analysis can use it without
    rereading the events. The state holds one row per session, plus the refund IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = self._table("sessions", "order_session_id")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        # A streaming query cannot join two aggregates, so union the refunds in as extra rows and aggregate once.
        events_with_refunds = source.unionByName(
            get_session_refunds(source), allowMissingColumns=True
        )
        sessions_df = summarize_sessions(
            events_with_refunds, sum_or_zero("refund_amount_inr").alias("refunded_inr")
        )
        return build_update_writer(sessions_df, self.sessions.upsert)

    def read(self) -> DataFrame:
        return self.sessions.read()
