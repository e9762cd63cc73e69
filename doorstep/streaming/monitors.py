"""Streaming guardrail metrics. Each daily or hourly window is written once it has events and updated as more arrive.

Only previously unseen records are added to a window's running counts, so the cost of a micro-batch does not depend on
how many events the window already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.experiment.design import DEFAULT_DESIGN, ExperimentDesign
from doorstep.experiment.guardrails import daily_abandonment, session_end_markers
from doorstep.operators.telemetry import compute_hourly_latency, timed_calls
from doorstep.streaming.job import StatefulJob, build_update_writer


class AbandonmentStop(StatefulJob):
    """Tracks daily abandonment in both experiment arms and flags when the experiment should stop."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        design: ExperimentDesign = DEFAULT_DESIGN,
    ) -> None:
        super().__init__(spark, folder)
        self.design = design
        self.figures = self._table("figures", "event_day")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return build_update_writer(
            daily_abandonment(session_end_markers(source), self.design),
            self.figures.upsert,
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class LatencyWatch(StatefulJob):
    """Tracks hourly scoring latency against the latency budget."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.figures = self._table("figures", "hour_start")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return build_update_writer(
            compute_hourly_latency(timed_calls(source)), self.figures.upsert
        )

    def read(self) -> DataFrame:
        return self.figures.read()
