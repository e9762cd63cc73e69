"""Streaming ingestion of the event log into a typed, deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from doorstep.operators.events import validate_events, deduplicate_rows
from doorstep.sources.literals import create_empty_dataframe
from doorstep.sources.tables import EVENTS
from doorstep.streaming.job import StatefulJob, build_append_writer

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class TelemetryIngest(StatefulJob):
    """Deduplicates and validates events, then writes them partitioned by status and week.

    Valid events are parsed into ``status=accepted``; invalid events are stored raw in ``status=quarantined``.
    The state holds every event ID seen so far, so duplicates are dropped however late they arrive.
    """

    def writer(self, source: DataFrame) -> DataStreamWriter:
        validated_df = _with_validation_status(deduplicate_rows(source, "event_id"))
        return build_append_writer(validated_df, f"{self.folder}/events").partitionBy(
            "status", "week"
        )

    def read(self) -> DataFrame:
        return self._events(ACCEPTED).drop("payload", "reject_reason", "status", "week")

    def quarantine(self) -> DataFrame:
        """Return the events that failed validation, each with its ``reject_reason``."""
        return self._events(QUARANTINED).select(*EVENTS.columns, "reject_reason")

    def _events(self, status: str) -> DataFrame:
        schema = _with_validation_status(
            create_empty_dataframe(self.spark, EVENTS.schema)
        ).schema
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/events")
            .filter(col("status") == status)
        )


def _with_validation_status(events: DataFrame) -> DataFrame:
    status = when(col("reject_reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    return validate_events(events).withColumns(
        {"status": status, "week": trunc("event_time", "week")}
    )
