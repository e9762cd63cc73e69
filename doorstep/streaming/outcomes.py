"""Stream-stream join of intervention decisions to their subsequent delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.operators.decision_outcomes import (
    match_decisions_to_outcomes,
    drop_superseded_decisions,
)
from doorstep.sources.literals import create_empty_dataframe
from doorstep.sources.tables import EVENTS
from doorstep.streaming.job import StatefulJob, build_append_writer


class DecisionOutcomes(StatefulJob):
    """Emits each decision immediately as unmatched and joins it to its outcomes, regardless of arrival order.

    A stream-stream outer join buffers unmatched rows until the watermark passes, and that watermark drops late
    events. An inner join needs no watermark, so decisions are written alongside the joined rows, and superseded
    ones are filtered out on read.

    Each decision and outcome is replicated ``replication_factor`` times in state. The first run on a folder fixes
    that value.
    """

    def __init__(
        self, spark: SparkSession, folder: str, replication_factor: int = 3
    ) -> None:
        super().__init__(spark, folder)
        self.spread = replication_factor

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return build_append_writer(
            match_decisions_to_outcomes(source, self.spread), f"{self.folder}/matches"
        )

    def read(self) -> DataFrame:
        schema = match_decisions_to_outcomes(
            create_empty_dataframe(self.spark, EVENTS.schema), self.spread
        ).schema
        return drop_superseded_decisions(
            self.spark.read.schema(schema).parquet(f"{self.folder}/matches")
        )
