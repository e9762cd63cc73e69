"""Base classes and writer helpers for streaming jobs.

Outcomes, corrections and refunds arrive days or weeks after a checkout, so no job uses a watermark or drops late
events. Jobs keep keyed state in RocksDB, so each micro-batch looks up only its own keys and never rereads earlier
events.

A job restarted on the same folder resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.session import configured
from doorstep.sources.versioned import VersionedTable

STATE_PARTITIONS_SETTING = "spark.doorstep.statePartitions"
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Version 3 keeps the four state tables of a stream-stream join in a single state store.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in ``folder``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the writer for the streaming ``source``, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or process available data and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(source)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def _table(self, name: str, *key_columns: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", key_columns)


class StatefulJob(StreamJob):
    """A stateful streaming job that defaults to on-disk RocksDB state and one state partition per core.

    Session settings override these defaults. Every micro-batch opens every state store, so a partition count sized
    for a large batch job would be far too high. The count is fixed by the first run; set
    ``STATE_PARTITIONS_SETTING`` if the cluster has not fully scaled up by then.
    """

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = self.spark.conf.get(
            STATE_PARTITIONS_SETTING, num_cores
        )
        # A query copies the session configuration at startup, so a temporary override is enough.
        with configured(self.spark, settings):
            return super().start(source, interval)


def build_update_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch's new or changed rows to ``process_batch``."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def build_append_writer(df: DataFrame, output_path: str) -> DataStreamWriter:
    """Build an append-mode Parquet writer. The sink's metadata log hides files left by interrupted micro-batches."""
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
    )
