"""Parse, deduplicate and validate the raw checkout event log."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from doorstep.functions.columns import prevent_inlining, first_match
from doorstep.functions.payloads import EVENT_PROPERTIES, PROPERTY_TYPES, parse_payload

# Events are ordered by the producer's event time, with the ID as a tie-breaker. Arrival order is ignored.
EVENT_ORDER = ("event_time", "event_id")


def is_event(*event_names: str) -> Column:
    return col("event_name").isin(*event_names)


def event_sort_key() -> Column:
    return struct(*EVENT_ORDER)


def select_events(events: DataFrame, event_name: str, *properties: str) -> DataFrame:
    """Select events of one type and parse the given payload properties into typed columns. Duplicates are kept."""
    parsed = events.filter(is_event(event_name)).withColumn(
        "payload", prevent_inlining(parse_payload(properties))
    )
    return parsed.select("*", "payload.*").drop("payload")


def payload_of(event_name: str, *properties: str) -> Column:
    """Parse the given properties into a struct for one event type; other events get null without being parsed."""
    return when(is_event(event_name), parse_payload(properties))


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns once per event. Duplicates are exact copies, so they collapse before the shuffle."""
    return deduplicate_rows(events.select("event_id", *columns), "event_id")


def deduplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows sharing ``keys`` (default: all columns) must be identical.

    Streaming state keeps every key indefinitely, since a duplicate may arrive at any time. Streams also have no partial
    aggregation, so rows are deduplicated locally before the shuffle to stop a hot key from overloading one task.
    """
    keys = list(keys or df.columns)
    return (
        deduplicate_within_batches(df, *keys).dropDuplicates(keys)
        if df.isStreaming
        else df.distinct()
    )


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, without state or a shuffle."""

    def keep_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(keep_first_rows, df.schema.toNullable())


def validate_events(events: DataFrame) -> DataFrame:
    """Parse each documented payload property into a column and set ``reject_reason`` on invalid events.

    Only rejected events keep their raw ``payload``.
    """
    reject_reason = first_match(
        [
            (~is_event(*EVENT_PROPERTIES), "unknown_event_name"),
            (col("order_session_id").isNull(), "missing_session"),
            (col("user_id").isNull(), "missing_user"),
            (
                expr(" and ".join(f"{event} is null" for event in EVENT_PROPERTIES)),
                "bad_payload",
            ),
        ]
    )

    def coalesce_property(name: str) -> Column:
        source_cols = (
            f"{event}.{name}"
            for event, properties in EVENT_PROPERTIES.items()
            if name in properties
        )
        return coalesce(*source_cols).alias(name)

    return (
        events.withColumns(
            {
                event: payload_of(event, *properties)
                for event, properties in EVENT_PROPERTIES.items()
            }
        )
        .withColumn("reject_reason", reject_reason)
        .select(
            *(name for name in events.columns if name != "payload"),
            *map(coalesce_property, PROPERTY_TYPES),
            "reject_reason",
            when(col("reject_reason").isNotNull(), col("payload")).alias("payload"),
        )
    )
