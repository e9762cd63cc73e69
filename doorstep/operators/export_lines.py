"""Parse raw CSV order export lines into typed orders and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, max_by, size, struct, when

from doorstep.functions.columns import (
    explode_records,
    first_match,
    is_true,
    let,
    named_struct,
)
from doorstep.functions.csv_records import parse_csv_fields, parse_typed_value
from doorstep.operators.skew import lookup_summary
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import ORDERS, TEXT

_BLANK_OR_HEADER = r'\A(?:\z|(?:order_id|"order_id")(?:,|\z))'


def _parse_order(fields: Column) -> Column:
    columns = enumerate(ORDERS.schema)
    return named_struct(
        **{
            column.name: parse_typed_value(get(fields, index), column.dataType)
            for index, column in columns
        }
    )


def _validate_line(fields: Column, order: Column) -> Column:
    bad_column = first_match(
        (order[column.name].isNull() & (get(fields, index) != ""), column.name)
        for index, column in enumerate(ORDERS.schema)
        if column.dataType != TEXT
    )
    reject_rules = [
        (~is_true(size(fields) == len(ORDERS.schema)), "field_count"),
        (order["order_id"].isNull(), "missing_order_id"),
        (bad_column.isNotNull(), "bad_value"),
    ]
    return named_struct(reason=first_match(reject_rules), unfit=bad_column, order=order)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, skipping empty lines and headers.

    A valid line gets a typed ``order`` struct. A rejected line keeps its raw text and gets the first ``reason``
    that applies: ``field_count``, ``missing_order_id``, or ``bad_value`` with the leftmost ``bad_column``.
    """
    line = col("raw_line")
    result = let(
        parse_csv_fields(line),
        lambda fields: let(
            _parse_order(fields), lambda order: _validate_line(fields, order)
        ),
    )
    validated = lines.filter(~line.rlike(_BLANK_OR_HEADER)).select(
        "*", explode_records([result])
    )
    is_rejected = col("reason").isNotNull()
    return validated.select(
        "line_id",
        "file_name",
        "reason",
        when(col("reason") == "bad_value", col("unfit")).alias("bad_column"),
        when(is_rejected, line).alias("raw_line"),
        when(~is_rejected, col("order")).alias("order"),
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).drop("order")


def get_latest_orders(parsed: DataFrame) -> DataFrame:
    """Return the last valid record to arrive for each order, with its line ID in ``source_line_id``."""
    valid_lines = parsed.filter(col("reason").isNull())
    latest = valid_lines.groupBy("order.order_id").agg(
        max_by("order", "line_id").alias("order"),
        F.max("line_id").alias("source_line_id"),
    )
    return latest.select("order.*", "source_line_id")


def filter_newer_orders(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming orders that have no stored version from the same or a later source line."""
    stored_versions = stored.filter(col("source_line_id").isNotNull()).select(
        col("order_id").alias("stored_id"),
        col("source_line_id").alias("stored_line_id"),
    )
    is_stale = (col("order_id") == col("stored_id")) & (
        col("source_line_id") <= col("stored_line_id")
    )
    return incoming.join(stored_versions, is_stale, "left_anti")


def with_change_type(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Label each merged order ``inserted``, ``updated`` or ``unchanged`` relative to the table before any merge."""
    upserted = materialize(merged.filter(col("source_line_id").isNotNull()))
    # Only upserted orders can differ, so exclude the rest of the table from the comparison.
    previous = lookup_summary(
        original,
        upserted.select("order_id"),
        "order_id",
        spread_by="order_id",
        how="inner",
    )
    row = struct(*ORDERS.columns)
    change_type = first_match(
        [(col("before").isNull(), "inserted"), (col("before") != row, "updated")],
        "unchanged",
    )
    joined = upserted.join(
        previous.select("order_id", row.alias("before")), "order_id", "left"
    )
    unchanged = merged.filter(col("source_line_id").isNull())
    return joined.select(*ORDERS.columns, change_type.alias("change_kind")).union(
        unchanged.select(*ORDERS.columns, lit("unchanged"))
    )
