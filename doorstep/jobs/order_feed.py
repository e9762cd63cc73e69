"""Incremental ingestion of CSV exports into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.operators.export_lines import (
    get_latest_orders,
    filter_newer_orders,
    parse_lines,
    get_rejected_lines,
)
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import ORDERS
from doorstep.sources.versioned import VersionedTable


class OrderFeed:
    """Maintain the ``orders`` table, with one row per order, and a ``quarantine`` table of rejected lines.

    Each order stores its ``source_line_id`` and is overwritten only by a later line. Merges are therefore idempotent
    and order-independent: exports can be batched, merged out of order or replayed after a failure with the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = VersionedTable(spark, f"{folder}/orders", key=["order_id"])
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", key=["line_id"])

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial orders snapshot if the table does not exist yet."""
        if not self.orders.exists():
            self.orders.replace(
                orders.select(
                    *ORDERS.columns, lit(None).cast("bigint").alias("source_line_id")
                )
            )

    def merge(self, lines: DataFrame) -> None:
        """Quarantine invalid lines and upsert valid orders. Only the changes are written."""
        parsed = materialize(parse_lines(lines))
        self.quarantine.upsert(get_rejected_lines(parsed))
        incoming = get_latest_orders(parsed)
        self.orders.upsert(
            filter_newer_orders(incoming, self.orders.read())
            if self.orders.exists()
            else incoming
        )
