"""Queries for order ingestion, export and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.order_feed import OrderFeed
from doorstep.operators import customer_context, export_lines, order_audit
from doorstep.sources.order_csv import OrderExport
from doorstep.sources.scratch import make_scratch_path
from doorstep.sources.tables import EXPORT_LINES, ORDERS
from doorstep.sources.versioned import publish_table


def orders_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table with the latest valid record per order; quarantine invalid lines."""
    feed = OrderFeed(spark, make_scratch_path(spark, "order-feed"))
    feed.merge(EXPORT_LINES.read(spark, data_dir))
    return feed.orders.read().select(*ORDERS.columns)


def orders_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected export lines with their rejection reasons so they can be fixed upstream."""
    parsed = export_lines.parse_lines(EXPORT_LINES.read(spark, data_dir))
    return publish_table(
        export_lines.get_rejected_lines(parsed), make_scratch_path(spark, "quarantine")
    )


def orders_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the orders table and mark each row as inserted, updated or unchanged."""
    orders = ORDERS.read(spark, data_dir)
    feed = OrderFeed(spark, make_scratch_path(spark, "order-feed"))
    feed.start_from(orders)
    feed.merge(EXPORT_LINES.read(spark, data_dir))
    return export_lines.with_change_type(feed.orders.read(), orders)


def orders_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders to CSV files sorted by date and read them back."""
    export = OrderExport(spark, make_scratch_path(spark, "orders-csv"))
    export.replace(ORDERS.read(spark, data_dir))
    return export.read()


def order_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each of the eight consistency rules."""
    return order_audit.audit_order_fields(ORDERS.read(spark, data_dir))


def order_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders to fix, with one row per order and violated consistency rule."""
    return order_audit.find_field_violations(ORDERS.read(spark, data_dir))


def order_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's derived calendar, cart and history fields from their source columns."""
    return order_audit.compute_derived_fields(ORDERS.read(spark, data_dir))


def user_history_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's point-in-time order count, returns and spend immediately before each order."""
    return customer_context.with_prior_order_history(ORDERS.read(spark, data_dir))
