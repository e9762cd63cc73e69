"""Date-sorted CSV exports of the orders table for downstream teams and tools."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, initcap
from pyspark.sql.types import StructField

from doorstep.sources import hadoop
from doorstep.sources.tables import BOOLEAN, ORDERS

CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

# Readers skip names that start with an underscore.
HISTORY, COMPLETE = "_exports", "_SUCCESS"
_EXPORT_FILE_GLOB = f"orders-{'[0-9]' * 10}.csv"
_PART_FILE_PATTERN = re.compile(r"/part-(\d+)-[^/]*c(\d+)\.csv$")


def _format_csv_column(field: StructField) -> Column:
    column = col(field.name)
    return (
        initcap(column.cast("string")).alias(field.name)
        if field.dataType == BOOLEAN
        else column
    )


class OrderExport:
    """A directory of CSV files, sorted by ascending ``order_date`` when read in filename order.

    CSV readers see only the latest export. Nothing is deleted: each export is staged under ``_exports``,
    and the files it replaces are archived there.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def exists(self) -> bool:
        """Return whether the directory contains a complete export."""
        return bool(hadoop.find(self.spark, self.folder, COMPLETE))

    def replace(self, orders: DataFrame) -> None:
        # Include order_id in the range partitioning key to avoid skew when many dates are identical or null.
        sort_keys = (col("order_date").asc_nulls_last(), col("order_id"))
        sorted_df = orders.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        writer = sorted_df.select(*map(_format_csv_column, ORDERS.schema)).write.format(
            "csv"
        )
        run_dir = f"{self.folder}/{HISTORY}/{uuid.uuid4().hex}"
        writer.options(
            **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        ).save(f"{run_dir}/staged")
        staged_files = hadoop.find(self.spark, f"{run_dir}/staged", "part-*.csv")
        # Sort numerically: Spark's part file names sort incorrectly once a counter exceeds its zero padding.
        staged_files.sort(
            key=lambda path: [
                int(number) for number in _PART_FILE_PATTERN.search(path).groups()
            ]
        )

        for pattern in (COMPLETE, _EXPORT_FILE_GLOB):
            for path in hadoop.find(self.spark, self.folder, pattern):
                hadoop.move(
                    self.spark, path, f"{run_dir}/replaced/{path.rpartition('/')[2]}"
                )
        for index, path in enumerate(staged_files):
            hadoop.move(self.spark, path, f"{self.folder}/orders-{index:010d}.csv")
        hadoop.touch(self.spark, f"{self.folder}/{COMPLETE}")

    def read(self) -> DataFrame:
        return read_orders_csv(self.spark, self.folder)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trusted order CSV files. Use the order feed for untrusted input.

    Fails on a header mismatch, a malformed record, a path with no files or an incomplete export.
    """
    if hadoop.find(spark, path, HISTORY) and not hadoop.find(spark, path, COMPLETE):
        raise FileNotFoundError(f"The export in {path} is not complete")
    # If unset, charToEscapeQuoteEscaping is NUL, which makes the reader drop NUL characters from quoted values.
    read_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "charToEscapeQuoteEscaping": '"',
    }
    orders = (
        spark.read.schema(ORDERS.schema)
        .options(**CSV_OPTIONS, **read_options)
        .csv(path)
    )
    if not orders.inputFiles():
        raise FileNotFoundError(f"There are no CSV files in {path}")
    return orders
