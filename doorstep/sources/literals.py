"""Helpers for building array literals and small DataFrames, such as model coefficient tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame through Arrow; one built from a plain list would need Python workers on every read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return (
        spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
        if rows
        else create_empty_dataframe(spark, struct_type)
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins against it are optimized away."""
    return spark.range(1).select(inline(array(lit(None).cast(schema)))).limit(0)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array from one JSON literal that Catalyst constant-folds; ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_long_array(values: Iterable[int]) -> Column:
    return literal_array(values, "bigint")


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed ``rows`` in the query plan as a literal. Supports strings, numbers and lists of either."""
    struct_type = StructType.fromDDL(schema)
    records = literal_array(
        (dict(zip(struct_type.names, row)) for row in rows), struct_type.simpleString()
    )
    return spark.range(0, 1, 1, 1).select(inline(records))
