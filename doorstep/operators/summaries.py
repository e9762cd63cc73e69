"""Helpers for reports that return a fixed set of rows, even for empty input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def build_aggregate_report(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Sums ignore it, but groups that every row is exploded into exist even for empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
