"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep.sources.tables import Table

# Disable AQE partition coalescing so that even small inputs stay spread across all shuffle partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table using the given table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def append_data_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append the rows to the table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by unique key. Single-column keys are scalars; composite keys are tuples."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def query_duckdb_rows(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a tolerance as summation order varies."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_cols = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: Mapping) -> tuple:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_cols
        ]
        return exact_values, [
            (value is None, value or 0.0)
            for name, value in row.items()
            if name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def pairwise_auc(labels: Sequence, probabilities: Sequence[float]) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    probabilities = np.asarray(probabilities)
    positives = probabilities[labels]
    negatives = np.sort(probabilities[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))
