"""Exact running totals and quantiles that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    struct,
    when,
)

from doorstep.operators.skew import find_hot_keys
from doorstep.sources.scratch import materialize

UPPER_QUARTILE = 0.75


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and the group total ``total_<c>`` for each of ``sum_cols``.

    ``order_cols`` must be unique within a group and ``sum_cols`` must be non-null. Non-skewed groups use one window.
    Hot keys are range-partitioned, summed in parallel and then offset by the subtotals of the preceding ranges.
    With no ``group_cols``, all rows form one group, which runs in a single task only if it is not a hot key.
    ``df`` is read more than once, so pass a stored table or a materialized DataFrame.
    """
    hot_keys = find_hot_keys(df, group_cols)
    if not hot_keys:
        return _running_totals_by_window(df, group_cols, order_cols, sum_cols)
    non_skewed_df = _running_totals_by_window(
        df.filter(~hot_keys.matches()), group_cols, order_cols, sum_cols
    )
    return non_skewed_df.unionByName(
        _running_totals_by_range(
            df.filter(hot_keys.matches()),
            group_cols,
            order_cols,
            sum_cols,
            hot_keys.total_parts(),
        )
    )


def _running_totals_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    base_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    windows = {
        "running": base_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": base_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sum_exprs = {
        f"{prefix}_{name}": F.sum(name).over(window)
        for prefix, window in windows.items()
        for name in sum_cols
    }
    return df.withColumns(sum_exprs)


def _running_totals_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    # Spark samples range boundaries randomly, so materialize to disk to give both downstream plans the same ranges.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = ["_range", *group_cols]
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_exprs = {
        f"{prefix}_{name}": col(f"{prefix}_{name}") - col(name)
        for prefix in ("running", "total")
        for name in sum_cols
    }
    offsets_df = _running_totals_by_window(
        subtotals_df, group_cols, ["_range"], sum_cols
    ).select(
        struct(*range_keys).alias("_piece"),
        struct(*(offset.alias(name) for name, offset in offset_exprs.items())).alias(
            "_offset"
        ),
    )
    local_totals_df = _running_totals_by_window(
        partitioned_df.repartitionById(num_partitions, "_range"),
        range_keys,
        order_cols,
        sum_cols,
    )
    # Safe to broadcast: contiguous ranges give at most one offset per range plus one per hot key, a few per partition.
    joined_df = local_totals_df.withColumn("_piece", struct(*range_keys)).join(
        broadcast(offsets_df), "_piece"
    )
    return joined_df.select(
        *df.columns,
        *((col(name) + col("_offset")[name]).alias(name) for name in offset_exprs),
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one materialized row per group and distinct ``value``, with the row count as ``weight``."""
    return materialize(
        df.groupBy(*group_cols, col(value_col).alias("value")).agg(
            count("*").alias("weight")
        )
    )


def rank_values(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative ranks to ``value_counts`` output for ``quantile``. Null values are kept but not ranked."""
    rank_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    return with_running_totals(
        counts_df.withColumn("ranks", rank_weight), group_cols, ["value"], ["ranks"]
    )


def quantile(fraction: float) -> Column:
    """Aggregate ``rank_values`` output to an exact, linearly interpolated quantile, or null if there are no values."""
    position = (col("total_ranks") - 1) * fraction
    value = col("value").cast("double")
    lower_value = F.min(when(col("running_ranks") > floor(position), value))
    upper_value = F.min(when(col("running_ranks") > ceil(position), value))
    return lower_value + (upper_value - lower_value) * F.max(position - floor(position))


def compute_upper_quartile(df: DataFrame, value_col: str) -> float | None:
    """Return the exact 75th percentile of a column's non-null values."""
    return (
        rank_values(value_counts(df, [], value_col), [])
        .agg(quantile(UPPER_QUARTILE))
        .first()[0]
    )
