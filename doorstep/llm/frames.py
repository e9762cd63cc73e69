"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from doorstep.operators.skew import broadcast_if_small
from doorstep.sources.literals import literal_long_array
from doorstep.sources.scratch import materialize_as_parquet

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_row_position(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a zero-based global row number, ``position``, ordered by ``order_cols``.

    Range partitions are sorted in parallel and only their row counts are collected. ``df`` is scanned twice.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = materialize_as_parquet(
        sorted_df.withColumn("position", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return indexed_df.withColumn(
        "position",
        literal_long_array(offsets)[partition_id] + col("position") % (1 << _ROW_BITS),
    )


def filter_by_verdict(df: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Filter a wide ``df`` using a narrow table of ``key`` and ``keep`` flags, which must cover all of its keys.

    Only the smaller of the kept and dropped key sets is joined. If it can be broadcast, ``df`` is not shuffled.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    verdicts = materialize_as_parquet(
        verdicts.select(col("key").alias(join_key), "keep"), "verdicts"
    )
    keep_count, drop_count = verdicts.agg(
        count_if("keep"), count_if(~col("keep"))
    ).first()
    minority_keys = broadcast_if_small(
        verdicts.filter(col("keep") == (keep_count < drop_count)).select(join_key)
    )
    return df.join(
        minority_keys,
        key == col(join_key),
        "left_semi" if keep_count < drop_count else "left_anti",
    )


def filter_and_deduplicate(
    docs: DataFrame, key: Column, verdicts: DataFrame
) -> DataFrame:
    """Return the first row, ordered by text, for each key with at least one true ``keep`` flag.

    ``verdicts`` has one row per row of ``docs``. Only documents with duplicate keys are grouped, with partial
    aggregation before the shuffle.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    key_flags = verdicts.groupBy("key").agg(
        bool_or("keep").alias("wanted"), (count("*") > 1).alias("repeated")
    )
    key_flags = materialize_as_parquet(key_flags, "wanted-keys")
    unique_docs = filter_by_verdict(
        docs, key, key_flags.withColumn("keep", expr("wanted AND NOT repeated"))
    )
    duplicate_keys = key_flags.filter("wanted AND repeated").select(
        col("key").alias(join_key)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = docs.join(
        broadcast_if_small(duplicate_keys), key == col(join_key), "left_semi"
    ).groupBy(key.alias(join_key))
    return unique_docs.union(
        duplicates.agg(min_by(struct("*"), struct("text")).alias("row")).select("row.*")
    )
