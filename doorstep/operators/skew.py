"""Salted and broadcast joins for skewed data, where one key, such as a bulk buyer, holds a large share of all rows.

Hot keys are detected from a small sample. The sample affects only partitioning: every row is joined, and
results are the same regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from doorstep.functions.columns import first_match
from doorstep.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.doorstep.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# This many salt buckets per average-sized shuffle partition is enough to balance a key. It bounds the number of hot
# keys and buckets by a multiple of the partition count, regardless of table size.
_PARTS_PER_PARTITION = 8
_SAMPLES_PER_TASK = 100

# Broadcast threshold for narrow tables, as a multiple of the rows per task: one million rows by default.
BROADCAST_FACTOR = 10


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured per-task row limit for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task.

    ``digest`` is the SQL expression that hashes the key. ``parts_by_digest`` maps each hot key's hash to its
    salt bucket count, which is a power of two.
    """

    digest: str
    parts_by_digest: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts_by_digest)

    def matches(self) -> Column:
        return self._among(self.parts_by_digest)

    def parts(self) -> Column:
        """Return the salt bucket count for the row's key, or 1 if it is not hot. Uses one set lookup per power of two."""
        digests_by_parts: dict[int, list[int]] = {}
        for digest, num_parts in self.parts_by_digest.items():
            digests_by_parts.setdefault(num_parts, []).append(digest)
        return first_match(
            (
                (self._among(digests), num_parts)
                for num_parts, digests in digests_by_parts.items()
            ),
            1,
        )

    def total_parts(self) -> int:
        return sum(self.parts_by_digest.values())

    def _among(self, digests: Iterable[int]) -> Column:
        return expr(
            f"{self.digest} in ({', '.join(f'{digest}L' for digest in digests)})"
        )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns in a single scan.

    Null is treated as a regular key value. If ``key`` is empty, all rows share one key.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(spark))
    max_parts = _PARTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    digest_sql = f"xxhash64({', '.join(['0', *key])})"
    threshold = get_rows_per_task(spark) * fraction
    counts = df.select(*key).sample(fraction, seed=1).groupBy(expr(digest_sql)).count()
    top_keys = (
        counts.filter(col("count") > threshold).orderBy(desc("count")).take(max_parts)
    )
    # Any key beyond the top ``max_parts`` has at most their mean row count, so it fits in one salt bucket.
    part_size = max(threshold, sum(n for _, n in top_keys) / max_parts)
    return HotKeys(
        digest_sql,
        {
            digest: 1 << math.ceil(math.log2(n / part_size))
            for digest, n in top_keys
            if n > part_size
        },
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a dimension with one row per key, salting hot keys with a hash of ``spread_by``.

    The join key of ``facts`` is scanned one extra time, so pass a stored table or a materialized DataFrame.
    """
    hot_keys = find_hot_keys(facts, [key])
    if not hot_keys:
        return facts.join(dimension, key, how)
    facts = facts.withColumn("_salt", pmod(F.hash(spread_by), hot_keys.parts()))
    dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.parts() - 1))
    )
    return facts.join(dimension, [key, "_salt"], how).drop("_salt")


def _is_small(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_FACTOR * get_rows_per_task(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a stored, narrow table and add a broadcast hint if it is small; otherwise Spark picks the join strategy."""
    return broadcast(df) if _is_small(df) else df


def lookup_summary(
    facts: DataFrame, summary: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join to a narrow, usually small table: broadcast it if its row count allows, or fall back to ``lookup``."""
    summary = materialize(summary)
    if _is_small(summary):
        return facts.join(broadcast(summary), key, how)
    return lookup(facts, summary, key, spread_by=spread_by, how=how)
