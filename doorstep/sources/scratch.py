"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# By default, Parquet checks row group size only every 100 rows, which is too infrequent for megabyte-sized rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="doorstep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so it can be reused without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as Parquet so later reads benefit from column pruning and cheap counts."""
    path = make_scratch_path(frame.sparkSession, prefix)
    frame.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
