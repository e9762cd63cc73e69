"""Training set preparation and stratified sampling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from doorstep.models.features import FeatureEncoder, FeatureSet
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.scratch import materialize

# A fit makes hundreds of passes: much smaller tasks are dominated by scheduling overhead, much larger ones spill.
# Tasks only grow beyond the minimum size once the task count reaches SMALL_TASKS.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 1_000_000
SMALL_TASKS = 64

# Spark's estimators have less overhead per pass but cost far more per row, so larger sets are fitted in packed blocks.
MAX_ROWS_UNPACKED = 250_000


class TooFewLabels(ValueError):
    """Raised when there are not enough resolved orders to fit a model."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``rows`` partitioned for training, the encoder fitted on them, and the label counts."""

    encoder: FeatureEncoder
    rows: DataFrame
    returned: int
    kept: int

    @property
    def examples(self) -> DataFrame:
        """The rows encoded as ``features`` and ``label`` columns."""
        # Strip the vector metadata so that tree models treat all features as continuous and split on thresholds.
        vector = col("features").alias("features", metadata={})
        return self.encoder.transform(self.rows).select(
            vector, col("rto_status").cast("double").alias("label")
        )

    @property
    def size(self) -> int:
        return self.returned + self.kept

    @property
    def has_both_labels(self) -> bool:
        return self.returned > 0 and self.kept > 0


def compute_task_count(num_rows: int) -> int:
    """Return the number of tasks to use for a training set of ``num_rows`` rows."""
    return max(
        1,
        min(math.ceil(num_rows / MIN_ROWS_PER_TASK), SMALL_TASKS),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )


def prepare_training_set(
    labelled: DataFrame,
    features: FeatureSet,
    key: str = "order_id",
    max_rows: int | None = None,
) -> TrainingSet:
    """Repartition rows labelled with ``rto_status`` for training and fit the feature encoder on them.

    Partitioning is deterministic: the row count sets the partition count, and rows are partitioned and sorted by
    ``key``. Seeded sampling therefore picks the same rows regardless of input files, cluster size or recomputation
    after executor loss. Input larger than ``max_rows`` is downsampled with ``sample_stratified``.
    """
    total, positives = _count_labels(labelled)
    if max_rows is not None and total > max_rows:
        labelled = sample_stratified(labelled, key, max_rows)
        total, positives = _count_labels(labelled)
    partitioned = materialize(
        labelled.repartition(compute_task_count(total), key).sortWithinPartitions(key)
    )
    return TrainingSet(
        FeatureEncoder.learn(partitioned, features),
        partitioned,
        positives,
        total - positives,
    )


def sample_stratified(labelled: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, preserving label proportions and taking the lowest key hashes per label.

    A pre-filter keeps about twice the required rows, so only those need to be ranked.
    """
    total, positives = _count_labels(labelled)
    quota = when(col("rto_status"), positives * max_rows // total).otherwise(
        (total - positives) * max_rows // total
    )
    label_count = when(col("rto_status"), positives).otherwise(total - positives)
    scaled_hash = xxhash64(key) / 2.0**64 + 0.5
    candidates = materialize(
        labelled.filter(scaled_hash * label_count < 2 * quota + 100).withColumn(
            "drawn", lit(1)
        )
    )
    ranked = with_running_totals(
        candidates, ["rto_status"], [xxhash64(key), key], ["drawn"]
    )
    return materialize(
        ranked.filter(col("running_drawn") <= quota).select(*labelled.columns)
    )


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of positive (returned) rows."""
    return labelled.agg(count("*"), count_if("rto_status")).first()
