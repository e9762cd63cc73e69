"""Bin and pack training rows into blocks of small integer codes, compact enough to scan hundreds of times."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import rand, shiftleft

from doorstep.models.training import TrainingSet
from doorstep.session import CODEGEN_METHOD_LIMIT_SETTINGS, configured

# As in Spark ML, candidate split thresholds are sample quantiles, which are then used to bin every row.
MAX_BINS, QUANTILE_ROWS = 32, 10_000
TREES_PER_DRAW = 8
BLOCK_ROWS = 2**16 - 1
_BATCHES_PER_BLOCK = 6
_CODES_PER_COLUMN = 4_096
_ROWS_PER_TASK = 8_000_000


class FeatureBins(NamedTuple):
    """Binning for one feature. Its bin index is packed into ``column`` as a mixed-radix digit of weight ``stride``.

    Numeric features have bins delimited by ``thresholds``. Categorical features have one bin per one-hot indicator
    plus one for all other values, and can be split on the indicators in ``levels``. ``place`` is the feature's
    starting index in the model's feature vector.
    """

    place: int
    size: int
    thresholds: np.ndarray
    levels: np.ndarray | None
    column: int = 0
    stride: int = 1

    def of(self, values: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.thresholds, values)
            if self.levels is None
            else values.astype(np.intp)
        )

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        digits = (
            codes[self.column] // self.stride if self.stride > 1 else codes[self.column]
        )
        # In NumPy, floor division by a constant is many times faster than modulo.
        return digits - digits // self.size * self.size

    def goes_right(self, split: int, bins: np.ndarray) -> np.ndarray:
        return bins > split if self.levels is None else bins == int(self.levels[split])

    def left_totals(self, histograms: np.ndarray) -> np.ndarray:
        """Return the left-child totals of each candidate split, given one histogram per row."""
        if self.levels is None:
            return histograms.cumsum(axis=1)[:, :-1]
        return histograms.sum(axis=1, keepdims=True) - histograms[:, self.levels]

    def question(self, split: int) -> tuple[int, float]:
        """Return a split's feature vector index and threshold. Values at or below the threshold go left."""
        return self.place + (
            0 if self.levels is None else int(self.levels[split])
        ), float(self.thresholds[split])


class BinnedBlock(NamedTuple):
    """Packed bins, labels (-1 or 1), current margins and a subsample bit per upcoming tree. Rows are the last axis."""

    codes: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    draws: np.ndarray


def _quantile_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows Spark ML uses to find thresholds for this seed. Only the JVM RDD sampler reproduces them."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sampler_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sampler_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _quantile_thresholds(
    sample: np.ndarray, expected_rows: float, bin_count: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. Any shortfall from ``expected_rows`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 100 * np.finfo(
        float
    ).eps * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bin_count:
        return midpoints
    cumulative_counts = counts.cumsum()
    thresholds = []
    target = expected_rows / bin_count
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += expected_rows / bin_count
    return np.array(thresholds)


def learn_bins(training: TrainingSet, seed: int) -> list[FeatureBins]:
    """Fit bins for each encoder source column. Features are packed into shared columns to share one histogram pass."""
    fraction = min(1, QUANTILE_ROWS / training.size)
    encoder = training.encoder
    sample = _quantile_sample(encoder.coded(training.rows), fraction, seed).toArrow()
    features, vector_index = [], 0
    for name in encoder.sources:
        values = sample[name].to_numpy()
        indicator_count = encoder.indicator_counts.get(name)
        if indicator_count:
            levels = np.unique(values[values < indicator_count]).astype(np.intp)
            features.append(
                FeatureBins(
                    vector_index, indicator_count + 1, np.full(len(levels), 0.5), levels
                )
            )
        else:
            thresholds = _quantile_thresholds(
                values, fraction * training.size, min(MAX_BINS, training.size)
            )
            features.append(
                FeatureBins(vector_index, len(thresholds) + 1, thresholds, None)
            )
        vector_index += indicator_count or 1
    widths = [1] * len(features)
    for index, bins in sorted(enumerate(features), key=lambda pair: -pair[1].size):
        column = next(
            i
            for i, width in enumerate(widths)
            if width == 1 or width * bins.size <= _CODES_PER_COLUMN
        )
        features[index] = bins._replace(column=column, stride=widths[column])
        widths[column] *= bins.size
    return features


def column_widths(features: Sequence[FeatureBins]) -> list[int]:
    """Return the number of possible codes in each packed column."""
    columns = range(max(bins.column for bins in features) + 1)
    return [
        math.prod(bins.size for bins in features if bins.column == column)
        for column in columns
    ]


def _subsample_mask(first_tree: int, subsampling_rate: float, seed: int) -> Column:
    """Return a bitmask of which of the next trees sample the row, using the same per-tree seeds as Spark ML."""
    sample_flags = (
        rand(seed + first_tree + bit + 1) < subsampling_rate
        for bit in range(TREES_PER_DRAW)
    )
    bits = (
        shiftleft(is_sampled.cast("int"), bit)
        for bit, is_sampled in enumerate(sample_flags)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias(
        f"_draw_{first_tree}"
    )


def build_binned_blocks(
    training: TrainingSet,
    features: Sequence[FeatureBins],
    tree_count: int,
    subsampling_rate: float,
    seed: int,
) -> RDD:
    """Pack all training rows into an RDD of ``BinnedBlock``, coalesced so each pass runs in full waves of tasks."""
    sources = training.encoder.sources
    widths = column_widths(features)

    def build_block(table: pa.Table) -> BinnedBlock:
        codes = np.zeros((len(widths), table.num_rows), np.min_scalar_type(max(widths)))
        for name, bins in zip(sources, features):
            codes[bins.column] += (
                bins.of(table[name].to_numpy()) * bins.stride
            ).astype(codes.dtype)
        labels, *masks = (column.to_numpy() for column in table.columns[len(sources) :])
        return BinnedBlock(
            codes,
            labels.astype(np.int8) * 2 - 1,
            np.zeros(table.num_rows),
            np.array(masks, np.uint8),
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(batch_group)
            for start in range(0, table.num_rows, BLOCK_ROWS):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(build_block(table.slice(start, BLOCK_ROWS)))
                        ]
                    }
                )

    masks = (
        _subsample_mask(first_tree, subsampling_rate, seed)
        for first_tree in range(0, tree_count, TREES_PER_DRAW)
    )
    packed = training.encoder.coded(training.rows, "rto_status", *masks).mapInArrow(
        pack_batches, "block binary"
    )
    cores = packed.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(training.size / (cores * _ROWS_PER_TASK))
    # The mask expressions would be too large for the JVM to compile as a single generated method.
    with configured(packed.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
        return packed.rdd.coalesce(cores * tasks_per_core).map(
            lambda row: pickle.loads(row.block)
        )
