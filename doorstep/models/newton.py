"""Fit logistic regression with Newton's method, aggregating over all training rows on the executors.

The objective matches Spark's estimator. Using the Hessian, the fit converges in about ten passes rather than
hundreds, so the rows can be persisted on disk instead of cached in memory as vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from doorstep.models.training import TrainingSet
from doorstep.session import (
    CODEGEN_METHOD_LIMIT_SETTINGS,
    configured,
    distribute_package,
)

# The Hessian grows quadratically with the feature count, so longer vectors are cheaper to fit without it.
MAX_INPUTS = 256
_BLOCK_ROWS = 2_500
# The fit has converged when a full step's predicted relative decrease in the objective is below this value.
_TOLERANCE = 1e-12


class _TrainingBlock(NamedTuple):
    """Scaled numeric features, one-hot indices of categorical features, and labels, with rows along the last axis."""

    numbers: np.ndarray
    places: np.ndarray
    returned: np.ndarray


class _Loss(NamedTuple):
    """A summed loss with its gradient and Hessian."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def plus(self, other: _Loss) -> _Loss:
        return _Loss(*(left + right for left, right in zip(self, other)))


def _build_training_blocks(training_set: TrainingSet) -> RDD:
    """Pack all training rows into blocks. Levels without an indicator map to the intercept entry, which is always 1."""
    indicator_counts = dict(training_set.encoder.indicator_counts)
    num_features = len(training_set.encoder.inputs)
    numeric_cols = [
        name for name in training_set.encoder.sources if name not in indicator_counts
    ]

    def build_block(batch: pa.RecordBatch) -> _TrainingBlock:
        values = np.array([batch[name].to_numpy() for name in numeric_cols]).reshape(
            len(numeric_cols), batch.num_rows
        )
        indices = np.empty(
            (len(indicator_counts), batch.num_rows), np.min_scalar_type(num_features)
        )
        offset = len(numeric_cols)
        for i, (name, count) in enumerate(indicator_counts.items()):
            levels = batch[name].to_numpy()
            indices[i] = np.where(levels < count, offset + levels, num_features)
            offset += count
        return _TrainingBlock(
            values, indices, batch["rto_status"].to_numpy(zero_copy_only=False)
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(build_block(batch.slice(start, _BLOCK_ROWS)))
                        ]
                    }
                )

    blocks_df = training_set.encoder.coded(training_set.rows, "rto_status").mapInArrow(
        serialize_blocks, "block binary"
    )
    with configured(blocks_df.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
        return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _compute_log_loss(
    coefficients: np.ndarray, class_weights: tuple[float, float], block: _TrainingBlock
) -> _Loss:
    features = np.zeros((len(coefficients), len(block.returned)))
    features[: len(block.numbers)], features[-1] = block.numbers, 1
    np.put_along_axis(features, block.places, 1, axis=0)
    weights = np.where(block.returned, *class_weights)
    signs = np.where(block.returned, -1.0, 1.0)
    losses = np.logaddexp(0, signs * (coefficients @ features))
    p_correct = np.exp(-losses)
    p_incorrect = -np.expm1(-losses)
    gradient = features @ (weights * signs * p_incorrect)
    features *= np.sqrt(weights * p_correct * p_incorrect)
    return _Loss(weights @ losses, gradient, features @ features.T)


def minimize_log_loss(
    training_set: TrainingSet,
    class_weights: tuple[float, float],
    l2_penalty: float,
    max_iter: int,
) -> list[float]:
    """Minimise the L2-regularised weighted log loss and return the coefficients followed by the intercept.

    ``class_weights`` holds the weights of returned and non-returned orders, in that order. The regularisation term
    is ``l2_penalty`` times half the sum of squared coefficients. The intercept is not penalised.
    """
    distribute_package(training_set.rows.sparkSession)
    ridge = np.append(np.full(len(training_set.encoder.inputs), l2_penalty), 0.0)
    best = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    blocks = _build_training_blocks(training_set).persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(max_iter):
            candidate = best - step
            loss = blocks.map(
                partial(_compute_log_loss, candidate, class_weights)
            ).treeReduce(_Loss.plus)
            loss = loss.plus(
                _Loss(ridge @ candidate**2 / 2, ridge * candidate, np.diag(ridge))
            )
            if loss.value > best_loss:
                step /= 2
                continue
            best, step, best_loss = (
                candidate,
                np.linalg.solve(loss.curvature, loss.gradient),
                loss.value * (1 + _TOLERANCE),
            )
            if loss.gradient @ step <= _TOLERANCE * best_loss:
                return (best - step).tolist()
        return best.tolist()
    finally:
        blocks.unpersist()
