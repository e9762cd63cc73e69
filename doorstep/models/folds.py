"""A deterministic stratified split that is independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile,
    pmod,
    try_divide,
    xxhash64,
)

from doorstep.functions.columns import first_match
from doorstep.functions.orders import is_labelled

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_SHARE, VALIDATION_SHARE = 0.70, 0.15
SEED = 42

_NUM_HASH_BUCKETS = 65_536


def with_folds(orders: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the labelled orders with a ``fold`` column, split 70/15/15 and stratified by ``rto_status``.

    Each order id is hashed into one of a fixed number of buckets. The bucket counts give two cutoffs per label,
    so the proportions are accurate to within one bucket without sorting or shuffling the orders.
    """
    labelled = orders.filter(is_labelled())
    bucket = pmod(xxhash64(lit(seed), "order_id"), lit(_NUM_HASH_BUCKETS))
    bucket_counts = labelled.groupBy("rto_status", bucket.alias("lot")).count()
    percentiles = percentile(
        "lot", [TRAIN_SHARE, TRAIN_SHARE + VALIDATION_SHARE], col("count")
    )
    cutoffs = dict(bucket_counts.groupBy("rto_status").agg(percentiles).collect())
    rules = (
        ((col("rto_status") == label) & (bucket <= cutoff), fold)
        for label in (True, False)
        for fold, cutoff in zip((TRAIN, VALIDATION), cutoffs.get(label, (0, 0)))
    )
    return labelled.withColumn("fold", first_match(rules, TEST))


def summarize_folds(orders_with_folds: DataFrame) -> DataFrame:
    """Compute the size, return rate and balanced class weights of each fold."""
    order_count = count("*")
    returned_count = count_if("rto_status")
    return orders_with_folds.groupBy("fold").agg(
        order_count.alias("orders"),
        returned_count.alias("rto_count"),
        (returned_count / order_count).alias("rto_rate"),
        try_divide(order_count, 2 * returned_count).alias("returned_weight"),
        try_divide(order_count, 2 * (order_count - returned_count)).alias(
            "kept_weight"
        ),
    )
