"""Check the memory use of large boosted fits and that storage settings do not affect the trees."""

import pickle

import numpy as np
from pyspark import RDD

from doorstep.models import histograms
from doorstep.models.binning import FeatureBins, BinnedBlock
from doorstep.session import distribute_package
from doorstep.sources.scratch import get_checkpoint_dir

BINS = [
    FeatureBins(0, 8, np.arange(7.0), None),
    FeatureBins(1, 5, np.arange(4.0), None, stride=8),
]


def generate_random_blocks(spark, num_rows, block_rows, sample_mask_bytes):
    """Generate an RDD of random blocks with one populated partition and one empty partition."""
    distribute_package(spark)
    get_checkpoint_dir(spark)
    rng = np.random.default_rng(3)
    codes = rng.integers(40, size=(1, num_rows), dtype=np.uint8)
    labels = np.where(rng.integers(60, size=num_rows) < codes[0], 1, -1).astype(np.int8)
    arrays = (
        codes,
        labels,
        np.zeros(num_rows),
        rng.integers(256, size=(sample_mask_bytes, num_rows), dtype=np.uint8),
    )
    blocks = [
        BinnedBlock(*(array[..., start : start + block_rows] for array in arrays))
        for start in range(0, num_rows, block_rows)
    ]
    return spark.sparkContext.parallelize([blocks, []], 2).flatMap(list)


def test_cached_blocks_are_deserialized_and_omit_sample_masks_for_later_trees(
    spark, monkeypatch
):
    original_persist, cache_stats = RDD.persist, []

    def persist_spy(blocks, storage_level):
        if storage_level.useMemory:
            cache_stats.append(
                (storage_level.deserialized, len(pickle.dumps(blocks.first())))
            )
        return original_persist(blocks, storage_level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    assert (
        len(
            histograms.fit_trees(
                generate_random_blocks(spark, 1_000, 1_000, 100), BINS, 9, 1, 0.05
            )
        )
        == 9
    )
    assert cache_stats and all(
        deserialized and size < 20 * 1_000 for deserialized, size in cache_stats
    )


def test_trees_do_not_depend_on_block_sizes_or_checkpoints(spark, monkeypatch):
    expected = histograms.fit_trees(
        generate_random_blocks(spark, 150_000, 60_000, 3), BINS, 18, 3, 0.05
    )
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 8)
    assert (
        histograms.fit_trees(
            generate_random_blocks(spark, 150_000, 7_000, 3), BINS, 18, 3, 0.05
        )
        == expected
    )
