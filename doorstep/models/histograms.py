"""Histogram-based gradient boosting, aggregated on the executors over cached blocks of all training rows.

The loss, thresholds, row subsampling and split selection match Spark's ``GBTClassifier``, and so do the trees, except
that ties go to the first split where Spark's choice depends on rounding error. Residuals are quantized and summed as
integers, so the sums are exact on any cluster. This allows histogram subtraction: only the smaller child of a split is
aggregated, and its sibling's histogram is derived from the parent's.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import add, or_

import numpy as np
from pyspark import RDD, StorageLevel

from doorstep.models.binning import (
    BLOCK_ROWS,
    TREES_PER_DRAW,
    FeatureBins,
    BinnedBlock,
    column_widths,
)

# Checkpoint interval. After an executor is lost, these trees are reapplied to its rows rather than refitted.
_TREES_PER_CHECKPOINT = 8 * TREES_PER_DRAW
# PySpark compresses a serialized cache, so every pass would spend longer decompressing than aggregating.
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_MAX_RESIDUAL = 4.0
# A 64-bit word packs a block's row count (high bits) and residual sum (low bits), with residuals offset to be >= 0.
_SUM_BITS = 64 - BLOCK_ROWS.bit_length()
_MAX_QUANTIZED_VALUE = 2 ** (_SUM_BITS - BLOCK_ROWS.bit_length() - 1)
_QUANTIZATION_STEP = _MAX_RESIDUAL / _MAX_QUANTIZED_VALUE
# Any smaller gain is just rounding error between two equal means.
_MIN_GAIN = 1e-24
# Above this many partitions, use treeReduce to merge partial sums on the executors first.
_MAX_DIRECT_REDUCE_PARTITIONS = 64


@dataclass
class Node:
    """A tree node: its sampled row count, sum of residuals, sum of squared residuals and split, if any."""

    rows: int = 0
    total: float = 0.0
    squares: float = 0.0
    gain: float = -1.0
    feature: int = -1
    split: int = -1
    children: tuple[int, ...] = ()


@dataclass
class Tree:
    """A tree's weight in the ensemble, and its nodes in breadth-first order."""

    weight: float
    nodes: list[Node] = field(default_factory=lambda: [Node()])

    def outputs(self) -> np.ndarray:
        return np.array(
            [self.weight * node.total / (node.rows or 1) for node in self.nodes]
        )


class _TreeRouter:
    """Routes rows to tree leaves, lazily computing and caching unpacked features and split outcomes."""

    def __init__(self, features: Sequence[FeatureBins], codes: np.ndarray) -> None:
        self.features = features
        self.codes = codes
        self.unpacked = {}
        self.answers = {}

    def _goes_right(self, feature: int, split: int) -> np.ndarray:
        if (feature, split) not in self.answers:
            bins = self.features[feature]
            if feature not in self.unpacked:
                self.unpacked[feature] = bins.unpack(self.codes)
            self.answers[feature, split] = bins.goes_right(
                split, self.unpacked[feature]
            ).view(np.uint8)
        return self.answers[feature, split]

    def leaves(self, tree: Tree) -> np.ndarray:
        node_ids = np.zeros(self.codes.shape[1], np.min_scalar_type(len(tree.nodes)))
        for node_id, node in enumerate(tree.nodes):
            if node.children:
                offsets = self._goes_right(
                    node.feature, node.split
                ) + node_ids.dtype.type(node.children[0] - node_id)
                if node_id:
                    offsets *= (node_ids == node_id).view(np.uint8)
                node_ids += offsets
        return node_ids

    def added(self, trees: Iterable[Tree], margins: np.ndarray) -> np.ndarray:
        """Return the margins with each tree's output added in order."""
        for tree in trees:
            outputs = tree.outputs().take(
                self.leaves(tree).astype(np.intp), mode="clip"
            )
            margins = np.add(margins, outputs, out=outputs)
        return margins


def _compute_residuals(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Compute the negative gradient of the log loss."""
    scaled_labels = (2 * labels).astype(float)
    odds = scaled_labels * margins
    with np.errstate(over="ignore"):
        np.exp(odds, out=odds)
    odds += 1
    scaled_labels *= _MAX_RESIDUAL / 2
    return np.divide(scaled_labels, odds, out=odds)


def _concatenate_parts(parts: Sequence[list[np.ndarray]]) -> list[np.ndarray]:
    return (
        parts[0]
        if len(parts) == 1
        else [np.concatenate(column, axis=-1) for column in zip(*parts)]
    )


def _sum_rdd(parts: RDD) -> np.ndarray:
    return (
        parts.reduce(add)
        if parts.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS
        else parts.treeReduce(add)
    )


@dataclass(frozen=True)
class _TreeBatch:
    """The ``trees`` from index ``first`` on, which share a sample mask byte and are not yet in the blocks' margins."""

    features: Sequence[FeatureBins]
    first: int
    trees: list[Tree]

    def _targets(
        self, index: int, labels: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Return the regression targets: labels for the ensemble's first tree, residuals for the rest."""
        return (
            _compute_residuals(labels, margins)
            if self.first + index
            else labels.astype(float)
        )

    def _drawn_rows(
        self, node_ids: Sequence[int], blocks: Iterable[BinnedBlock]
    ) -> Iterator[list[np.ndarray]]:
        """Yield rebatched codes, labels, margins and leaf ids of sampled rows in the given leaves of the last tree."""
        buffer = []
        buffered_rows = 0
        tree_bit = 1 << len(self.trees) - 1
        for codes, labels, margins, sample_masks in blocks:
            leaf_ids = _TreeRouter(self.features, codes).leaves(self.trees[-1])
            indices = np.flatnonzero(
                (sample_masks[0] & tree_bit > 0)
                & reduce(or_, (leaf_ids == node_id for node_id in node_ids))
            )
            if buffered_rows + len(indices) > BLOCK_ROWS:
                yield _concatenate_parts(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(
                [
                    column.take(indices, axis=-1, mode="clip")
                    for column in (codes, labels, margins, leaf_ids)
                ]
            )
            buffered_rows += len(indices)
        if buffered_rows:
            yield _concatenate_parts(buffer)

    def histograms(
        self, node_ids: Sequence[int], blocks: Iterable[BinnedBlock]
    ) -> Iterator[np.ndarray]:
        """Yield sampled row counts and quantized residual sums by feature bin for the given leaves of the last tree."""
        widths, (*previous_trees, current_tree) = (
            column_widths(self.features),
            self.trees,
        )
        node_slots = np.zeros(
            len(current_tree.nodes), np.min_scalar_type(len(node_ids) * max(widths))
        )
        node_slots[node_ids] = range(len(node_ids))
        joint_histograms = [
            np.zeros((2, len(node_ids) * width), np.int64) for width in widths
        ]
        for codes, labels, margins, leaf_ids in self._drawn_rows(node_ids, blocks):
            if len(node_ids) > 1:
                row_slots = node_slots.take(leaf_ids.astype(np.intp), mode="clip")
                indices_by_column = [
                    column + row_slots * width for column, width in zip(codes, widths)
                ]
            else:
                indices_by_column = codes
            targets = self._targets(
                len(previous_trees),
                labels,
                _TreeRouter(self.features, codes).added(previous_trees, margins),
            )
            targets *= 1 / _QUANTIZATION_STEP
            packed = np.rint(targets, out=targets).astype(np.int64)
            packed += 2**_SUM_BITS + _MAX_QUANTIZED_VALUE
            for bin_indices, width, (counts, sums) in zip(
                indices_by_column, widths, joint_histograms
            ):
                packed_totals = np.zeros(len(counts), np.uint64)
                np.add.at(
                    packed_totals, bin_indices.astype(np.intp), packed.view(np.uint64)
                )
                block_counts = (packed_totals >> _SUM_BITS).view(np.int64)
                counts += block_counts
                sums += (packed_totals & 2**_SUM_BITS - 1).view(
                    np.int64
                ) - block_counts * _MAX_QUANTIZED_VALUE
        by_feature = (
            joint_histograms[bins.column]
            .reshape(2, len(node_ids), -1, bins.size, bins.stride)
            .sum(axis=(2, 4))
            for bins in self.features
        )
        yield np.concatenate(list(by_feature), axis=2).swapaxes(0, 1)

    def advance(
        self, blocks: Iterable[tuple[BinnedBlock, np.ndarray]]
    ) -> Iterator[tuple[BinnedBlock, np.ndarray]]:
        """Yield each block with updated margins, and its quantized sums of squared residuals by tree and leaf."""
        for block, _ in blocks:
            router = _TreeRouter(self.features, block.codes)
            margins = block.margins.copy()
            sum_squares = []
            for index, tree in enumerate(self.trees):
                leaf_ids = router.leaves(tree).astype(np.intp)
                sampled_targets = self._targets(index, block.labels, margins) * (
                    block.draws[0] >> index & 1
                )
                sum_squares.append(
                    np.bincount(
                        leaf_ids,
                        np.rint(sampled_targets**2 * (1 / _QUANTIZATION_STEP)),
                        len(tree.nodes),
                    )
                )
                margins += tree.outputs().take(leaf_ids, mode="clip")
            yield block._replace(
                margins=margins, draws=block.draws[1:]
            ), np.concatenate(sum_squares).astype(np.int64)

    def record_squares(self, leaf_sum_squares: np.ndarray) -> None:
        for node, quantized_sum in zip(
            (node for tree in self.trees for node in tree.nodes),
            leaf_sum_squares.tolist(),
        ):
            node.squares = quantized_sum * _QUANTIZATION_STEP
        for tree in self.trees:
            for node in reversed(tree.nodes):
                node.squares += sum(
                    tree.nodes[child].squares for child in node.children
                )

    def _split(self, nodes: list[Node], node_id: int, histogram: np.ndarray) -> None:
        """Apply the split with the highest variance reduction, or leave the node as a leaf if no split has any gain."""
        node = nodes[node_id]
        by_feature = np.split(
            histogram, np.cumsum([bins.size for bins in self.features])[:-1], axis=1
        )
        row_count, quantized_sum = by_feature[0].sum(axis=1).tolist()
        node.rows, node.total = row_count, quantized_sum * _QUANTIZATION_STEP
        left_stats = [
            bins.left_totals(by_bin) for bins, by_bin in zip(self.features, by_feature)
        ]
        left_counts, left_sums = np.concatenate(left_stats, axis=1)
        right_counts = row_count - left_counts
        right_sums = quantized_sum - left_sums
        mean_diffs = (
            left_sums / np.maximum(left_counts, 1)
            - right_sums / np.maximum(right_counts, 1)
        ) * _QUANTIZATION_STEP
        gains = (left_counts / row_count) * (right_counts / row_count) * mean_diffs**2
        if gains.max(initial=0) > _MIN_GAIN:
            best = gains.argmax()
            splits = [
                (feature, split)
                for feature, stats in enumerate(left_stats)
                for split in range(stats.shape[1])
            ]
            node.feature, node.split = splits[best]
            node.gain, node.children = float(gains[best]), (len(nodes), len(nodes) + 1)
            for counts, sums in ((left_counts, left_sums), (right_counts, right_sums)):
                nodes.append(
                    Node(int(counts[best]), int(sums[best]) * _QUANTIZATION_STEP)
                )

    def grow(self, blocks: RDD, weight: float, depth: int) -> None:
        """Fit and append a tree, making one pass over the blocks per level."""
        self.trees.append(Tree(weight))
        nodes, ids_to_scan, parent_histograms = self.trees[-1].nodes, [0], {}
        for _ in range(max(depth, 1)):
            histograms = dict(
                zip(
                    ids_to_scan,
                    _sum_rdd(
                        blocks.mapPartitions(partial(self.histograms, ids_to_scan))
                    ),
                )
            )
            for (left, right), histogram in parent_histograms.items():
                smaller, larger = (left, right) if left in histograms else (right, left)
                histograms[larger] = histogram - histograms[smaller]
            for node_id in sorted(histograms):
                self._split(nodes, node_id, histograms[node_id])
            parent_histograms = {
                nodes[node_id].children: histogram
                for node_id, histogram in histograms.items()
                if nodes[node_id].children
            }
            if not (
                ids_to_scan := [
                    min(children, key=lambda node_id: nodes[node_id].rows)
                    for children in parent_histograms
                ]
            ):
                break
        if not depth:
            nodes[:] = [Node(nodes[0].rows, nodes[0].total)]


def _select_batch_sample_masks(
    trees: int, block: BinnedBlock
) -> tuple[BinnedBlock, None]:
    """Drop the sample masks of later trees from a block, since they would double the data read on each pass."""
    return block._replace(draws=block.draws[: math.ceil(trees / TREES_PER_DRAW)]), None


def _update_margins(
    features: Sequence[FeatureBins], trees: Sequence[Tree], block: BinnedBlock
) -> BinnedBlock:
    """Return the block with the trees' outputs added to its margins and their sample masks dropped."""
    margins = _TreeRouter(features, block.codes).added(trees, block.margins)
    return block._replace(
        margins=margins, draws=block.draws[len(trees) // TREES_PER_DRAW :]
    )


def _fit_tree_group(
    blocks: RDD,
    features: Sequence[FeatureBins],
    tree_ids: range,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit the trees in ``tree_ids`` on a cached copy of the blocks that holds only the data they need."""
    fitted_trees: list[Tree] = []
    cached_rdds = [
        blocks.map(partial(_select_batch_sample_masks, len(tree_ids))).persist(
            _CACHE_STORAGE_LEVEL
        )
    ]
    try:
        for start in tree_ids[::TREES_PER_DRAW]:
            batch = _TreeBatch(features, start, [])
            for tree_id in range(start, min(tree_ids.stop, start + TREES_PER_DRAW)):
                batch.grow(
                    cached_rdds[0].keys(), learning_rate if tree_id else 1.0, depth
                )
            fitted_trees += batch.trees
            cached_rdds.append(
                cached_rdds[0]
                .mapPartitions(batch.advance)
                .persist(_CACHE_STORAGE_LEVEL)
            )
            batch.record_squares(_sum_rdd(cached_rdds[1].values()))
            cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return fitted_trees


def fit_trees(
    blocks: RDD,
    features: Sequence[FeatureBins],
    trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees to the rows in ``blocks``. The first has weight 1, and the rest are weighted by the learning rate.

    The blocks holding the sample masks of all trees are persisted on disk and rewritten only at checkpoints.
    """
    fitted_trees: list[Tree] = []
    persisted_rdds = [blocks.persist(StorageLevel.DISK_ONLY)]
    try:
        for start in range(0, trees, _TREES_PER_CHECKPOINT):
            if start:
                updated_blocks = persisted_rdds[0].map(
                    partial(
                        _update_margins, features, fitted_trees[-_TREES_PER_CHECKPOINT:]
                    )
                )
                persisted_rdds.append(updated_blocks.persist(StorageLevel.DISK_ONLY))
                updated_blocks.checkpoint()
            tree_ids = range(start, min(trees, start + _TREES_PER_CHECKPOINT))
            fitted_trees += _fit_tree_group(
                persisted_rdds[-1], features, tree_ids, depth, learning_rate
            )
            if start:
                persisted_rdds.pop(0).unpersist()
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return fitted_trees
