"""Exact per-order SHAP values for the boosted trees.

Follows Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles" (2018): a split on a
feature outside the coalition averages both branches, weighted by training row count. Interaction effects are divided
among the features involved. Each source feature is one player, so a column's one-hot indicators count together.

SHAP values are additive over leaves, and a leaf's contribution depends only on which features satisfy its path splits.
Explaining an order therefore takes one small table lookup per leaf, at any depth, in Arrow batches and with no shuffle.
For a tree with few distinct splits, the leaf tables are pre-aggregated, leaving one lookup per feature it uses.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, exp, lit

from doorstep.functions.columns import total
from doorstep.models.boosted import BoostedTrees
from doorstep.session import distribute_package

# Spark's GBT margin is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0

# The outcomes of this many splits fit in a one-byte bitmask.
_MAX_TABULATED_QUESTIONS = 8


class _PathSplit(NamedTuple):
    """A split on the path to a leaf: vector index, threshold, branch taken and that branch's training row fraction."""

    place: int
    limit: float
    goes_left: bool
    share: float


class _Leaf(NamedTuple):
    """A leaf's output in log-odds, and the splits on its path grouped by player."""

    output: float
    turns: dict[int, tuple[_PathSplit, ...]]

    def shares(self) -> np.ndarray:
        return np.array(
            [
                np.prod([split.share for split in splits])
                for splits in self.turns.values()
            ]
        )

    def shapley_values(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return SHAP values by player (rows) and bitmask (columns); a set bit means that player's splits all hold.

        The probability of reaching the leaf is a product of one factor per player: its bit if it is in the coalition,
        else its training row fraction. The Shapley value is then the integral of a polynomial, which Gauss-Legendre
        quadrature computes exactly.
        """
        on_path = bitmasks >> np.arange(len(self.turns))[:, None] & 1
        fractions = self.shares()[:, None]
        integrals = np.zeros(on_path.shape)
        for point, weight in zip(*_QUADRATURE_RULES[len(self.turns) // 2]):
            factors = fractions + (on_path - fractions) * (point + 1) / 2
            integrals += weight / 2 * factors.prod(axis=0) / factors
        return self.output * (on_path - fractions) * integrals


# Enough quadrature points for Spark's maximum tree depth of 30.
_QUADRATURE_RULES = [
    np.polynomial.legendre.leggauss(num_points) for num_points in range(1, 17)
]


def _iter_leaves(
    tree: Mapping[int, Row], scale: float, player_by_index: Sequence[int]
) -> Iterator[_Leaf]:
    queue: list[tuple[Row, dict]] = [(tree[0], {})]
    for node, path in queue:
        if node.leftChild < 0:
            yield _Leaf(node.prediction * scale, path)
            continue
        left = tree[node.leftChild]
        right = tree[node.rightChild]
        index = node.split.featureIndex
        for child in (left, right):
            fraction = child.rawCount / (left.rawCount + right.rawCount)
            split = _PathSplit(
                index, node.split.leftCategoriesOrThreshold[0], child is left, fraction
            )
            queue.append(
                (
                    child,
                    path
                    | {
                        player_by_index[index]: (
                            *path.get(player_by_index[index], ()),
                            split,
                        )
                    },
                )
            )


class _TreeExplainer:
    """Computes SHAP values for one tree, using precomputed lookup tables if it has few distinct splits.

    ``questions`` holds the distinct split conditions as (player, vector index, threshold).
    """

    def __init__(self, leaves: Sequence[_Leaf], players: int) -> None:
        conditions = {
            (player, *split[:2])
            for leaf in leaves
            for player, splits in leaf.turns.items()
            for split in splits
        }
        self.leaves = leaves
        self.questions = sorted(conditions)
        self.tables = None
        if len(conditions) <= _MAX_TABULATED_QUESTIONS:
            bitmasks = np.arange(1 << len(conditions))
            shap_values = np.zeros((players, len(bitmasks)))
            self._add_by_leaf(
                [bitmasks >> bit & 1 == 1 for bit in range(len(conditions))],
                shap_values,
            )
            self.tables = {
                player: shap_values[player] for player, _, _ in self.questions
            }

    def add_values(
        self, goes_left: Sequence[np.ndarray], shap_values: np.ndarray
    ) -> None:
        """Add this tree's contributions to ``shap_values`` in place, given each order's outcome at each split."""
        if self.tables is None:
            return self._add_by_leaf(goes_left, shap_values)
        lookup_keys = np.zeros(shap_values.shape[1], np.uint8)
        for outcomes in reversed(goes_left):
            lookup_keys += lookup_keys + outcomes.view(np.uint8)
        lookup_keys = lookup_keys.astype(np.intp)
        for player, table in self.tables.items():
            shap_values[player] += table.take(lookup_keys, mode="clip")

    def _add_by_leaf(
        self, goes_left: Sequence[np.ndarray], shap_values: np.ndarray
    ) -> None:
        left_masks = {
            condition[1:]: outcomes
            for condition, outcomes in zip(self.questions, goes_left)
        }
        for leaf in self.leaves:
            lookup_keys = np.zeros(shap_values.shape[1], np.intp)
            for bit, splits in enumerate(leaf.turns.values()):
                lookup_keys += (
                    reduce(
                        np.logical_and,
                        (left_masks[split[:2]] == split.goes_left for split in splits),
                    )
                    << bit
                )
            if 1 << len(leaf.turns) <= len(lookup_keys):
                bitmasks = np.arange(1 << len(leaf.turns))
            else:
                bitmasks, lookup_keys = np.unique(lookup_keys, return_inverse=True)
            for player, table in zip(leaf.turns, leaf.shapley_values(bitmasks)):
                shap_values[player] += table.take(lookup_keys)


def _compute_shap_values(
    trees: Sequence[_TreeExplainer], indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute SHAP values of shape (players, orders) from encoded vector indices and values of the same shape."""

    @lru_cache(maxsize=1_024)
    def goes_left(player: int, index: int, threshold: float) -> np.ndarray:
        return values[player] * (indices[player] == index) <= threshold

    shap_values = np.zeros(values.shape)
    for tree in trees:
        tree.add_values(
            [goes_left(*condition) for condition in tree.questions], shap_values
        )
    return shap_values


def explain_orders(
    model: BoostedTrees, orders: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per order, with a ``<feature>_contribution`` in log-odds for each of ``feature_names``.

    The contributions and ``base_log_odds``, which is the same for all orders, sum to ``log_odds``. Its sigmoid is the
    model's uncalibrated ``raw_probability``.
    """
    distribute_package(orders.sparkSession)
    players = model.encoder.sources
    player_by_index = [players.index(entry.source) for entry in model.encoder.inputs]
    weighted_trees = model.weighted_trees(orders.sparkSession)
    leaves_by_tree = (
        list(_iter_leaves(tree, weight * _LOG_ODDS_PER_MARGIN, player_by_index))
        for tree, weight in weighted_trees
    )
    trees = [_TreeExplainer(leaves, len(players)) for leaves in leaves_by_tree]
    base_log_odds = float(
        sum(
            leaf.output * leaf.shares().prod() for tree in trees for leaf in tree.leaves
        )
    )
    contribution_cols = [f"{name}_contribution" for name in feature_names]

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = (
                column.flatten().to_numpy().reshape(-1, len(players)).T.copy()
                for column in batch.columns[1:]
            )
            shap_values = dict(zip(players, _compute_shap_values(trees, *entries)))
            columns = (
                shap_values.get(name, np.zeros(batch.num_rows))
                for name in feature_names
            )
            yield pa.record_batch(
                [batch["order_id"], *columns], names=["order_id", *contribution_cols]
            )

    schema = ", ".join(
        ["order_id string", *(f"{name} double" for name in contribution_cols)]
    )
    encoded = model.encoder.with_entries(orders).select("order_id", "places", "values")
    explained = encoded.mapInArrow(compute_contributions, schema)
    log_odds = base_log_odds + total(map(col, contribution_cols))
    return explained.select(
        "order_id",
        (1 / (1 + exp(-log_odds))).alias("raw_probability"),
        log_odds.alias("log_odds"),
        lit(base_log_odds).alias("base_log_odds"),
        *contribution_cols,
    )
