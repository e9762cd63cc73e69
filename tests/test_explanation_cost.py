"""Tests for the computational cost of per-order SHAP explanations."""

import numpy as np
import pytest

from doorstep.models import explanations
from doorstep.models.explanations import (
    _compute_shap_values,
    _Leaf,
    _TreeExplainer,
    _PathSplit,
)


def test_shallow_tree_uses_lookup_table_instead_of_per_leaf_computation(monkeypatch):
    low = _PathSplit(0, 0.3, True, 0.3)
    high = _PathSplit(0, 0.3, False, 0.7)
    unset = _PathSplit(2, 0.5, True, 0.6)
    is_set = _PathSplit(2, 0.5, False, 0.4)
    leaves = [
        _Leaf(1.0, {0: (low,)}),
        _Leaf(-2.0, {0: (high,), 1: (unset,)}),
        _Leaf(0.5, {0: (high,), 1: (is_set,)}),
    ]
    indices = np.array([[0, 0, 0, 0], [1, 2, 1, 2]])
    values = np.array([[0.1, 0.3, 0.4, 0.9], [1.0, 1.0, 1.0, 1.0]])
    lookup_explainer = _TreeExplainer(leaves, players=2)
    monkeypatch.setattr(explanations, "_MAX_TABULATED_QUESTIONS", 0)
    expected = _compute_shap_values(
        [_TreeExplainer(leaves, players=2)], indices, values
    )
    monkeypatch.setattr(
        _Leaf, "shapley_values", lambda *_: pytest.fail("visited a leaf")
    )
    assert expected.all() and _compute_shap_values(
        [lookup_explainer], indices, values
    ) == pytest.approx(expected, abs=1e-15)
