"""Longest common subsequence (LCS) in linear memory, using Hirschberg's algorithm (1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence with ``right``."""
    shared = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in shared]
    left, right = [left[i] for i in indices], [item for item in right if item in shared]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _divide_and_conquer_lcs(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in middle]
        + indices[len(indices) - suffix_len :]
    )


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _divide_and_conquer_lcs(left: Sequence[int], right: Sequence[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        (
            _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    second_half = longest_common_subsequence(left[mid:], right[split:])
    return longest_common_subsequence(left[:mid], right[:split]) + [
        mid + i for i in second_half
    ]


def _lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    right = np.asarray(right)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
