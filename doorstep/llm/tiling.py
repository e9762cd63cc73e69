"""Greedy string tiling over hashed words.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993). Tiles match
identical spans of two texts one-to-one and in any order, so a passage is detected even if its sentences are reordered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doorstep.llm.ragged import GOLDEN_RATIO_64

_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    length: int


class RollingHash:
    """Computes Karp-Rabin hashes, modulo 2**64, for all sliding windows of a given length."""

    def __init__(self, words: np.ndarray) -> None:
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]


class _MarkedText:
    """A word sequence with a mask marking the words already covered by tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hash = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of windows that contain no marked words."""
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hash.windows(length)[starts]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common span of unmarked words until none of at least ``min_match`` words remains.

    Ties are broken by earliest position in the item, then in the document.
    """
    item = _MarkedText(item_words)
    doc = _MarkedText(doc_words)
    tiles = []
    length = min(len(item_words), len(doc_words)) + 1
    while length := _longest_match(
        item, doc, min_match, min(length - 1, int((~item.marked).sum()))
    ):
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
            length
        ), doc.free_windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            item_span = slice(item_start, item_start + length)
            if item.marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_hashes == item_hash]:
                doc_span = slice(doc_start, doc_start + length)
                if not doc.marked[doc_span].any() and np.array_equal(
                    item.words[item_span], doc.words[doc_span]
                ):
                    item.marked[item_span] = doc.marked[doc_span] = True
                    tiles.append(Tile(item_start, int(doc_start), length))
                    break
    return tiles


def _longest_match(
    item: _MarkedText, doc: _MarkedText, min_length: int, max_length: int
) -> int:
    """Return the greatest length in the range at which unmarked windows share a hash, or 0 if there is none.

    Uses binary search, trying ``max_length`` first.
    """
    best_length, length = 0, max_length
    while min_length <= max_length:
        if np.isin(item.free_windows(length)[1], doc.free_windows(length)[1]).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length
