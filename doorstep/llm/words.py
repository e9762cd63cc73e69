"""Split texts into words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.ragged import GOLDEN_RATIO_64, ByteWindows, Ragged, ragged_ranges

WORD_CHARACTER = r"[\pL\pN\pM]"


def word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes. Runs never cross text boundaries."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


class Words:
    """The lowercased words of each text, where a word is a run of letters and digits in any script."""

    def __init__(self, texts: pa.Array) -> None:
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
        data, offsets = Ragged.of_texts(pc.utf8_lower(cleaned))
        self._starts, ends = word_spans(
            (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F), offsets
        )
        self._windows, self._offsets = ByteWindows(data), np.searchsorted(
            self._starts, offsets
        )
        self.byte_lengths = ends - self._starts

    def hashed(self, prefix_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, grouped by text."""
        starts = self._starts
        lengths = self.byte_lengths.clip(0, prefix_bytes)
        hashes = _mix_bits(self._windows.read(starts, lengths))
        # For longer words, add a hash of each additional 8-byte chunk and its offset.
        long_words = np.flatnonzero(lengths > 8)
        chunks = ragged_ranges(np.ones_like(long_words), (lengths[long_words] - 1) // 8)
        word_indices = long_words[chunks.owners()]
        byte_offsets = 8 * chunks.values
        chunk_hashes = _mix_bits(
            self._windows.read(
                starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
        )
        np.add.at(
            hashes, word_indices, _mix_bits(chunk_hashes + byte_offsets.view(np.uint64))
        )
        return Ragged(hashes, self._offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that every input bit affects the high bits."""
    values = values * GOLDEN_RATIO_64
    return (values ^ values >> 32) * GOLDEN_RATIO_64
