"""Ragged arrays: variable-length rows stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The standard multiplicative hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def as_texts(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, buffers)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


class ByteWindows:
    """Reads up to eight bytes at any buffer offset as a uint64, so short strings can be compared in one operation."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._windows[starts] & _LOW_BYTES.take(lengths, mode="clip")
