"""Helpers for running the package's vectorised code in Spark tasks on size-limited chunks of input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from doorstep.session import distribute_package

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield a (row slice, texts) pair for each consecutive chunk.

    Nulls become empty strings. Texts are never split, so an oversized text gets its own chunk.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + CHUNK_BYTES,
                "right",
            )
        )
        rows = slice(start, min(max(stop, start + 1), start + CHUNK_ROWS))
        yield rows, texts[rows]
        start = rows.stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk from ``iter_text_chunks``.

    ``func`` must return one value per text.
    """
    distribute_package(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return arrow_udf(apply_in_chunks, return_type)
