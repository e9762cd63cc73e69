"""Pack tokenized documents into training sequences with little padding by solving a cutting-stock problem.

A document is split only if it exceeds the sequence capacity. The packing plan is computed from the histogram of piece
lengths alone, so its size does not grow with the corpus. Pieces are then assigned to sequences by their rank among
pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from doorstep.llm.cutting_stock import Pattern, plan_patterns
from doorstep.llm.frames import with_row_position
from doorstep.llm.ragged import ragged_ranges
from doorstep.llm.tasks import iter_text_chunks
from doorstep.llm.tokenizer import SharedTokenizer
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import materialize_as_parquet

_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split the ids into full-length pieces and a remainder.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text produces only ``end_id``. Duplicate rows are processed
    independently, a null ``doc_id`` is preserved, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                tokens = tokenizer.encode_documents(texts, end_id)
                pieces = ragged_ranges(
                    np.zeros(len(texts), np.int64), -(-tokens.lengths() // capacity)
                )
                doc_indices = pieces.owners()
                starts = pieces.values * capacity
                bounds = np.append(
                    tokens.offsets[doc_indices] + starts, len(tokens.values)
                )
                buffers = [
                    None,
                    pa.py_buffer(bounds * _ID_BYTES),
                    pa.py_buffer(tokens.values.astype("<u4")),
                ]
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_indices), buffers
                ).cast(pa.binary())
                columns = [
                    batch["doc_id"][rows].take(doc_indices),
                    starts,
                    np.diff(bounds),
                    tokens.lengths()[doc_indices],
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = 2048, length_classes: int = 512
) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and a contiguous ``offset``, preserving other columns.

    Lengths are rounded up into ``length_classes`` buckets for planning, which keeps the linear program small at the
    cost of half a bucket width of padding per piece. Pieces in a bucket are ranked by ``doc_id`` and ``start``, so the
    result does not depend on partitioning. Empty input returns an empty result.
    """
    bucket_width = -(-capacity // length_classes)
    n_buckets = capacity // bucket_width
    materialized = materialize_as_parquet(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("piece")
        ),
        "pieces",
    )
    size = least(ceil(col("row.length") / bucket_width), lit(n_buckets))
    piece_sizes = materialized.select(
        "piece", "row.doc_id", "row.start", "row.length", size.alias("size")
    )
    patterns = plan_patterns(
        dict(piece_sizes.groupBy("size").count().collect()), n_buckets
    )

    # Safe to broadcast: the number of runs is bounded by the length classes, regardless of the number of pieces.
    schema = "run_size bigint, run_start bigint, run_end bigint, first_sequence bigint, per_sequence bigint"
    runs = broadcast(
        create_small_dataframe(
            pieces.sparkSession, list(_assignment_runs(patterns)), schema
        )
    )
    pieces_with_runs = with_row_position(
        piece_sizes, "size", "doc_id", "start", "length"
    ).join(
        runs, expr("size = run_size AND position >= run_start AND position < run_end")
    )
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = pieces_with_runs.withColumn(
        "sequence_id", expr("first_sequence + (position - run_start) div per_sequence")
    )
    assignments = assignments.select(
        "piece",
        "sequence_id",
        coalesce(F.sum("length").over(offset_window), lit(0)).alias("offset"),
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    )
    return materialized.join(assignments, "piece").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def _assignment_runs(
    patterns: Sequence[Pattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign pieces, ranked by size, to patterns, yielding one position range for each size in each pattern."""
    first_sequence_ids = np.cumsum(
        [0, *(pattern.copies for pattern in patterns)]
    ).tolist()
    position = 0
    for size, index in sorted(
        (size, index)
        for index, pattern in enumerate(patterns)
        for size in pattern.items
    ):
        items, copies = patterns[index]
        yield size, position, position + copies * items[size], first_sequence_ids[
            index
        ], items[size]
        position += copies * items[size]


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: its pieces' ``doc_ids`` and ``lengths`` in order, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        token_ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        "n_tokens",
        padded_ids.alias("ids"),
    )
