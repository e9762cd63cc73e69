"""Write and read a corpus as compressed token ids, sorted by ``doc_id``.

A token directory contains two tables. ``blocks`` has one row per range-coded block of whole documents (see
``range_coder``), with their ids and lengths. Parquet is only a container for the blocks, so that Spark's commit
protocol handles executor loss and any file system is supported. ``parts`` is written last and records each
partition's global token offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from doorstep.llm.ragged import Ragged
from doorstep.llm.range_coder import decode_block, encode_block
from doorstep.llm.tasks import iter_text_chunks
from doorstep.llm.tokenizer import SharedTokenizer
from doorstep.session import distribute_package
from doorstep.sources.literals import literal_long_array, create_small_dataframe
from doorstep.sources.scratch import SMALL_ROW_GROUP_OPTIONS

_BLOCKS_SCHEMA = "start_in_part bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_PARTS_SCHEMA = "part int, start bigint, n_ids bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    block_ids: int = 1 << 22,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write blocks of about ``block_ids`` tokens to a new directory.

    A null or empty text yields only the end id. Documents are never split, so a long one enlarges its block. Rows
    with duplicate ``doc_id`` values are all written, sorted by text, and null ids sort first. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"][rows], tokenizer.encode_documents(texts, end_id))
            for batch in batches
            for rows, texts in iter_text_chunks(batch["text"])
        )
        start = 0
        for doc_ids, tokens in _group_into_blocks(chunks, block_ids):
            ids = np.concatenate([chunk.values for chunk in tokens])
            doc_metadata = pa.concat_arrays(doc_ids), np.concatenate(
                [chunk.lengths() for chunk in tokens]
            )
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in doc_metadata
            ]
            names = ["start_in_part", "n_ids", "doc_ids", "lengths", "block"]
            yield pa.record_batch(
                [[start], [len(ids)], *columns, [encode_block(ids)]], names
            )
            start += len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    blocks = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_batches, _BLOCKS_SCHEMA)
    )
    writer = blocks.withColumn("part", spark_partition_id()).write.options(
        **SMALL_ROW_GROUP_OPTIONS
    )
    writer.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/blocks", compression="none"
    )

    sizes = _part_sizes(_read_blocks(docs.sparkSession, path))
    starts = np.cumsum([0, *sizes.values()]).tolist()
    create_small_dataframe(
        docs.sparkSession, list(zip(sizes, starts, sizes.values())), _PARTS_SCHEMA
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A missing file or corrupt block raises an error.
    """
    distribute_package(spark)
    blocks = _read_blocks(spark, path)
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect()
    if _part_sizes(blocks) != {row.part: row.n_ids for row in parts}:
        raise ValueError(f"The token files in {path} are incomplete.")
    starts = {row.part: row.start for row in parts}
    part_start = literal_long_array(
        starts.get(part, 0) for part in range(max(starts, default=0) + 1)
    )[col("part")]
    with_offsets = blocks.select(
        (part_start + col("start_in_part")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return with_offsets.mapInArrow(
        _decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _group_into_blocks(
    chunks: Iterable[tuple[pa.Array, Ragged]], block_ids: int
) -> Iterator[tuple[list, list]]:
    doc_ids, tokens, token_count = [], [], 0
    for chunk_doc_ids, chunk_tokens in chunks:
        doc_ids.append(chunk_doc_ids)
        tokens.append(chunk_tokens)
        token_count += len(chunk_tokens.values)
        if token_count >= block_ids:
            yield doc_ids, tokens
            doc_ids, tokens, token_count = [], [], 0
    if token_count:
        yield doc_ids, tokens


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            tokens = Ragged.of_lengths(
                decode_block(block.as_py()), lengths.values.to_numpy()
            )
            buffers = [
                None,
                pa.py_buffer(tokens.offsets * tokens.values.itemsize),
                pa.py_buffer(tokens.values),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            )
            columns = [
                doc_ids.values,
                start.as_py() + tokens.offsets[:-1],
                lengths.values,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS_SCHEMA}, part int").parquet(f"{path}/blocks")


def _part_sizes(blocks: DataFrame) -> dict[int, int]:
    """Return token counts by partition, in partition order. Collects one row per write task to the driver."""
    return dict(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
