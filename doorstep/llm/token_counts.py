"""Token counting with a cache keyed by content digest, to avoid re-encoding a text with the same tokenizer."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from doorstep.llm.frames import filter_and_deduplicate
from doorstep.llm.tasks import make_text_udf
from doorstep.llm.tokenizer import SharedTokenizer
from doorstep.operators.skew import lookup
from doorstep.sources import hadoop
from doorstep.sources.literals import create_empty_dataframe
from doorstep.sources.scratch import materialize_as_parquet

_COUNTS_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"


@dataclass(frozen=True)
class TokenCountCache:
    """An append-only Parquet table of token counts keyed by content digest, partitioned by tokenizer version digest."""

    spark: SparkSession
    folder: str

    def read(self, version: str) -> DataFrame:
        """Read the cached counts. Concurrent jobs may have appended duplicate digests, with identical counts."""
        if not hadoop.find(self.spark, self.folder, f"tokenizer={version}"):
            return create_empty_dataframe(
                self.spark, StructType.fromDDL(_COUNTS_SCHEMA)
            )
        return (
            self.spark.read.schema(_COUNTS_SCHEMA)
            .parquet(self.folder)
            .filter(col("tokenizer") == version)
        )

    def append(self, counts: DataFrame, version: str) -> None:
        counts.withColumn("tokenizer", lit(version)).write.parquet(
            self.folder, "append", partitionBy="tokenizer"
        )


def count_tokens(
    docs: DataFrame, tokenizer: SharedTokenizer, cache: TokenCountCache
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the cache-hit flag ``cached`` for each input row.

    Texts are keyed by SHA-256, after only those normalisations that cannot change a count: null to empty string and
    UTF-8 encoding. For each uncached digest, one row with the smallest id is tokenized and its count is appended to
    the cache. Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    content = coalesce("text", lit(""))
    key = struct("doc_id", unhex(sha2(content, 256)).alias("digest"))
    keyed = materialize_as_parquet(
        docs.select(
            key.alias("key"), octet_length(content).cast("bigint").alias("n_bytes")
        ),
        "digests",
    )
    doc_digests = keyed.select("key.*", "n_bytes")

    def join_cached_counts(digests: DataFrame) -> DataFrame:
        counts = (
            cache.read(tokenizer.version)
            .groupBy("digest")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )
        return digests.join(counts, "digest", "left")

    distinct_digests = join_cached_counts(
        doc_digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    distinct_digests = materialize_as_parquet(
        distinct_digests.select(
            "digest", "first_id", col("n_tokens").isNotNull().alias("cached")
        ),
        "contents",
    )
    keep_flags = lookup(
        doc_digests, distinct_digests, "digest", spread_by="doc_id"
    ).select(
        struct("doc_id", "digest").alias("key"),
        expr("NOT cached AND doc_id <=> first_id").alias("keep"),
    )
    count_udf = make_text_udf(
        lambda texts: pa.array(tokenizer.encode(texts).lengths()), "bigint"
    )
    cache_misses = filter_and_deduplicate(
        docs.select("doc_id", "text"), key, keep_flags
    )
    cache.append(
        cache_misses.select(
            key["digest"].alias("digest"), count_udf("text").alias("n_tokens")
        ),
        tokenizer.version,
    )
    doc_counts = lookup(
        doc_digests, join_cached_counts(distinct_digests), "digest", spread_by="doc_id"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
