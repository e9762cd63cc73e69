"""Exact top-k inner-product search over sharded ball trees.

Vectors are hash-partitioned into shards, each indexed once, and queries into blocks. Each task searches one shard for
one block. Shards are processed in waves of increasing size. After each wave, a query's current k-th best result
becomes the lower bound for later shards, which prunes tree nodes and limits the shuffle to viable candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from doorstep.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopK
from doorstep.session import distribute_package
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import materialize_as_parquet

_WAVE_GROWTH = 8
# Limits the number of replicated trees and queries shuffled in one wave.
_SEARCHES_PER_WAVE = 100_000


def quantise(embedding: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` elementwise. Return null if the vector is null or has a null or non-finite element."""
    all_finite = forall(
        embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties are broken by the smaller id. Rows with a null id, vector or element are dropped, ids are
    deduplicated by keeping the smallest vector, and shorter vectors are zero-padded. The result is empty if either
    input is. ``shard_rows``, ``block_rows`` and ``leaf_rows`` affect performance only.
    """
    distribute_package(vectors.sparkSession)
    queries = _prepare_vectors(queries, "queries")
    vectors = _prepare_vectors(vectors, "vectors")
    vector_count, dim = vectors.agg(
        count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    shard_count = vector_count // shard_rows + 1
    block_count = queries.count() // block_rows + 1

    def build_index(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_rows
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        top_k = TopK(
            block["score"].fill_null(NO_SCORE).to_numpy(),
            block["vec_id"].fill_null(NO_ID).to_numpy(),
            k,
        )
        for tree in shard["tree"]:
            BallTree.from_bytes(tree.as_py()).search(
                query_ids, _to_matrix(block["vector"], dim), top_k
            )
        query_indices, vec_ids, scores = top_k.above_floor()
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )

    sharded = vectors.withColumn("shard", _hash_bucket("vec_id", shard_count))
    trees = materialize_as_parquet(
        sharded.groupBy("shard").applyInArrow(build_index, "shard int, tree binary"),
        "ball-trees",
    )
    queries = queries.select(
        col("vec_id").alias("query_id"),
        "vector",
        _hash_bucket("vec_id", block_count).alias("block"),
    )
    top_matches = create_small_dataframe(
        vectors.sparkSession,
        [],
        "query_id bigint, rank int, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    first_shard = 0
    while first_shard < shard_count:
        last_shard = min(
            shard_count - 1,
            _WAVE_GROWTH * first_shard,
            first_shard + _SEARCHES_PER_WAVE // block_count,
        )
        wave_trees = trees.filter(
            col("shard").between(first_shard, last_shard)
        ).withColumn("block", _explode_range(0, block_count - 1))
        query_bounds = queries.join(
            top_matches.filter(col("rank") == k), "query_id", "left"
        ).withColumn("shard", _explode_range(first_shard, last_shard))
        cogrouped = wave_trees.groupBy("shard", "block").cogroup(
            query_bounds.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        )
        ranked = candidates.unionByName(top_matches.drop("rank")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        top_matches = materialize_as_parquet(ranked.filter(col("rank") <= k), "leaders")
        first_shard = last_shard + 1
    return top_matches


def _prepare_vectors(df: DataFrame, scratch_name: str) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize_as_parquet(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), scratch_name
    )


def _hash_bucket(key: str, bucket_count: int) -> Column:
    return pmod(xxhash64(key), bucket_count).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Extra query elements would only multiply zeros."""
    vectors = pc.list_slice(vectors.combine_chunks(), 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
