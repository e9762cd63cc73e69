"""Compare ball-tree search with brute-force search."""

import numpy as np
import pytest

from doorstep.llm import queries
from doorstep.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopK
from doorstep.llm.definitions import NEAREST_EMBEDDINGS_SQL
from doorstep.llm.vector_search import quantise, top_inner_products
from tests.llm.corpus import (
    query_duckdb_tuples,
    sort_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_search(query_rows, rows, k):
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


def search_tree(vectors, num_queries, k, floor=NO_SCORE):
    ids = np.arange(len(vectors))
    top_k = TopK(np.full(num_queries, floor), np.full(num_queries, NO_ID), k)
    tree = BallTree.from_bytes(BallTree.build(ids, vectors, leaf_rows=16).to_bytes())
    return top_k, tree.search(ids[:num_queries], vectors[:num_queries], top_k)


@pytest.mark.parametrize("largest", [1, 60, 128, 10**9])
def test_tree_search_is_exact_with_ties_and_beyond_double_precision(largest):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (700, 5))
    rows = list(enumerate(vectors.tolist()))
    query_ids, ids, scores = search_tree(vectors, 40, k=7)[0].above_floor()
    assert list(zip(query_ids, ids, scores)) == [
        (query_id, *hit) for query_id, _, *hit in brute_force_search(rows[:40], rows, 7)
    ]


def test_bounds_prune_most_inner_products_with_clusters_duplicates_or_score_threshold():
    rng = np.random.default_rng(2)
    clustered = rng.integers(-60, 60, (30, 16))[np.arange(6_000) % 30] + rng.integers(
        -2, 3, (6_000, 16)
    )
    assert search_tree(clustered, 100, k=5)[1] < 0.3 * 100 * 6_000
    assert search_tree(clustered, 100, k=5, floor=10**6)[1] == 0
    assert (
        search_tree(np.tile([3, -4, 5], (6_000, 1)), 100, k=5)[1] < 0.02 * 100 * 6_000
    )


def test_rejects_vectors_whose_scores_would_overflow():
    with pytest.raises(ValueError, match="too long"):
        search_tree(np.full((2, 4), 2**31), 1, k=1)


def test_sharded_search_matches_brute_force_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (600, 4))
    vectors[::3] = [3, 3, -3, 2]
    rows = [(7 * i - 900, vector) for i, vector in enumerate(vectors.tolist())]
    queries_df = create_partitioned_df(spark, rows[::11], VECTORS_SCHEMA)
    candidates_df = create_partitioned_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(
        queries_df, candidates_df, k=60, shard_rows=50, block_rows=20, leaf_rows=4
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force_search(rows[::11], rows, 60)
    )


def test_handles_invalid_rows_duplicate_ids_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [0, 0]), (3, []), (4, [-5]), (5, [1, 2])]
    dirty_rows = [
        *valid_rows,
        valid_rows[0],
        (5, [9, 9]),
        (6, None),
        (7, [1, None]),
        (None, [8, 8]),
    ]
    higher_dim_rows = [(9, [1, 1, 1])]
    result_df = top_inner_products(
        create_partitioned_df(spark, dirty_rows + higher_dim_rows, VECTORS_SCHEMA),
        create_partitioned_df(spark, dirty_rows, VECTORS_SCHEMA),
        block_rows=2,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force_search(valid_rows + higher_dim_rows, valid_rows, 20)
    )


@pytest.mark.parametrize(
    ("asking", "rows"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, asking, rows):
    assert (
        collect_sorted_tuples(
            top_inner_products(
                create_partitioned_df(spark, asking, VECTORS_SCHEMA),
                create_partitioned_df(spark, rows, VECTORS_SCHEMA),
            )
        )
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [float("nan")],
        [1.0, float("-inf")],
        [None, 1.0],
        None,
    ]
    df = create_partitioned_df(
        spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<double>"
    )
    assert [
        vector
        for _, vector in collect_sorted_tuples(df, "vec_id", quantise("embedding", 64))
    ] == [[32, -1, 63], *[None] * 4]


def test_nearest_embeddings_matches_sql_on_sample_data(spark, shop):
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, shop)
    ) == query_duckdb_tuples(NEAREST_EMBEDDINGS_SQL, shop, "embeddings")
