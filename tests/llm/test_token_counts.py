"""Token counts match the reference tokenizer, and the cache gains exactly one entry per distinct uncached text."""

import hashlib

import pytest

from doorstep.llm import queries
from doorstep.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from doorstep.llm.token_counts import TokenCountCache, count_tokens
from doorstep.llm.tokenizer import SharedTokenizer, tokenizer_path
from doorstep.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    get_reference_token_ids,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "cache"))


def collect_token_counts(spark, cache, rows, vocabulary=BYTE_VOCABULARY):
    return collect_sorted_tuples(
        count_tokens(
            create_partitioned_df(spark, rows),
            SharedTokenizer.load(spark, tokenizer_path(vocabulary)),
            cache,
        )
    )


def compute_expected_counts(rows, cached, vocabulary=BYTE_VOCABULARY):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(vocabulary, text)),
            cached,
        )
        for doc_id, text in rows
    ]


def test_rerun_encodes_only_uncached_texts_unless_tokenizer_changes(spark, cache):
    initial_rows = make_edge_case_documents()
    new_rows = [
        (500, "fresh text"),
        (501, "fresh text"),
        (502, "Fresh text"),
        (-5, "a changed text"),
    ]
    assert collect_token_counts(spark, cache, initial_rows) == sort_rows(
        compute_expected_counts(initial_rows, False)
    )
    initial_cache_size = spark.read.parquet(cache.folder).count()
    assert collect_token_counts(spark, cache, initial_rows + new_rows) == sort_rows(
        compute_expected_counts(initial_rows, True)
        + compute_expected_counts(new_rows, False)
    )
    assert spark.read.parquet(cache.folder).count() == initial_cache_size + 3
    assert collect_token_counts(spark, cache, new_rows, WORD_VOCABULARY) == sort_rows(
        compute_expected_counts(new_rows, False, WORD_VOCABULARY)
    )


def test_cache_hit_skips_encoding(spark, cache):
    # Seed the cache with a fake count to prove that the result comes from the cache.
    cache_entry_df = create_small_dataframe(
        spark,
        [(hashlib.sha256(b"text").digest(), 777)],
        "digest binary, n_tokens bigint",
    )
    cache.append(
        cache_entry_df,
        SharedTokenizer.load(spark, tokenizer_path(BYTE_VOCABULARY)).version,
    )
    assert collect_token_counts(spark, cache, [(1, "text")]) == [(1, 4, 777, True)]


def test_encodes_duplicates_once_when_input_is_too_large_to_broadcast(
    spark, cache, tiny_tasks
):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 2 else 0, 5)) for doc_id in range(700)
    ]
    assert collect_token_counts(spark, cache, rows) == sort_rows(
        compute_expected_counts(rows, False)
    )
    assert spark.read.parquet(cache.folder).count() == 351


def test_empty_input_returns_no_rows(spark, cache):
    assert collect_token_counts(spark, cache, []) == []


def test_sample_corpus_counts_match_reference(spark, small_shop):
    expected = compute_expected_counts(
        read_parquet_rows(small_shop, "documents", "doc_id", "text"), None
    )
    counts = collect_sorted_tuples(queries.document_token_counts(spark, small_shop))
    assert counts == sort_rows((*row[:3], row[2] > 1024) for row in expected)
