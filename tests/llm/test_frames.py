"""Tests for filtering and deduplicating rows by key."""

from pyspark.sql.functions import expr, struct

from doorstep.llm.frames import filter_and_deduplicate
from doorstep.llm.queries import BYTE_VOCABULARY
from doorstep.llm.token_counts import TokenCountCache, count_tokens
from doorstep.llm.tokenizer import SharedTokenizer, tokenizer_path
from tests.llm.corpus import sort_rows, create_partitioned_df, collect_sorted_tuples


def test_duplicate_key_keeps_first_text_in_sort_order(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (3, "c"),
        (4, "out"),
        (4, "out"),
        (None, "z"),
        (None, "y"),
    ]
    docs = create_partitioned_df(spark, rows)
    key = struct("doc_id")
    deduplicated_df = filter_and_deduplicate(
        docs, key, docs.select(key.alias("key"), expr("NOT doc_id <=> 4").alias("keep"))
    )
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [(1, "a"), (2, None), (3, "c"), (None, "y")]
    )


def test_duplicate_texts_are_encoded_and_cached_once(spark, tmp_path):
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(BYTE_VOCABULARY))
    cache = TokenCountCache(spark, str(tmp_path))
    docs = create_partitioned_df(
        spark, [(1, "again")] * 50 + [(2, "again"), (3, "once")]
    )
    assert count_tokens(docs, tokenizer, cache).count() == 52
    assert cache.read(tokenizer.version).count() == 2
