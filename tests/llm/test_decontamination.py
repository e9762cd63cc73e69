"""Tests decontamination against a brute-force greedy tiling reference. All benchmark items are synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.decontamination import (
    SeedIndex,
    TilingConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from doorstep.llm.tiling import greedy_tiles
from doorstep.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id bigint, text string"
short_word_lists = st.lists(st.sampled_from("abc"), max_size=24)


def split_words(text):
    return regex.findall(r"[\pL\pN\pM]+", text.lower())


def compute_reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return length

    while True:
        candidates = (
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        )
        i, j, length = max(candidates, key=lambda tile: tile[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = [0] * length, [1] * length
        tiles.append((i, j, length))


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "Don’t—STOP, ÉTÉ_été\u00a0x2",
        "",
        "abcdefghijklmnopq abcdefghijklmnopr abcdefgh",
        "stop",
        generate_text(1, 900),
    ]
    hashed = Words(pa.array(texts)).hashed()
    word_lists = [split_words(text) for text in texts]
    assert hashed.lengths().tolist() == [len(words) for words in word_lists]
    all_words = sum(word_lists, [])
    assert (
        len(set(all_words))
        == len(np.unique(hashed.values))
        == len(set(zip(all_words, hashed.values)))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(short_word_lists, short_word_lists, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_match):
    hashed = Words(pa.array([" ".join(item), " ".join(doc)])).hashed()
    assert greedy_tiles(
        hashed.row(0), hashed.row(1), min_match
    ) == compute_reference_tiles(item, doc, min_match)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(short_word_lists, max_size=4),
    st.lists(short_word_lists, min_size=1, max_size=4),
    st.integers(1, 4),
    st.none() | st.integers(1, 6),
)
def test_seed_index_finds_all_leaks(items, docs, min_match, min_excerpt):
    item_texts, doc_texts = (
        pa.array(map(" ".join, word_lists), pa.string()) for word_lists in (items, docs)
    )
    index = SeedIndex(
        list(range(len(items))),
        Words(item_texts).hashed(),
        TilingConfig(min_match, min_excerpt=min_excerpt),
    )
    for doc, leaks in zip(
        docs, pickle.loads(pickle.dumps(index)).leaks(doc_texts).to_pylist()
    ):
        tile_lengths = [
            [tile[2] for tile in compute_reference_tiles(item, doc, min_match)]
            for item in items
        ]
        assert [(leak["item_id"], leak["coverage"]) for leak in leaks] == [
            (item_id, sum(lengths) / len(item))
            for item_id, (item, lengths) in enumerate(zip(items, tile_lengths))
            if lengths
            and (
                2 * sum(lengths) >= len(item) or max(lengths) >= (min_excerpt or np.inf)
            )
        ]


@pytest.mark.parametrize(
    ("tiling", "kept"),
    [(TilingConfig(), [12]), (TilingConfig(min_excerpt=None), [12, 13, 99])],
)
def test_drops_long_item_excerpts_at_length_or_coverage_threshold(spark, tiling, kept):
    item = split_words(generate_text(502, 200))
    rows = [
        (size, f"{generate_text(size, 50)} stop {' '.join(item[60 : 60 + size])} stop")
        for size in (12, 13, 99, 100)
    ]
    clean_df = drop_contaminated(
        create_partitioned_df(spark, rows),
        create_partitioned_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
        tiling,
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(clean_df, "doc_id")] == kept


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block_bytes=300)],
    ids=["one block", "several blocks"],
)
def test_detects_reordered_partial_and_embedded_passages_among_edge_cases(
    spark, tiling
):
    first_item = split_words(generate_text(500, 40))
    second_item = split_words(generate_text(501, 40))
    items = [
        (7, " ".join(first_item)),
        (3, " ".join(first_item)),
        (9, " ".join(second_item)),
        (1, None),
        (2, ""),
        (4, "one"),
    ]
    overlap_cases = {
        901: (
            ". ".join(
                " ".join(first_item[start : start + 5]).upper()
                for start in range(35, -1, -5)
            ),
            1.0,
            3,
            1,
        ),
        902: (f"{EDGE_CASE_TEXTS[-1]} {' '.join(second_item[:20])}", 0.5, 9, 1),
        903: (" ".join(second_item + first_item), 1.0, 3, 2),
        904: (" ".join(second_item[:19] * 3), 19 / 40, 9, 1),
        905: (" ".join(reversed(first_item)), 0.0, None, 0),
        906: (
            " ".join((second_item[10:19] + ["stop"] + second_item[:10] + ["stop"]) * 3),
            0.0,
            None,
            0,
        ),
    }
    rows = make_edge_case_documents() + [
        (doc_id, text) for doc_id, (text, *_) in overlap_cases.items()
    ]
    docs = create_partitioned_df(spark, rows)
    benchmark = create_partitioned_df(spark, items, ITEMS_SCHEMA)
    expected = {doc_id: (doc_id, False, 0.0, None, 0) for doc_id, _ in rows}
    expected |= {
        doc_id: (doc_id, leak_stats[-1] > 0, *leak_stats)
        for doc_id, (_, *leak_stats) in overlap_cases.items()
    }
    assert collect_sorted_tuples(
        contamination_report(docs, benchmark, tiling).drop("tiles")
    ) == sort_rows(expected.values())
    assert collect_sorted_tuples(
        find_leaks(docs.filter("doc_id = 902"), benchmark, tiling), "tiles"
    ) == [([{"item_word": 0, "doc_word": 60_000, "length": 20}],)]
    clean_df = drop_contaminated(docs, benchmark, tiling)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] not in (901, 902, 903, 904)
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_partitioned_df(spark, [(1, "a b c d e")])
    items = create_partitioned_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert (
        collect_sorted_tuples(
            contamination_report(create_partitioned_df(spark, []), items)
        )
        == []
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, create_partitioned_df(spark, [], ITEMS_SCHEMA)),
        "doc_id",
    ) == [(1,)]


def test_flags_sample_documents_containing_benchmark_items(spark, shop):
    items = [
        " ".join(split_words(text))
        for (text,) in read_parquet_rows(shop, "benchmark", "text")
    ]
    texts = {
        doc_id: " ".join(split_words(text))
        for doc_id, text in read_parquet_rows(shop, "documents", "doc_id", "text")
    }
    expected = sort_rows(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, shop), "doc_id", "contaminated"
        )
        == expected
    )
