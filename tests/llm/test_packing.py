"""Packing neither drops nor duplicates token ids and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.cutting_stock import plan_patterns, solve_relaxation
from doorstep.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from doorstep.llm.queries import BYTE_VOCABULARY
from doorstep.llm.tokenizer import SharedTokenizer, tokenizer_path
from doorstep.session import configured
from tests.llm.corpus import (
    serialize_token_ids,
    get_reference_token_ids,
    make_edge_case_documents,
    sort_rows,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import NO_COALESCE_CONF, collect_by_key, collect_rows


def count_packed_bins(histogram, capacity):
    plan = plan_patterns(histogram, capacity)
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert (
            num_bins > 0
            and sum(size * count for size, count in pattern.items()) <= capacity
        )
        packed_counts.update(
            {size: count * num_bins for size, count in pattern.items()}
        )
    assert packed_counts == histogram
    return sum(num_bins for _, num_bins in plan)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11), max_size=25
    )
)
def test_plan_covers_histogram_exactly(histogram):
    assert count_packed_bins(histogram, 60) <= sum(histogram.values())


@pytest.mark.parametrize("seed", range(12))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(5, 17), 3, replace=False))
    demand = rng.integers(100, 900, 3)
    patterns = [
        counts for counts in product(range(5), repeat=3) if 0 < sizes @ counts <= 23
    ]
    bases = [
        basis
        for basis in map(np.transpose, combinations(patterns, 3))
        if abs(np.linalg.det(basis)) > 0.5
    ]
    solutions = (np.linalg.solve(basis, demand) for basis in bases)
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert solve_relaxation(sizes, demand, 23, gap=0)[1].sum() == pytest.approx(
        optimum, abs=1e-3
    )
    assert (
        count_packed_bins(dict(zip(sizes.tolist(), demand.tolist())), 23)
        <= math.ceil(optimum) + 1
    )


def test_packs_first_fit_worst_case_optimally():
    # First-fit decreasing needs 11 bins for every 9 on this histogram.
    assert (
        count_packed_bins({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100) == 9_000
    )


def validate_and_get_sequence_lengths(pieces, capacity):
    """Assert that sequence ids are consecutive and pieces are contiguous, and return each sequence's length."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def build_expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = get_reference_token_ids(BYTE_VOCABULARY, text) + [1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), serialize_token_ids(piece)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, tokenizer_path(BYTE_VOCABULARY))


def test_packs_edge_case_documents_when_capacity_is_not_divisible_by_length_classes(
    spark, tokenizer
):
    pieces_df = tokenize_and_split(
        create_partitioned_df(spark, make_edge_case_documents(60)),
        tokenizer,
        end_id=1,
        capacity=1_001,
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, 1_001, length_classes=64)
    assert collect_sorted_tuples(assigned_df, *pieces_df.columns) == sort_rows(
        build_expected_pieces(make_edge_case_documents(60), 1_001)
    )
    with configured(spark, NO_COALESCE_CONF):
        assert collect_sorted_tuples(
            assign_pieces_to_sequences(
                pieces_df.repartition(5), 1_001, length_classes=64
            )
        ) == collect_sorted_tuples(assigned_df)

    rows = collect_rows(assigned_df)
    sequences = collect_by_key(
        assemble_sequences(assigned_df, pad_id=258, capacity=1_001), "sequence_id"
    )
    for sequence_id, length in validate_and_get_sequence_lengths(rows, 1_001).items():
        sequence_rows = sorted(
            (row for row in rows if row["sequence_id"] == sequence_id),
            key=lambda row: row["offset"],
        )
        padding = 0 if length.bit_count() == 1 else 1_001 - length
        assert sequences[sequence_id]["ids"] == b"".join(
            row["ids"] for row in sequence_rows
        ) + serialize_token_ids([258] * padding)
        assert sequences[sequence_id]["doc_ids"] == [
            row["doc_id"] for row in sequence_rows
        ]


def test_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer):
    assigned_df = assign_pieces_to_sequences(
        tokenize_and_split(
            create_partitioned_df(spark, [(1, None), (2, "")]), tokenizer, end_id=1
        )
    )
    assert collect_sorted_tuples(
        assemble_sequences(assigned_df, pad_id=0), "n_tokens", "ids"
    ) == [(2, serialize_token_ids([1, 1]))]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(queries.packing_layout(create_partitioned_df(spark, [])))
        == []
    )


def test_sample_corpus_padding_is_under_one_percent(spark, shop):
    assigned_df = queries.packed_pieces(spark, shop)
    expected = build_expected_pieces(
        read_parquet_rows(shop, "documents", "doc_id", "text"), 2048
    )
    assert collect_sorted_tuples(
        assigned_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ) == sort_rows((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    lengths = validate_and_get_sequence_lengths(collect_rows(assigned_df), 2048)
    assert sum(lengths.values()) > 0.99 * 2048 * len(lengths)
