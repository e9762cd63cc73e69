"""Token files round-trip losslessly, and corruption is detected."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.queries import WORD_VOCABULARY
from doorstep.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from doorstep.llm.token_files import read_token_files, write_token_files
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
from tests.support import NO_COALESCE_CONF

RNG = np.random.default_rng(0)


def measure_bits_per_id(ids):
    block = encode_block(np.asarray(ids))
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 65_535, 65_536, MAX_ALPHABET - 1]), max_size=40),
    st.integers(1, 30),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    assert (
        decode_block(encode_block(np.array(ids * repeats, np.uint32))).tolist()
        == ids * repeats
    )


def test_random_ids_compress_close_to_entropy():
    assert measure_bits_per_id(RNG.integers(0, 4_096, 1_000_000)) < 12.5


def test_order_0_model_learns_frequencies():
    assert measure_bits_per_id(RNG.choice([7, 900, 40_000, 50_000], 200_000)) < 2.9


def test_frequencies_adapt_throughout_lane():
    # Eight bits of entropy per id; the second half of each lane uses a different range of the alphabet.
    lanes = np.random.default_rng(1).integers(0, 256, (400, 512))
    lanes[:, 256:] += 256
    assert measure_bits_per_id(lanes.ravel()) < 11


def test_weights_adapt_throughout_lane():
    # Eight bits of entropy per id in the first half of each lane; in the second, each id determines the next.
    lanes = np.random.default_rng(2).integers(0, 256, (400, 512))
    lanes[:, 256:] = (lanes[:, 256:257] + np.arange(256)) % 256
    assert measure_bits_per_id(lanes.ravel()) < 4.8


def test_decodes_legacy_v1_block():
    block = bytes.fromhex(
        "434d5231f401000007000000e573584a07000b2d8d4c887f732154cbe53b3ab0a4e40108ad51647b46103b3dab35b2d09ff6"
    )
    assert decode_block(block).tolist() == [i % 7 for i in range(500)]


def test_order_1_model_learns_successors():
    # Every other id is random (ten bits of entropy) and determines the next one.
    random_ids = RNG.integers(0, 1_024, 200_000)
    assert (
        measure_bits_per_id(np.column_stack([random_ids, 1_024 + random_ids]).ravel())
        < 6
    )


def test_order_2_model_learns_two_token_context():
    # Two random four-bit ids jointly determine the third, which is independent of either one alone.
    first, second = RNG.integers(0, 16, (2, 100_000))
    predictable_ids = np.column_stack(
        [first, 16 + second, 32 + (first ^ second)]
    ).ravel()
    unpredictable_ids = np.column_stack(
        [first, 16 + second, 32 + RNG.permutation(first)]
    ).ravel()
    assert (
        measure_bits_per_id(predictable_ids)
        < measure_bits_per_id(unpredictable_ids) - 1.2
    )


def test_detects_corruption_and_truncation_at_every_byte():
    block = encode_block(RNG.integers(0, 300, 60))
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            decode_block(block[:offset])


def build_expected_documents(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids_per_doc = [
        get_reference_token_ids(WORD_VOCABULARY, text) + [2] for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, start, len(ids), serialize_token_ids(ids))
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, tokenizer_path(WORD_VOCABULARY))


def test_round_trips_edge_cases_across_files_and_blocks_and_detects_missing_file(
    spark, tokenizer, tmp_path
):
    with configured(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        write_token_files(
            create_partitioned_df(spark, make_edge_case_documents()),
            str(tmp_path),
            tokenizer,
            end_id=2,
            block_ids=500,
        )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == sort_rows(
        build_expected_documents(make_edge_case_documents())
    )
    files = sorted(tmp_path.glob("blocks/*.parquet"))
    assert spark.read.parquet(str(tmp_path / "blocks")).count() > len(files) > 3
    files[-1].unlink()
    with pytest.raises(ValueError, match="incomplete"):
        read_token_files(spark, str(tmp_path))


def test_empty_input_round_trips(spark, tokenizer, tmp_path):
    write_token_files(
        create_partitioned_df(spark, []), str(tmp_path), tokenizer, end_id=2
    )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == []


def test_sample_corpus_index_matches_reference(spark, small_shop):
    expected = build_expected_documents(
        read_parquet_rows(small_shop, "documents", "doc_id", "text")
    )
    index = collect_sorted_tuples(queries.token_file_index(spark, small_shop))
    assert index == sort_rows((*row, zlib.crc32(ids)) for *row, ids in expected)
