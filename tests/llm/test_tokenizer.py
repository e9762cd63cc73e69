"""Word-by-word encoding produces the same token ids as running the reference tokenizer on whole texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from doorstep.llm.ragged import Ragged
from doorstep.llm.tasks import CHUNK_BYTES, iter_text_chunks
from doorstep.llm.tokenizer import WordMemo, json_encoder, piece_encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, get_reference_token_ids, generate_text

both_vocabularies = pytest.mark.parametrize(
    "vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY]
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\u00a0\u1680\u2003\u2028\u3000\u200b",
    *"aZ7'.,!/~@[`{é\u0301ΣİあA😀",
    *[
        "'s",
        "'ll",
        "  ",
        " ~",
        "word",
        "x" * 11,
        "x" * 22,
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@cache
def encoder_of(vocabulary):
    return json_encoder(Path(tokenizer_path(vocabulary)).read_bytes())


def encode_texts(encoder, texts):
    chunks = [
        encoder(chunk) for _, chunk in iter_text_chunks(pa.array(texts, pa.string()))
    ]
    return [
        chunk.row(row_index).tolist()
        for chunk in chunks
        for row_index in range(len(chunk.offsets) - 1)
    ]


@both_vocabularies
def test_edge_case_and_long_texts_match_reference_on_cache_miss_and_hit(vocabulary):
    expected = [get_reference_token_ids(vocabulary, text) for text in EDGE_CASE_TEXTS]
    assert isinstance(encoder_of(vocabulary), WordMemo)
    assert encode_texts(encoder_of(vocabulary), EDGE_CASE_TEXTS * 2) == expected * 2


@both_vocabularies
@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        max_size=5,
    )
)
def test_arbitrary_texts_match_reference(vocabulary, texts):
    assert encode_texts(encoder_of(vocabulary), texts) == [
        get_reference_token_ids(vocabulary, text) for text in texts
    ]


@both_vocabularies
def test_small_cache_handles_hash_collisions_and_overflow(vocabulary):
    def encode(texts):
        rows = [get_reference_token_ids(vocabulary, text) for text in texts]
        return Ragged.of_lengths(
            np.array(sum(rows, []), np.uint32), [len(row) for row in rows]
        )

    caching_encoder = WordMemo(encode, capacity=16)
    for seed in range(60):
        text = generate_text(seed // 2, 1 + seed % 25)
        assert encode_texts(caching_encoder, [text]) == [
            get_reference_token_ids(vocabulary, text)
        ]


@pytest.mark.parametrize(
    "change", ["prefix space", "no splitting", "token of two words"]
)
def test_cross_word_tokenizers_fall_back_to_whole_text_encoding(change):
    config = json.loads(Path(tokenizer_path(BYTE_VOCABULARY)).read_text())
    config["pre_tokenizer"] |= {
        "add_prefix_space": change == "prefix space",
        "use_regex": change != "no splitting",
    }
    if change == "token of two words":
        config["added_tokens"].append(
            config["added_tokens"][0] | {"id": 50_257, "content": "New York"}
        )
    encoder = json_encoder(json.dumps(config).encode())
    text = "In New York.\nAgain"
    assert not isinstance(encoder, WordMemo)
    assert encode_texts(encoder, [text]) == [
        Tokenizer.from_str(json.dumps(config)).encode(text).ids
    ]


def test_sentencepiece_encoder_matches_reference():
    path = tokenizer_path("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in EDGE_CASE_TEXTS[:7]]
    )
    assert (
        encode_texts(piece_encoder(Path(path).read_bytes()), EDGE_CASE_TEXTS[:7])
        == expected
    )


def test_chunks_cover_all_rows_and_only_single_row_chunks_exceed_size_limit():
    texts = [None, "b" * (CHUNK_BYTES + 1), *["c" * 1_000] * 600, *[""] * 3_000]
    chunks = [chunk.to_pylist() for _, chunk in iter_text_chunks(pa.array(texts))]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(
        len(chunk) == 1 or sum(map(len, chunk)) <= CHUNK_BYTES for chunk in chunks
    )
