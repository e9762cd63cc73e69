"""Tokenize text inside Spark tasks using a public tokenizer file.

Byte-pair encoding is the bottleneck in every job that needs token ids, and words repeat heavily within a corpus.
If the tokenizer never merges across words, texts are split into words, only cache misses are sent to the tokenizer
library, and the ids are assembled with array operations. The result is identical to tokenizing the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from doorstep.llm.ragged import GOLDEN_RATIO_64, ByteWindows, Ragged, ragged_ranges
from doorstep.session import distribute_package

Encoder = Callable[[pa.Array], Ragged]

# Pre-tokenizer regex for word-level vocabularies: contractions, letter runs, single digits and symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# Each Python worker caches its most recently used encoder, keyed by version, for reuse across tasks.
_encoder_cache: dict[str, Encoder] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file broadcast to executors. ``.model`` files use sentencepiece; all others use tokenizers."""

    content: Broadcast
    is_sentencepiece: bool
    version: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Read the file on the driver and broadcast it. ``version`` is a hash of the file and the library version."""
        distribute_package(spark)
        content = Path(path).read_bytes()
        library = sentencepiece if path.endswith(".model") else tokenizers
        version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        return cls(
            spark.sparkContext.broadcast(content), library is sentencepiece, version
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return token ids for a chunk of texts, without BOS/EOS tokens, truncation or padding."""
        if self.version not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.version] = (
                piece_encoder if self.is_sentencepiece else json_encoder
            )(self.content.value)
        return _encoder_cache[self.version](texts)

    def encode_documents(self, texts: pa.Array, end_id: int) -> Ragged:
        """Encode the texts and append ``end_id`` to each."""
        ids, offsets = self.encode(texts)
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def piece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: _to_ragged_array(
        model.encode(texts.to_pylist(), num_threads=1)
    )


def json_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> Ragged:
        return _to_ragged_array(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    return (
        WordMemo(encode)
        if _respects_word_boundaries(json.loads(content))
        else lambda texts: encode(texts.to_pylist())
    )


def _to_ragged_array(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(rows), np.uint32), [len(row) for row in rows]
    )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether the config guarantees that no token crosses a boundary from ``_find_word_boundaries``."""
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if config.get(stage)
        for step in config[stage].get(steps_key, [config[stage]])
    ]
    added_tokens = config.get("added_tokens") or []
    added_texts = Ragged.of_texts(
        pa.array([f"a{token['content']}" for token in added_tokens], pa.string())
    )
    return (
        steps in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_find_word_boundaries(added_texts)) == len(added_texts.offsets)
    )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a space or newline that follows a visible character, and between an ASCII
    letter and punctuation in the range ``!`` to ``/``.
    """
    data = texts.values
    is_visible = data > ord(" ")
    # In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - 0xE1 > 2
    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= ((prev_byte | 0x20) - ord("a") < 26) & (
        next_byte - ord("!") <= ord("/") - ord("!")
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordMemo:
    """An encoder that caches each word's token ids in a fixed-size hash table, which is cleared when full.

    The hash only selects a slot. A cache hit requires an exact byte match, so collisions are safe.
    """

    _LONGEST_WORD = 23
    _IDS_PER_WORD = 6
    _WORDS_PER_CALL = 64
    _SEPARATOR = " ~"

    def __init__(
        self, encode: Callable[[Sequence[str]], Ragged], capacity: int = 1 << 21
    ) -> None:
        self._encode = encode
        self._separator_ids = encode([self._SEPARATOR]).values
        self._slot_bits = capacity.bit_length() + 1
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        # Fields 0-2 pack a word's bytes and length; field 3 packs the offset and count of its ids. Entry 0 is empty.
        self._entries = np.zeros((capacity, 4), np.uint64)
        self._ids = np.zeros(capacity * self._IDS_PER_WORD, np.uint32)
        self._entry_count, self._id_count = 1, 0

    def __call__(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.of_texts(texts)
        words = Ragged(utf8.values, _find_word_boundaries(utf8))
        keys = self._keys(words)
        hashes = (
            (keys[2] * GOLDEN_RATIO_64 + keys[1]) * GOLDEN_RATIO_64 + keys[0]
        ) * GOLDEN_RATIO_64
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        entries = self._entries.take(self._slots.take(slots), axis=0)
        spans = entries[:, 3].astype(np.int64)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (entries[:, 2] != keys[2])
        )

        missed_words = words.as_texts().take(misses).dictionary_encode()
        dict_indices = missed_words.indices.to_numpy()
        new_ids = self._encode_words(missed_words.dictionary.to_pylist())
        new_spans = (new_ids.offsets[:-1] + self._id_count) << 32 | new_ids.lengths()
        spans[misses] = new_spans[dict_indices]
        to_cache = np.zeros(len(new_spans), np.int64)
        to_cache[dict_indices] = misses
        to_cache = to_cache[
            words.offsets[to_cache + 1] - words.offsets[to_cache] <= self._LONGEST_WORD
        ]
        id_buffer = self._remember(
            slots[to_cache], keys[:, to_cache], spans[to_cache], new_ids.values
        )

        id_indices = ragged_ranges(spans >> 32, spans & 0xFFFFFFFF)
        return Ragged(
            id_buffer.take(id_indices.values),
            id_indices.offsets[np.searchsorted(words.offsets, utf8.offsets)],
        )

    def _keys(self, words: Ragged) -> np.ndarray:
        starts = words.offsets[:-1]
        lengths = words.lengths()
        windows = ByteWindows(words.values)
        keys = np.zeros((3, len(starts)), np.uint64)
        keys[0] = windows.read(starts, lengths) << 8 | np.minimum(
            lengths, self._LONGEST_WORD + 1
        ).view(np.uint64)
        for key, byte_offset in ((keys[1], 7), (keys[2], 15)):
            long_words = np.flatnonzero(lengths > byte_offset)
            key[long_words] = windows.read(
                starts[long_words] + byte_offset, lengths[long_words] - byte_offset
            )
        return keys

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, spans: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Cache the words, or clear the cache on overflow. Always return the old token ids followed by the new ones."""
        entry_count = self._entry_count + len(slots)
        id_count = self._id_count + len(ids)
        if entry_count > len(self._entries) or id_count > len(self._ids):
            id_buffer = np.concatenate([self._ids[: self._id_count], ids])
            self._slots[:], self._entry_count, self._id_count = 0, 1, 0
            return id_buffer
        self._entries[self._entry_count : entry_count] = np.column_stack(
            [*keys, spans.view(np.uint64)]
        )
        self._slots[slots] = np.arange(self._entry_count, entry_count)
        self._ids[self._id_count : id_count] = ids
        self._entry_count, self._id_count = entry_count, id_count
        return self._ids

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words, concatenating them where safe because each library call costs as much as encoding a word."""
        can_join = np.array(
            [
                word[0] in " \n" and word[-1].isalnum() and "~" not in word
                for word in words
            ],
            bool,
        )
        joined = np.flatnonzero(can_join)
        standalone = np.flatnonzero(~can_join)
        delimited = [words[index] + self._SEPARATOR for index in joined.tolist()]
        batch_size = self._WORDS_PER_CALL
        joined_ids = self._encode(
            [
                "".join(delimited[i : i + batch_size])
                for i in range(0, len(delimited), batch_size)
            ]
        ).values
        ends = np.flatnonzero(np.isin(joined_ids, self._separator_ids))
        if len(ends) != len(joined):
            return self._encode(words)
        standalone_ids = self._encode([words[index] for index in standalone.tolist()])
        starts, lengths = np.zeros((2, len(words)), np.int64)
        lengths[joined], lengths[standalone] = (
            np.diff(ends, prepend=-1) - 1,
            standalone_ids.lengths(),
        )
        starts[joined], starts[standalone] = (
            ends - lengths[joined],
            len(joined_ids) + standalone_ids.offsets[:-1],
        )
        id_indices = ragged_ranges(starts, lengths)
        return Ragged(
            np.concatenate([joined_ids, standalone_ids.values])[id_indices.values],
            id_indices.offsets,
        )
