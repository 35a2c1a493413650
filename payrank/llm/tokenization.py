"""Encode text as token ids using a `tokenizers` vocabulary.

In Spark, token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import os
import re
import string
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from payrank.llm.batches import Ragged, lengths_to_offsets, apply_text_kernel
from payrank.llm.words import split_words

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# About 25 MB per worker.
_WORD_CACHE_SIZE = 170_000
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([{re.escape(string.punctuation)}]*)")
_SPACING_PROBE = " One  word,\tthen\n\nanother's\r\n\x0b\x0c12 3 . . end "
_PLAIN_PROBES = [
    _LETTERS,
    f"Word{string.punctuation}",
    *(f"end{mark}" for mark in string.punctuation),
]


class Encoder:
    """A picklable tokenizer for use in Spark tasks. The tokenizer file is only needed on the driver.

    `path` defaults to DEFAULT_VOCABULARY under TOKENIZER_DIR. If the tokenizer splits on whitespace
    and discards it, a text's ids are the concatenation of its words' ids, so each worker tokenizes
    each distinct word once and caches the result. Otherwise, texts are tokenized whole.
    """

    def __init__(self, path: str | None = None):
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.name = tokenizer_path.stem
        self._definition = tokenizer_path.read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"name": self.name, "_definition": self._definition}

    def ids(self, text: Column | str, end_id: int | None = END_ID) -> Column:
        """Return the full text's token ids followed by `end_id`, as binary. Null is treated as empty text."""
        get_encoder = self.per_worker()
        return apply_text_kernel(
            lambda texts: get_encoder().encode(texts, end_id).to_binary(),
            text,
            "binary",
        )

    def count(self, text: Column | str) -> Column:
        """Return the full text's token count, excluding the end id; 0 for null."""
        get_encoder = self.per_worker()
        return apply_text_kernel(
            lambda texts: pa.array(get_encoder().encode(texts).lengths), text, "bigint"
        )

    def per_worker(self) -> Callable[[], "Encoder"]:
        """Return a getter that shares one encoder, and its word cache, across all tasks in a Python worker.

        A worker retains a broadcast value while its tasks use it, so an empty broadcast dict acts as a per-worker cache.
        """
        worker_cache = SparkSession.active().sparkContext.broadcast({})
        return lambda: worker_cache.value.setdefault("encoder", self)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text in a chunk without adding the tokenizer's own special tokens."""
        ids = (
            self._encode_whole(texts)
            if self._word_ids is None
            else self._encode_by_word(texts)
        )
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> "_WordIds | None":
        per_word_ids = b"".join(
            _encode_to_bytes(self._tokenizer, word) for word in _SPACING_PROBE.split()
        )
        return (
            _WordIds(self._tokenizer)
            if per_word_ids == _encode_to_bytes(self._tokenizer, _SPACING_PROBE)
            else None
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        return _unpack_ids(
            [_encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()]
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        vocabulary, words = split_words(texts)
        ids = _unpack_ids(
            [self._word_ids[word] for word in vocabulary.to_numpy(zero_copy_only=False)]
        ).take(words.values)
        return Ragged(ids.values, ids.offsets[words.offsets])


class _WordIds(dict):
    """A lazily populated cache of packed token ids, keyed by word.

    Most words are Latin letters with optional trailing punctuation. If the probe strings confirm identical
    output, the letters are passed directly to the tokenizer's model, which is three times as fast.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._has_shortcut = not any(
            map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
        ) and all(
            self._of_letters(letters) + _encode_to_bytes(tokenizer, punct)
            == _encode_to_bytes(tokenizer, letters + punct)
            for letters, punct in (
                _PLAIN_WORD_PATTERN.fullmatch(probe).groups() for probe in _PLAIN_PROBES
            )
        )

    def _of_letters(self, letters: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spelling))
            ]
        )

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word) if self._has_shortcut else None
        letters, punct = match.groups() if match else ("", "")
        if letters and punct:
            return self[letters] + self[punct]
        ids = (
            self._of_letters(letters)
            if letters
            else _encode_to_bytes(self._tokenizer, word)
        )
        if len(self) < _WORD_CACHE_SIZE:
            self[word] = ids
        return ids


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _unpack_ids(packed: list[bytes]) -> Ragged:
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
    return Ragged(np.frombuffer(b"".join(packed), ID_TYPE), lengths_to_offsets(lengths))
