"""Tokenize documents using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stallwise.llm.common.ragged import lengths_to_offsets, from_binary, to_binary
from stallwise.llm.common.tasks import Columns, annotate
from stallwise.llm.common.words import WHITE_SPACE, TokenizedBatch

MAX_CACHE_BYTES = 8 * 2**20
WORD_BATCH_SIZE = 2_000

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id."""

    definition: str
    end_id: int
    id_type: str
    ignores_spacing: bool

    @classmethod
    def from_file(
        cls, path: str, end_id: int, ignores_spacing: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file, which only needs to exist on the driver.

        Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. Each distinct
        word is then encoded only once, which produces the same ids several times faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        if ignores_spacing:
            sample_text = "Two  words,\nthen\tone's more. 12 3"
            full_text_ids, *ids_per_word = (
                _ids(tokenizer, text) for text in (sample_text, *sample_text.split())
            )
            if full_text_ids != list(itertools.chain(*ids_per_word)):
                raise ValueError(f"The tokenizer in {path} does not ignore spacing")
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            definition, end_id, "<u2" if max_id < 2**16 else "<u4", ignores_spacing
        )


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids`` (binary, in the vocabulary's ``id_type``) and ``doc_tokens``.

    Each ``text`` is encoded without truncation and followed by the end-of-document token, so null
    and empty texts produce only that token.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return annotate(
        documents,
        lambda texts: _encode(texts, broadcast_vocabulary.value),
        "ids binary, doc_tokens bigint",
    )


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordEncoder:
    """A word encoder that caches the first words seen, which tend to include the most frequent."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as binary. ``words`` must not contain duplicates."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_ids = list(self._encode_new(new_words))
        encoded = pa.concat_arrays(
            [self._ids.filter(match_indices.is_valid()), *new_ids]
        )
        if pc.sum(pc.binary_length(self._words), min_count=0).as_py() < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_new(self, words: pa.Array) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(self._vocabulary.definition)
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for batch in itertools.batched(word_strings, WORD_BATCH_SIZE):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield to_binary(np.array(encoding.ids, self._vocabulary.id_type), offsets)


_get_word_encoder = functools.lru_cache(maxsize=1)(_WordEncoder)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> Columns:
    if vocabulary.ignores_spacing:
        words = TokenizedBatch.by_bytes(texts, _WHITESPACE_TO_SPACE)
        encoded = _get_word_encoder(vocabulary).encode(words.vocabulary)
        ids, word_offsets = from_binary(encoded.take(words.codes), vocabulary.id_type)
        offsets = word_offsets[words.bounds]
    else:
        tokenizer = _load_tokenizer(vocabulary.definition)
        ids_per_text = [
            np.array(_ids(tokenizer, text), vocabulary.id_type)
            for text in texts.to_pylist()
        ]
        ids = np.concatenate(ids_per_text)
        offsets = lengths_to_offsets(list(map(len, ids_per_text)))
    ids = np.insert(ids, offsets[1:], vocabulary.end_id)
    offsets = offsets + np.arange(len(offsets))
    return {"ids": to_binary(ids, offsets), "doc_tokens": np.diff(offsets)}
