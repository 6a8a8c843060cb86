"""Vectorized word tokenization for batches of text.

Words are dictionary-encoded per batch, so expensive operations run once per distinct word.
"""

from __future__ import annotations

import functools
import string
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from stallwise.llm.common.ragged import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    to_binary,
)

SPACE = ord(" ")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


WHITE_SPACE = string.whitespace.encode()
# Words are delimited by ASCII whitespace.
WHITE_SPACE_TABLE = _build_translation_table(WHITE_SPACE)
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@functools.cache
def character_classes(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of the first matching pattern, or 0 if none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for run in regex.finditer(f"(?V1){pattern}+", characters):
            classes[run.start() : run.end()] = class_id
    return classes


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, joined and padded with spaces, and each text's offset."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in strings]) + 1


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a text batch, in order. A unit is a byte or a code point."""

    vocabulary: pa.Array  # the units of each distinct word
    unit: np.dtype
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]
    starts: np.ndarray  # each word's start offset within its text, in units

    @classmethod
    def by_bytes(
        cls, texts: pa.Array | pa.ChunkedArray, table: bytes
    ) -> TokenizedBatch:
        """Apply the byte translation ``table``, then split on spaces."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        units = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(table), np.uint8
        )
        return cls._of(
            units,
            units != SPACE,
            lengths_to_offsets([len(text) + 1 for text in encoded]) + 1,
        )

    @classmethod
    def by_class(
        cls, texts: pa.Array, classes: np.ndarray, table: np.ndarray
    ) -> TokenizedBatch:
        """Split into runs of one nonzero :func:`character_classes` id, translated by ``table``."""
        code_points, text_starts = to_code_points(texts)
        return cls._of(table[code_points], classes[code_points], text_starts)

    @classmethod
    def _of(
        cls, units: np.ndarray, classes: np.ndarray, text_starts: np.ndarray
    ) -> TokenizedBatch:
        run_starts = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        in_word = classes.astype(bool, copy=False)
        word_runs = np.flatnonzero(in_word[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        encoded = to_binary(
            units[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_starts)
        starts -= np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            encoded.dictionary, units.dtype, encoded.indices.to_numpy(), bounds, starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary as a flat array of units and the word offsets."""
        return from_binary(self.vocabulary, self.unit)

    def character_ngrams(
        self, sizes: Sequence[int], bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield word codes and n-gram hashes of the space-padded distinct words."""
        units, offsets = self.spellings()
        padded = np.insert(units, np.repeat(offsets, 2)[1:-1], SPACE)
        word_codes = parent_indices(np.diff(offsets) + 2).astype(np.int32)
        hashes = np.zeros(len(padded), np.uint64)
        for size in range(1, max(sizes) + 1):
            last_units = padded[size - 1 :]
            hashes = (hashes[: len(last_units)] + last_units) * MULTIPLIER
            if size in sizes:
                valid = np.flatnonzero(
                    word_codes[: len(hashes)] == word_codes[size - 1 :]
                )
                yield word_codes[valid], (hashes[valid] >> np.uint64(64 - bits)).view(
                    np.int64
                )
