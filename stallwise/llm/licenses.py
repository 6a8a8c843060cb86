"""Detect short license notices in texts, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds. At least one seed must be unchanged, so an
exact search for the seeds finds every candidate position. Only those candidates are verified, using
bounded edit distance matching.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stallwise.llm.common.ragged import lengths_to_offsets
from stallwise.llm.common.tasks import Columns, annotate
from stallwise.llm.common.words import ALPHANUMERIC_TABLE

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<label:string,phrase:string,word:bigint,"
    "start:bigint,end:bigint,edits:int,similarity:double>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum edit distance for a match."""

    phrase: str
    label: str
    max_edits: int

    def __post_init__(self) -> None:
        if self.phrase.encode() != b" ".join(
            self.phrase.encode().translate(ALPHANUMERIC_TABLE).split()
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words between single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds and return ``(offset, seed)`` pairs."""
        n_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * index // n_seeds for index in range(n_seeds + 1)]
        return [
            (start, self.phrase[start:stop])
            for start, stop in itertools.pairwise(offsets)
        ]


# The four most common license families.
BASE_NOTICES = (
    LicenseNotice("gnu general public license", "gpl", 3),
    LicenseNotice("apache license", "apache", 2),
    LicenseNotice("cc by", "cc-by", 0),
    LicenseNotice("mit license", "mit", 1),
)

# Phrases within one or two edits of another license's phrase must match exactly.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("gnu lesser general public license", "lgpl", 3),
    LicenseNotice("gnu affero general public license", "agpl", 3),
    LicenseNotice("gnu free documentation license", "gfdl", 3),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("boost software license", "bsl", 2),
    LicenseNotice("bsd license", "bsd", 1),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("permission is hereby granted free of charge", "mit", 4),
    LicenseNotice("free and unencumbered software", "unlicense", 3),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("cc by nc", "cc-by-nc", 0),
    LicenseNotice("cc by nd", "cc-by-nd", 0),
    LicenseNotice("cc by sa", "cc-by-sa", 0),
    LicenseNotice("cc0", "cc0", 0),
    LicenseNotice("all rights reserved", "all-rights-reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Scan ``text`` and add ``n_words`` and ``notices`` columns, replacing any that already exist.

    Matching ignores ASCII case and collapses ASCII punctuation and whitespace to a single space. A
    notice matches a span of whole words within ``max_edits`` insertions, deletions and substitutions.
    When matches for one notice overlap, all exact matches are kept; otherwise the match with the
    fewest edits is kept, with ties going to the earliest. Each match has the zero-based index of its
    first ``word``, its ``start`` and exclusive ``end`` as code point offsets in the text, its number
    of ``edits`` and a ``similarity`` of at most 1.

    Null and empty texts have no words and no notices. Texts are never truncated, and rows are
    processed independently, without a shuffle.
    """
    if not notices:
        raise ValueError("There are no notices to look for")
    return annotate(
        documents, functools.partial(_scan_texts, tuple(notices)), SCAN_SCHEMA
    )


def _scan_texts(notices: tuple[LicenseNotice, ...], texts: pa.Array) -> Columns:
    n_words, matches = [], []
    for encoded in texts.cast(pa.large_binary()).to_pylist():
        words = encoded.translate(ALPHANUMERIC_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode()
        anchors = {
            (notice, seed_end - offset)
            for seed_end, entries in _build_seed_automaton(notices).iter(normalized)
            for notice, offset in entries
        }
        candidates_by_notice: dict[LicenseNotice, set[tuple[int, int, int]]] = {}
        for notice, anchor in anchors:
            for match in _find_fuzzy_matches(normalized, notice, anchor):
                candidates_by_notice.setdefault(notice, set()).add(match)
        n_words.append(len(words))
        matches.append(
            _resolve_matches(encoded.decode(), normalized, candidates_by_notice)
            if candidates_by_notice
            else []
        )
    return {"n_words": n_words, "notices": matches}


@functools.lru_cache(maxsize=4)
def _build_seed_automaton(notices: tuple[LicenseNotice, ...]) -> ahocorasick.Automaton:
    """Map each seed to its notices and the offset of its last character within each phrase."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        for offset, seed in notice.seeds():
            automaton.add_word(
                seed, [*automaton.get(seed, []), (notice, offset + len(seed) - 1)]
            )
    automaton.make_automaton()
    return automaton


@functools.cache
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    """Compile a regex matching ``phrase`` within ``edits`` edits, between two literal spaces."""
    return regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")


def _find_fuzzy_matches(
    normalized: str, notice: LicenseNotice, anchor: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, start, end)`` for each whole-word match of ``notice`` near ``anchor``."""
    max_edits = notice.max_edits

    def find_nearby_spaces(position: int) -> list[int]:
        window = range(
            max(position - max_edits, 0), min(position + max_edits + 1, len(normalized))
        )
        return [index for index in window if normalized[index] == " "]

    for left in find_nearby_spaces(anchor - 1):
        for right in find_nearby_spaces(anchor + len(notice.phrase)):
            for edits in range(max_edits + 1):
                if _compile_fuzzy_pattern(notice.phrase, edits).fullmatch(
                    normalized[left : right + 1]
                ):
                    yield edits, left + 1, right
                    break


def _resolve_matches(
    text: str,
    normalized: str,
    candidates_by_notice: dict[LicenseNotice, set[tuple[int, int, int]]],
) -> list[dict]:
    """Resolve overlapping matches and map their offsets back to the original text."""
    starts, ends = np.fromiter(map(re.Match.span, WORD.finditer(text)), (np.int64, 2)).T
    normalized_starts = lengths_to_offsets(ends - starts + 1) + 1
    matches = []
    for notice, candidates in candidates_by_notice.items():
        is_covered = np.zeros(len(normalized), bool)
        for edits, start, end in sorted(candidates):
            if edits and is_covered[start:end].any():
                continue
            is_covered[start:end] = True
            start_word, end_word = np.searchsorted(
                normalized_starts, [start, end]
            ).tolist()
            matches.append(
                {
                    "label": notice.label,
                    "phrase": notice.phrase,
                    "word": start_word,
                    "start": int(starts[start_word]),
                    "end": int(ends[end_word - 1]),
                    "edits": edits,
                    "similarity": 1 - edits / len(notice.phrase),
                }
            )
    return sorted(
        matches, key=lambda match: (match["word"], match["phrase"], match["label"])
    )
