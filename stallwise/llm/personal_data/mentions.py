"""Build the skip-chain CRF graph for a batch of texts.

Nodes are *mentions*: tokens that could be personal data. All other tokens have the fixed label
"none", so they need no node and break the chain. Chain edges connect adjacent mentions. Skip edges
connect each mention to the first similar mention anywhere in the same text.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import regex

from stallwise.llm.personal_data.patterns import PATTERNS, Span, extract_digits

LABELS = ("none", *PATTERNS, "person", "secret")

# Maps each mention shape to its regex and its allowed labels other than "none".
SHAPES = {
    "address": (r"[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)*", ("email",)),
    "number": (
        r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+(?!\w)",
        ("ip", "card", "phone", "secret"),
    ),
    "access_key": (r"(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)[\w-]{16,}", ("secret",)),
    "code": (r"(?=\w*[0-9])\w{6,}", ("secret",)),
    "name": (r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*(?!\w)", ("person",)),
}
MENTION_PATTERN = regex.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{shape}>{pattern})" for shape, (pattern, _) in SHAPES.items())
    + ")"
)

# Cue words that typically precede personal data, in English, German, French and Spanish.
CUES = {
    "title": r"(?:mrs?|ms|dr|prof|mme|mlle|sra?|srta)\.?|herrn?|frau|monsieur|madame|señora?",
    "naming": r"dear|name is|name:|regards,|sincerely,|signed by|heiße|m'appelle|me llamo",
    "calling": r"phone|tel\.?|t[eé]l[eé](?:fono?|phone)|mobile|fax|call(?: me| us)?(?: at| on)?",
    "paying": r"card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "unlocking": r"token|secret|password|passwd|passwort|api.?key|access.?key|bearer",
}
CUE_PATTERN = regex.compile(
    r"(?i)(?<![\p{L}\p{N}])(?:"
    + "|".join(f"(?P<{cue}>{pattern})" for cue, pattern in CUES.items())
    + r""")(?: number| no\.)?(?: is)?[\s:=#"']{1,6}"""
)

# Features of a mention other than its shape: a preceding cue or an overlapping pattern match.
CONTEXT_FEATURES = ("none", *CUES, *PATTERNS)
EDGE_KINDS = ("adjacent", "after_opening_word", "repeated", "similar")
ADJACENT, AFTER_OPENING_WORD, REPEATED, SIMILAR = range(len(EDGE_KINDS))
CHAIN_KINDS = (ADJACENT, AFTER_OPENING_WORD)
# Numbers are similar if this many trailing digits match, ignoring prefixes and punctuation.
SIMILAR_DIGITS = 7

_SHAPE_IDS = {shape: idx for idx, shape in enumerate(SHAPES)}
_CONTEXT_FEATURE_IDS = {feature: idx for idx, feature in enumerate(CONTEXT_FEATURES)}


class Mention(NamedTuple):
    """A graph node. ``sharers`` is the count of similar mentions times its chain's word count."""

    text: int
    start: int
    end: int
    shape: int
    clue: int
    sharers: int


@dataclass(frozen=True)
class MentionGraph:
    """A graph with nodes stored as one array per field, and edges as rows: source, target, kind."""

    nodes: Mention
    edges: np.ndarray

    @classmethod
    def of(cls, texts_with_spans: Iterable[tuple[str, Sequence[Span]]]) -> MentionGraph:
        """Build the graph from (text, pattern spans) pairs."""
        nodes: list[Mention] = []
        edges: list[tuple[int, int, int]] = []
        for text_idx, (text, spans) in enumerate(texts_with_spans):
            cues_by_start = {
                match.start(): match for match in CUE_PATTERN.finditer(text)
            }
            mentions = [
                match
                for match in MENTION_PATTERN.finditer(text)
                if match.start() not in cues_by_start
            ]
            keys = [_get_similarity_key(match) for match in mentions]
            chain_heads = list(
                range(len(mentions))
            )  # Index of the first word of each mention's name
            for src, dst, kind in _iter_edges(text, mentions, keys):
                edges.append((len(nodes) + src, len(nodes) + dst, kind))
                if kind in CHAIN_KINDS:
                    chain_heads[dst] = chain_heads[src]
            key_counts = Counter(keys)
            chain_lengths = Counter(chain_heads)
            features = _extract_context_features(
                mentions, chain_heads, cues_by_start.values(), spans
            )
            for match, key, head, feature in zip(mentions, keys, chain_heads, features):
                shape = _SHAPE_IDS[match.lastgroup]
                group_size = key_counts[key] * chain_lengths[head]
                nodes.append(
                    Mention(
                        text_idx,
                        *match.span(),
                        shape,
                        _CONTEXT_FEATURE_IDS[feature],
                        group_size,
                    )
                )
        fields = np.array(nodes, np.int64).reshape(-1, len(Mention._fields)).T
        return cls(Mention(*fields), np.array(edges, np.int64).reshape(-1, 3).T)

    @property
    def in_pattern(self) -> np.ndarray:
        """Boolean mask of the mentions that overlap a pattern match."""
        return self.nodes.clue >= len(CONTEXT_FEATURES) - len(PATTERNS)

    @property
    def chained(self) -> np.ndarray:
        """Indices of the mentions linked to the previous mention by a chain edge."""
        return self.edges[1, np.isin(self.edges[2], CHAIN_KINDS)]


def _extract_context_features(
    mentions: list[regex.Match],
    chain_heads: list[int],
    cues: Iterable[regex.Match],
    spans: Sequence[Span],
) -> list[str]:
    """Return each mention's overlapping pattern kind, falling back to the cue before its chain."""
    cues_by_end = {cue.end(): cue.lastgroup for cue in cues}
    starts = [match.start() for match in mentions]
    ends = [match.end() for match in mentions]
    features = [cues_by_end.get(starts[head], "none") for head in chain_heads]
    for span in spans:
        first = bisect.bisect(ends, span.start)
        stop = bisect.bisect_left(starts, span.end)
        features[first:stop] = [span.kind] * (stop - first)
    return features


def _get_similarity_key(mention: regex.Match) -> str:
    if mention.lastgroup == "number":
        return extract_digits(mention[0])[-SIMILAR_DIGITS:]
    if mention.lastgroup == "address":
        return mention[0].casefold().partition("@")[0] + "@"
    return mention[0].casefold()


def _iter_edges(
    text: str, mentions: list[regex.Match], keys: list[str]
) -> Iterator[tuple[int, int, int]]:
    first_idx_by_key: dict[str, int] = {}
    for idx, (mention, key) in enumerate(zip(mentions, keys)):
        if (first_idx := first_idx_by_key.setdefault(key, idx)) != idx:
            yield first_idx, idx, (
                REPEATED if mention[0] == mentions[first_idx][0] else SIMILAR
            )
        previous = mentions[idx - 1]
        if previous.end() + 1 == mention.start() and text[previous.end()] == " ":
            if previous.lastgroup == mention.lastgroup == "name":
                # The first word of a sentence is capitalized whether or not it is a name.
                left_context = text[
                    max(previous.start() - 3, 0) : previous.start()
                ].rstrip(" ")
                is_sentence_start = not left_context or left_context[-1] in ".!?:\n"
                yield idx - 1, idx, (
                    AFTER_OPENING_WORD if is_sentence_start else ADJACENT
                )
