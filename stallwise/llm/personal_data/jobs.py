"""Finding the personal data in documents, and masking it."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from stallwise.llm.common.tasks import Columns, annotate, bounded_slices, sanitize_text
from stallwise.llm.personal_data.examples import generate_annotated_examples
from stallwise.llm.personal_data.mentions import CUES, LABELS, SHAPES, MentionGraph
from stallwise.llm.personal_data.patterns import Span, find_pattern_spans
from stallwise.llm.personal_data.skip_chain import SkipChainCRF, fit_crf

MAX_TRAINING_TEXTS = 2_000
GRAPH_BATCH_CHARACTERS = 2**19

# Without a digit, an at sign, an access key or a cue, nothing in a text speaks for any label.
PREFILTER_PATTERN = rf"[0-9@]|{SHAPES['access_key'][0]}|(?i:(?:^|[^a-z])(?:{'|'.join(CUES.values())})\W)"

SPANS_SCHEMA = "spans array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean,belief:double>>"


class Finding(NamedTuple):
    """A span of personal data. The ``belief`` of a span found by its pattern is 1."""

    kind: str
    start: int
    end: int
    by_pattern: bool
    belief: float


@functools.cache
def default_field() -> SkipChainCRF:
    """The field as trained on generated examples, for corpora without annotations."""
    return fit_crf(generate_annotated_examples())


def train_crf(
    annotated: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
) -> SkipChainCRF:
    """Train on the ``text`` and true ``spans`` of at most ``max_texts`` rows, chosen by a hash."""
    chosen = (
        annotated.select(sanitize_text(), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_texts)
    )
    return fit_crf(
        (text, [Span(span["kind"], span["start"], span["end"]) for span in spans or ()])
        for text, spans in chosen.collect()
    )


def find_personal_data(
    documents: DataFrame, field: SkipChainCRF | None = None
) -> DataFrame:
    """Add or replace ``spans``: the :class:`Finding` list of each ``text``, by kind and start.

    Every match of a pattern is a span, even if it overlaps one of another kind. The field adds
    spans beside them: names, secrets and numbers that a cue announces, and all mentions in the
    same text that repeat or resemble personal data found elsewhere in it.

    Null and empty texts have no spans. Texts of any length are read whole, and each row on its
    own, without a shuffle.
    """
    field = field or default_field()
    return annotate(
        documents,
        lambda texts: {"spans": _detect_personal_data(texts, field)},
        SPANS_SCHEMA,
    )


def mask_personal_data(
    documents: DataFrame, field: SkipChainCRF | None = None
) -> DataFrame:
    """Replace what :func:`find_personal_data` finds in each ``text`` by a mark such as ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. Null texts stay null, and all other
    columns stay as they are.
    """
    field = field or default_field()

    def mask(texts: pa.Array) -> Columns:
        found = zip(texts, _detect_personal_data(texts, field))
        return {
            "text": [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in found
            ]
        }

    return annotate(documents, mask, "text string", keep_if_null=True)


def _detect_personal_data(texts: pa.Array, field: SkipChainCRF) -> list[list[Finding]]:
    found: list[list[Finding]] = [[] for _ in range(len(texts))]
    suspect = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    for some in bounded_slices(
        pc.binary_length(texts).to_numpy()[suspect], GRAPH_BATCH_CHARACTERS
    ):
        rows = suspect[some]
        read = [
            (text, find_pattern_spans(text)) for text in texts.take(rows).to_pylist()
        ]
        for row, (_, spans) in zip(rows, read):
            found[row] += (Finding(*span, True, 1.0) for span in spans)
        for number, finding in _infer_spans(read, field):
            found[rows[number]].append(finding)
    for row in suspect:
        found[row].sort(key=lambda finding: (LABELS.index(finding.kind), finding.start))
    return found


def _infer_spans(
    texts: list[tuple[str, list[Span]]], field: SkipChainCRF
) -> Iterator[tuple[int, Finding]]:
    """The field's spans outside the patterns' own, each with the number of its text."""
    graph = MentionGraph.of(texts)
    nodes, (beliefs, _) = graph.nodes, field.beliefs(graph)
    labels = np.where(graph.in_pattern, 0, beliefs.argmax(axis=1))
    # The words of one name make one span.
    continues = np.zeros(len(labels) + 1, bool)
    continues[graph.chained] = labels[graph.chained] == labels[graph.chained - 1]
    cuts = np.flatnonzero(~continues)
    labeled = labels[cuts[:-1]] > 0
    for first, stop in zip(cuts[:-1][labeled], cuts[1:][labeled]):
        label = labels[first]
        start = int(nodes.start[first])
        end = int(nodes.end[stop - 1])
        belief = float(beliefs[first:stop, label].min())
        yield nodes.text[first], Finding(LABELS[label], start, end, False, belief)


def _mask_spans(text: str, spans: list[Finding]) -> str:
    pieces, done = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= done:
            pieces += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*pieces, text[done:]])
