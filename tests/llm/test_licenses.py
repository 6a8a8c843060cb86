"""Tests for fuzzy matching of license notices. The misspelled notices are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from stallwise.llm.licenses import BASE_NOTICES, LicenseNotice, scan_licenses
from stallwise.llm.queries import license_notices
from stallwise.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    make_corpus,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def brute_force_matches(text, notice):
    words = alphanumeric_words(text)
    candidates = sorted(
        (edit_distance(" ".join(words[start:stop]), notice.phrase), start, stop)
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
        if abs(len(" ".join(words[start:stop])) - len(notice.phrase))
        <= notice.max_edits
    )
    matched_positions = set()
    for edits, start, stop in candidates:
        if (
            edits == 0
            or edits <= notice.max_edits
            and matched_positions.isdisjoint(range(start, stop))
        ):
            matched_positions.update(range(start, stop))
            yield start, notice.phrase, edits


def add_typos(phrase, rng):
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos] + rng.choice(["", *"ecsé "]) + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_scan_matches_brute_force_edit_distance_search(spark):
    rng = random.Random(1)
    phrases = [notice.phrase for notice in BASE_NOTICES] + ["a", "the"]
    texts = [
        " ".join(add_typos(phrase, rng) for phrase in rng.choices(phrases, k=4))
        for _ in range(600)
    ]
    for row in scan_licenses(make_corpus(spark, texts), BASE_NOTICES).collect():
        expected = sorted(
            match
            for notice in BASE_NOTICES
            for match in brute_force_matches(row.text, notice)
        )
        assert [
            (match.word, match.phrase, match.edits) for match in row.notices
        ] == expected, row.text


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Under the GNU\n  General Pubic Licence; or CC-BY-NC. Submit licenses."
    (row,) = scan_licenses(make_corpus(spark, [text])).collect()
    assert [
        (match.label, text[match.start : match.end], match.edits)
        for match in row.notices
    ] == [
        ("gpl", "GNU\n  General Pubic Licence", 2),
        ("cc-by", "CC-BY", 0),
        ("cc-by-nc", "CC-BY-NC", 0),
    ]


def test_handles_edge_case_texts_column_name_collisions_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "filler " * 50_000 + "MIT License, " * 500]
    docs_df = make_corpus(spark, texts).withColumn("notices", lit(1))
    rows = scan_licenses(docs_df.union(docs_df)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.n_words == len(alphanumeric_words(row.text))
        assert len(row.notices) == (500 if row.doc_id == len(EDGE_CASE_TEXTS) else 0)
    assert scan_licenses(make_corpus(spark, [])).count() == 0


def test_notice_rejects_unnormalized_phrase():
    with pytest.raises(ValueError, match="lower-case"):
        LicenseNotice("CC-BY", "cc-by", 0)


def test_base_notice_positions_on_sample_data(spark, sample_data):
    actual = collect_by_id(license_notices(spark, sample_data))
    for document in DOCUMENTS.read(spark, sample_data).collect():
        words, row = alphanumeric_words(document.text), actual[document.doc_id]
        matches = [
            (start, notice.label)
            for notice, phrase in (
                (base_notice, base_notice.phrase.split())
                for base_notice in BASE_NOTICES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert tuple(row)[1:6] == (*expected, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert any(row.n_base for row in actual.values())
