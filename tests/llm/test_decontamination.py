"""Tests for the positional index and benchmark passage search."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stallwise.llm.decontamination.index import PositionalIndex, decode_positions
from stallwise.llm.decontamination.jobs import contamination, drop_contaminated
from stallwise.llm.decontamination.search import find_passages
from stallwise.llm.queries import benchmark_overlap
from stallwise.llm.tables import BENCHMARK, DOCUMENTS
from stallwise.sources.small_tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    make_corpus,
    random_words,
)


def make_benchmark(spark, rows):
    return small_table(spark, rows, "item_id bigint, text string")


def word_ngrams(text, size):
    words = alphanumeric_words(text)
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def matches_with_slop(words, ngram, slop):
    for first in (pos for pos, word in enumerate(words) if word == ngram[0]):
        remaining = list(ngram)
        for last in range(first, min(first + len(ngram) + slop, len(words))):
            remaining = remaining[words[last] == remaining[0] :]
            if not remaining:
                yield first, last
                break


def test_index_round_trips_words_and_positions(spark, folder):
    PositionalIndex.build(make_corpus(spark, EDGE_CASE_TEXTS), folder, segment_bytes=40)
    index = PositionalIndex.load(folder)
    postings = index.postings.toArrow()
    positions, lengths = decode_positions(postings["gaps"])
    exploded = [
        row for row, length in zip(postings.to_pylist(), lengths) for _ in range(length)
    ]
    word_at = {
        (row["segment"], pos): row["term"] for row, pos in zip(exploded, positions)
    }
    for segment, doc_id, first, count, _ in index.documents.collect():
        words = [word_at[segment, first + offset] for offset in range(count)]
        assert words == alphanumeric_words(EDGE_CASE_TEXTS[doc_id])


@pytest.mark.parametrize("slop", [0, 2])
def test_passages_match_brute_force_scan(spark, folder, slop):
    rng = random.Random(slop)

    def generate_text(word_limit):
        return " ".join(
            rng.choices("abcdE", [8, 4, 2, 1, 1], k=rng.randrange(word_limit))
        )

    texts = [generate_text(40) for _ in range(60)]
    items = [generate_text(9) for _ in range(14)]
    index = PositionalIndex.build(make_corpus(spark, texts), folder, segment_bytes=300)
    passages = find_passages(
        index, make_benchmark(spark, enumerate(items)), 4, slop, block_bytes=70
    )
    actual = [
        (doc_id, item_id, pos, exact)
        for doc_id, item_id, first, last, exact, *_ in passages.collect()
        for pos in range(first, last + 1)
    ]
    expected = {
        (doc_id, item_id, pos, last - first < len(ngram))
        for doc_id, document in enumerate(texts)
        for item_id, item in enumerate(items)
        for ngram in word_ngrams(item, 4)
        for first, last in matches_with_slop(alphanumeric_words(document), ngram, slop)
        for pos in range(first, last + 1)
    }
    assert sorted(actual) == sorted(expected)


def test_handles_edge_cases_in_corpus_and_benchmark(spark, many_partitions):
    words = random_words(12)
    item = " ".join(words)
    with_insertion = " ".join([*words[:5], "extra", *words[5:10]])
    texts = [
        *EDGE_CASE_TEXTS,
        f"Intro: {', '.join(words).upper()}!",
        with_insertion,
        " ".join(words[:9]),
    ]
    items = [(2, item), (2, item), (10, item), (None, "x"), (4, None), (5, "!")]
    items.append((6, "and again " * 9))
    documents = make_corpus(spark, texts).withColumns(
        {"n_hit": lit("x"), "segment": lit(0)}
    )
    result = contamination(documents.union(documents), make_benchmark(spark, items))
    assert result.count() == 2 * len(texts)
    actual = {doc_id: tuple(row)[1:5] for doc_id, row in collect_by_id(result).items()}
    assert [actual[doc_id] for doc_id in (0, 1, 2)] == [(0, 0, [], 0)] * 3
    assert actual[3] == (1, 1, [], 1)
    assert actual[8] == (30_000, 30_000, [6], 30_000)
    assert actual[9] == (13, 12, [2, 10], 12)
    assert actual[10] == (11, 0, [], 11) and actual[11] == (9, 0, [], 0)
    clean_df = drop_contaminated(documents, make_benchmark(spark, items))
    assert clean_df.columns == documents.columns and set(actual) - set(
        collect_by_id(clean_df)
    ) == {3, 8, 9}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_null_or_duplicate_ids_are_checked_by_text(spark, doc_id):
    rows = [(doc_id, "it quotes the test item"), (doc_id, "clean")]
    documents = small_table(spark, rows, "doc_id bigint, text string")
    documents = documents.withColumns({"fingerprint": lit(0), "unwanted_id": lit(7)})
    items = make_benchmark(spark, [(1, "the test item")])
    actual = sorted(
        tuple(row)[1:4] for row in contamination(documents, items).collect()
    )
    assert actual == [(1, 0, []), (5, 3, [1])]
    assert [row.text for row in drop_contaminated(documents, items).collect()] == [
        "clean"
    ]


def test_handles_empty_tables(spark):
    assert (
        contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    for items in ([], [(1, None)]):
        (row,) = contamination(
            make_corpus(spark, ["a b"]), make_benchmark(spark, items)
        ).collect()
        assert tuple(row) == (0, 2, 0, [], 0, [])


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_data):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in BENCHMARK.read(spark, sample_data).collect():
        for ngram in word_ngrams(text, 10):
            item_ids_by_ngram[ngram].add(str(item_id))
    sizes = set(map(len, item_ids_by_ngram))
    actual = collect_by_id(benchmark_overlap(spark, sample_data))
    for document in DOCUMENTS.read(spark, sample_data).collect():
        words = tuple(alphanumeric_words(document.text))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected = (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
        assert tuple(actual[document.doc_id])[1:6] == expected
    assert any(row.contaminated for row in actual.values())
