"""Tests for the Jaccard similarity join on word shingles."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stallwise.llm.duplicates.jobs import (
    JoinSettings,
    drop_duplicates,
    duplicate_groups,
    similar_pairs,
)
from stallwise.llm.duplicates.signature_tree import build_tree, iter_candidate_pairs
from stallwise.llm.queries import near_duplicate_groups
from stallwise.llm.sql import NEAR_DUPLICATE_GROUPS
from stallwise.llm.tables import DOCUMENTS
from stallwise.sources.small_tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lower_ascii,
    random_words,
    run_sql,
    smallest_reachable,
)
from tests.support import assert_same_records, collect_as_dicts

SMALL_CHUNK_SETTINGS = JoinSettings(chunk_bytes=20_000, block_shingles=2048)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(shingle_sets):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def expected_groups(texts):
    shingle_sets = list(map(shingles, texts))
    groups = smallest_reachable(
        range(len(shingle_sets)), find_similar_pairs(shingle_sets)
    )
    return [(i, len(shingle_sets[i]), groups[i]) for i in range(len(shingle_sets))]


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate texts by successive random edits, so many pairs fall near the Jaccard threshold."""
    rng = random.Random(5)
    footer = random_words(15, seed=99)
    texts = [random_words(rng.randrange(3, 120), seed) + footer for seed in range(12)]
    for i in range(400):
        words = list(rng.choice(texts[:2] if i % 3 else texts))
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [f"edit{rng.randrange(3)}"]
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("settings", [JoinSettings(), SMALL_CHUNK_SETTINGS])
def test_duplicate_groups_match_brute_force(
    spark, many_partitions, drifting_texts, settings
):
    actual = duplicate_groups(make_corpus(spark, drifting_texts), settings).collect()
    assert sorted(map(tuple, actual)) == expected_groups(drifting_texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, drifting_texts):
    shingle_sets = list(map(shingles, drifting_texts))
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets)
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]
    actual = similar_pairs(
        make_corpus(spark, drifting_texts), SMALL_CHUNK_SETTINGS
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_signature_tree_prunes_by_bitmap_and_size_but_keeps_saturated_bitmaps():
    shingle_sets = [np.arange(100) + 100 * (i // 2) for i in range(60)]
    shingle_sets += [np.arange(50_000), np.arange(50_000) + 100]
    table = pa.table(
        {
            "shared": [shingle_set.tobytes() for shingle_set in shingle_sets],
            "n_shingles": list(map(len, shingle_sets)),
            "family": [0] * len(shingle_sets),
        }
    )
    actual = iter_candidate_pairs(
        build_tree(table), np.arange(62), range(62), range(62), 75
    )
    assert sorted(actual) == [(i, i + 1) for i in range(0, 62, 2)]


def test_handles_edge_case_texts_threshold_ties_and_duplicate_rows(spark):
    at_threshold = ["a b c d e f g", "A\tb c d e f g\nh", "b c d e f g h i j"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "é x",
        "É x",
        "x é",
        "é x",
    ]
    documents = make_corpus(spark, texts).withColumns(
        {"component_id": lit("x"), "chunk": lit(1)}
    )
    actual = duplicate_groups(documents.union(documents)).collect()
    expected = expected_groups(texts)
    assert sorted(map(tuple, actual)) == sorted(expected * 2)
    deduplicated_df = drop_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        group for _, _, group in expected
    }


def test_handles_empty_table_and_null_ids(spark):
    assert duplicate_groups(make_corpus(spark, [])).count() == 0
    documents = small_table(
        spark, [(None, "a b"), (1, "a b")], "doc_id bigint, text string"
    )
    assert set(map(tuple, duplicate_groups(documents).collect())) == {
        (None, 1, None),
        (1, 1, 1),
    }


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_sql(
        NEAR_DUPLICATE_GROUPS, documents=DOCUMENTS.read(spark, sample_data)
    )
    assert_same_records(
        collect_as_dicts(near_duplicate_groups(spark, sample_data)), expected
    )
