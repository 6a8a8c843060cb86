"""Tests for the epsilon grid order join."""

import numpy as np
from pyspark.sql.functions import lit

from stallwise.llm.common.blocks import SortedBlocks
from stallwise.llm.embedding_join import iter_candidate_intervals, embedding_duplicates
from stallwise.llm.queries import embedding_groups
from stallwise.llm.sql import EMBEDDING_GROUPS
from stallwise.llm.tables import EMBEDDINGS
from stallwise.sources.small_tables import small_table
from tests.llm.support import run_sql, smallest_reachable
from tests.support import assert_same_records, collect_as_dicts


def make_embeddings(spark, rows):
    return small_table(spark, rows, EMBEDDINGS.schema)


def make_clustered_vectors(count):
    """Generate labeled vectors near a 3D subspace, a third of them (near-)duplicates of the first."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 3)) @ rng.normal(size=(3, 12))
    vectors += 0.45 * rng.normal(size=vectors.shape)
    vectors[::6] = vectors[0]
    vectors[1::6] = vectors[0] + 0.1 * rng.normal(size=vectors[1::6].shape)
    return vectors.astype(np.float32), rng.choice(4, count, p=[0.7, 0.2, 0.09, 0.01])


def brute_force_groups(vectors, labels):
    ids = range(len(vectors))
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = smallest_reachable(ids, np.argwhere(np.triu(adjacency)).tolist())
    return [(i, adjacency[i].sum(), groups[i], groups[i] == i) for i in ids]


def test_neighbor_counts_and_groups_match_brute_force(spark, many_partitions):
    vectors, labels = make_clustered_vectors(1500)
    expected = brute_force_groups(vectors, labels)
    embeddings = make_embeddings(
        spark, zip(range(1500), vectors.tolist(), labels.tolist())
    )
    for block_vectors in (100, 700):
        actual = embedding_duplicates(embeddings, block_vectors=block_vectors).collect()
        assert sorted(map(tuple, actual)) == expected


def test_near_duplicate_blocks_are_counted_without_comparison(
    spark, many_partitions, monkeypatch
):
    # Four tight clusters at these angles: the second matches the first, the third matches part of
    # the second, and the fourth has a different label.
    angles = np.repeat([0, 0.2, 0.2 + np.arccos(0.93), 0], 200)
    labels = np.arange(800) // 600
    vectors = np.column_stack([np.cos(angles), np.sin(angles), np.zeros(800)])
    vectors = (vectors + np.random.default_rng(0).normal(0, 1e-3, (800, 3))).astype(
        np.float32
    )
    vectors[1::40] = vectors[::40]
    pair_counts = []
    original_meetings = SortedBlocks.meetings

    def spy_on_meetings(blocks, pairs):
        pair_counts.append(pairs.count())
        return original_meetings(blocks, pairs)

    monkeypatch.setattr(SortedBlocks, "meetings", spy_on_meetings)
    embeddings = make_embeddings(
        spark, zip(range(800), vectors.tolist(), labels.tolist())
    )
    actual = embedding_duplicates(embeddings, block_vectors=15).collect()
    assert sorted(map(tuple, actual)) == brute_force_groups(vectors, labels)
    # Each cluster fills 13 blocks. Only the second and third should need cross-block comparisons.
    assert sum(pair_counts) <= 4 * 13 + 13 * 13


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 20, 8192)[:, None]
    full_range = slice(0, 8192)
    pairs = list(
        iter_candidate_intervals(points, np.zeros(8192), full_range, full_range, 0.14)
    )
    assert len(pairs) == 32 + 31


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]] * 2
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 0.0], 1),
        *[(31, [3e38, 1e37], 1)] * 2,
        (32, [1e-44, 0], 1),
    ]
    embeddings = make_embeddings(spark, unmatched_rows + matched_rows).withColumns(
        {"kept": lit(0), "family": lit("x")}
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    expected += [(row[0], 3, 30, row[0] == 30) for row in matched_rows]
    assert sorted(map(tuple, embedding_duplicates(embeddings).collect())) == expected


def test_handles_empty_table(spark):
    assert embedding_duplicates(make_embeddings(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_data, tmp_path):
    vectors, labels = make_clustered_vectors(200)
    clustered_df = make_embeddings(
        spark, zip(range(-200, 0), vectors.tolist(), labels.tolist())
    )
    EMBEDDINGS.read(spark, sample_data).union(clustered_df).write.parquet(
        EMBEDDINGS.path(tmp_path)
    )
    expected = run_sql(EMBEDDING_GROUPS, embeddings=EMBEDDINGS.read(spark, tmp_path))
    assert_same_records(collect_as_dicts(embedding_groups(spark, tmp_path)), expected)
