"""Test the nearest neighbour join against a brute-force search."""

from collections import Counter

import numpy as np
import pytest

from stallwise.operators import cell_tree, neighbours
from stallwise.operators.neighbours import NeighbourIndex
from stallwise.sources.small_tables import small_table

SCHEMA = "id string, tag int, point array<double>"


def make_lattice_points(rng, size, n_dims=4):
    """Generate points with many tied distances, one third duplicates and a few outliers."""
    points = rng.integers(0, 7, (size, n_dims)).astype(float)
    points[::3] = 2.0
    points[1::97] *= 1e6
    return points


def as_table(spark, points):
    return small_table(
        spark, [(f"é{i}", i % 3, list(p)) for i, p in enumerate(points)], SCHEMA
    )


def brute_force_neighbours(points, query, k):
    distances = ((points - query) ** 2).sum(axis=1)
    return sorted((distance, f"é{i}", i % 3) for i, distance in enumerate(distances))[
        :k
    ]


@pytest.mark.parametrize("count", [1, 15])
@pytest.mark.parametrize("shape", ["lattice", "cloud"])
def test_local_search_matches_brute_force(monkeypatch, shape, count):
    monkeypatch.setattr(cell_tree, "LEAF_ROWS", 20)
    monkeypatch.setattr(cell_tree, "QUERY_BATCH", 7)
    rng = np.random.default_rng(3)
    samples = (
        make_lattice_points(rng, 1200)
        if shape == "lattice"
        else rng.standard_cauchy((1200, 6))
    )
    points, queries = samples[:1000], samples[1000:]
    _, indices, _ = cell_tree.find_nearest_neighbours(
        points, queries, np.full(len(queries), np.inf), count, 1.0
    )
    distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    assert (
        indices.reshape(-1, count)
        == distances.argsort(axis=1, kind="stable")[:, :count]
    ).all()


def test_join_is_exact_across_cells_shards_and_chunks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "TARGET_CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "MAX_POINTS_PER_TASK", 30)
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(4)
    points = make_lattice_points(rng, 900)
    queries = make_lattice_points(rng, 200)
    index = NeighbourIndex.build(as_table(spark, points), 15)
    assert (
        index.points.select("cell", "shard").distinct().count()
        > len(index.crowded.cells)
        > 4
    )
    _, point_counts = np.unique(points, axis=0, return_counts=True)
    assert index.points.count() == np.minimum(point_counts, 15).sum() < len(points)

    actual = dict(index.search(as_table(spark, queries)).collect())
    assert actual == {
        f"é{i}": brute_force_neighbours(points, query, 15)
        for i, query in enumerate(queries)
    }


def test_query_visits_few_shards_of_an_oversized_cell(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 1)
    monkeypatch.setattr(neighbours, "MAX_POINTS_PER_TASK", 64)
    visit_counts = Counter()
    original_visit = NeighbourIndex._visit

    def spy_visit(index, df, approximation_factor):
        visit_counts.update(row.id for row in df.collect())
        return original_visit(index, df, approximation_factor)

    monkeypatch.setattr(NeighbourIndex, "_visit", spy_visit)
    points, queries = np.split(np.random.default_rng(6).random((2100, 2)), [2000])
    index = NeighbourIndex.build(as_table(spark, points), 5)
    actual = dict(index.search(as_table(spark, queries)).collect())
    assert actual == {
        f"é{i}": brute_force_neighbours(points, query, 5)
        for i, query in enumerate(queries)
    }
    assert (
        index.points.select("cell", "shard").distinct().count()
        > 30
        > 4 * max(visit_counts.values())
    )


def test_approximate_search_stays_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TARGET_CELL_ROWS", 100)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 5))
    queries = rng.normal(size=(100, 5))
    index = NeighbourIndex.build(as_table(spark, points), 15)
    actual = dict(index.search(as_table(spark, queries), tolerance=0.5).collect())
    for i, query in enumerate(queries):
        pairs = zip(
            actual[f"é{i}"], brute_force_neighbours(points, query, 15), strict=True
        )
        assert all(
            neighbour.distance <= exact[0] * 1.5**2 for neighbour, exact in pairs
        )
        assert len({neighbour.id for neighbour in actual[f"é{i}"]}) == 15


def test_search_returns_all_points_when_fewer_than_k(spark):
    points = np.array([[0.0], [3.0]])
    index = NeighbourIndex.build(as_table(spark, points), 15)
    assert index.search(as_table(spark, [[2.0]])).collect() == [
        ("é0", brute_force_neighbours(points, 2.0, 15))
    ]
    assert index.search(as_table(spark, [])).isEmpty()


def test_index_build_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="at least one point"):
        NeighbourIndex.build(as_table(spark, []), 15)


def test_points_are_stored_as_binary_and_can_be_reindexed(spark):
    points = np.array([[0.0, 1.5], [-0.0, 1.5], [0.0, 1.5], [0.1, -1e-300]])
    index = NeighbourIndex.build(as_table(spark, points), 2)
    stored_points = {
        row.id: np.frombuffer(row.point).tolist() for row in index.points.collect()
    }
    assert stored_points == {f"é{i}": points[i].tolist() for i in (0, 1, 3)}
    np.testing.assert_equal(
        index.tree.boxes[0], (points.min(axis=0), points.max(axis=0))
    )
    neighbours_df = NeighbourIndex.build(index.points, 2).search(
        as_table(spark, [[1.0, 1.0]])
    )
    assert neighbours_df.collect() == [("é0", brute_force_neighbours(points, 1.0, 2))]
