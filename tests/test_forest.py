"""Test the random forest against an exhaustive split search and across partitionings."""

import numpy as np
import pytest

from stallwise.columns import PRODUCT_ID
from stallwise.modeling.classifiers import RandomForest
from stallwise.modeling.forest import grow_trees
from stallwise.modeling.training_set import assemble_features, training_set
from stallwise.modeling.trees import (
    LEAF,
    TrainingBatch,
    BinnedFeatures,
    TreeRouter,
    TreeGrower,
    HistogramBuilder,
    Tree,
    bootstrap_multiplier,
    compute_bootstrap_counts,
)
from stallwise.preparation.encoding import CLASS_ID
from stallwise.sources.small_tables import small_table
from tests.support import spark_jobs

FEATURE_COLUMNS = ["a", "b", "c"]


def weighted_impurity(counts, weights):
    proportions = counts * weights / (counts @ weights)
    return (counts @ weights) * (1 - proportions @ proportions)


def leaf_probabilities(forest, tree, feature_vector):
    node = 0
    while tree.cuts[node] != LEAF:
        feature = tree.inputs[node]
        node = tree.lefts[node] + (
            feature_vector[feature] > forest.edges[feature][tree.cuts[node]]
        )
    return (
        tree.counts[node]
        * forest.class_weights
        / (tree.counts[node] @ forest.class_weights)
    )


def test_forest_is_partition_invariant_and_averages_leaf_probabilities(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{i}", i % 5 // 2, *rng.normal(size=3).tolist()) for i in range(600)]
    schema = f"{PRODUCT_ID} string, {CLASS_ID} int, a double, b double, c double"
    df, forests = small_table(spark, rows, schema), []
    for partitioned_df, partition_rows in ((df, 1000), (df.repartition(7), 100)):
        with training_set(partitioned_df, FEATURE_COLUMNS, ["x", "y", "z"]) as data:
            forests.append(
                RandomForest.fit(data, 3, balanced=True, partition_rows=partition_rows)
            )
    baseline_trees, repartitioned_trees = (
        [tree for group in forest.groves for tree in group.trees] for forest in forests
    )
    np.testing.assert_equal(baseline_trees, repartitioned_trees)

    forest = forests[1]
    keys = df.selectExpr(f"hash({PRODUCT_ID})").toArrow()[0].to_numpy().view(np.uint32)
    for group in forest.groves:
        sample_size = compute_bootstrap_counts(
            keys, bootstrap_multiplier(group.seed)
        ).sum()
        assert group.trees[0].counts[group.trees[0].cuts == LEAF].sum() == sample_size
    for row in forest.with_probabilities(
        df.withColumn("point", assemble_features(FEATURE_COLUMNS))
    ).collect():
        expected = np.mean(
            [
                leaf_probabilities(forest, tree, row.point)
                for tree in repartitioned_trees
            ],
            axis=0,
        )
        np.testing.assert_allclose(row.probabilities, expected)


def test_each_split_minimizes_impurity_among_candidates():
    rng = np.random.default_rng(4)
    seed = 7
    weights = np.array([1.0, 2.5, 0.5])
    bin_ids = rng.integers(6, size=(3001, 5), dtype=np.uint8)
    class_ids = np.arange(3001) % 3
    keys = rng.integers(2**32, size=3001, dtype=np.uint32)
    bootstrap_counts = compute_bootstrap_counts(keys, bootstrap_multiplier(seed))
    batches = [
        TrainingBatch(keys[i::2], class_ids[i::2], BinnedFeatures.of(bin_ids[i::2]))
        for i in (0, 1)
    ]
    grower, tree = TreeGrower(5, 8, tuple(weights), 5), Tree.of_leaves(
        np.zeros((1, 3), np.int64)
    )

    def count_classes(rows):
        return np.bincount(class_ids[rows], bootstrap_counts[rows], minlength=3)

    def split_rows(rows, feature, threshold):
        return (
            rows[bin_ids[rows, feature] <= threshold],
            rows[bin_ids[rows, feature] > threshold],
        )

    def impurity(*subsets):
        if min(bootstrap_counts[rows].sum() for rows in subsets) < 5:
            return np.inf
        return sum(weighted_impurity(count_classes(rows), weights) for rows in subsets)

    rows_by_node, depth = {0: np.arange(3001)}, 0
    while rows_by_node:
        nodes, rows_by_child, depth = np.array(sorted(rows_by_node)), {}, depth + 1
        tree = tree.split(
            *grower.best_splits(seed, nodes, grower.count(tree, seed, nodes, batches))
        )
        for node, features in zip(nodes, grower.candidates(seed, nodes).T):
            rows, chosen_split = rows_by_node[node], [rows_by_node[node]]
            if tree.cuts[node] != LEAF:
                chosen_split = split_rows(rows, tree.inputs[node], tree.cuts[node])
                rows_by_child |= dict(enumerate(chosen_split, int(tree.lefts[node])))
            candidate_impurities = [
                impurity(*split_rows(rows, feature, threshold))
                for feature in features
                for threshold in range(8)
            ]
            assert impurity(*chosen_split) == pytest.approx(
                min(impurity(rows), *candidate_impurities)
            )
        assert all(
            (tree.counts[node] == count_classes(rows)).all()
            for node, rows in rows_by_child.items()
        )
        rows_by_node = rows_by_child
    assert depth > 10


def test_indicator_histograms_are_exact_using_only_flags():
    rng = np.random.default_rng(6)
    seed = 9
    n_rows = 2000
    bin_ids = rng.integers([2, 7, 2, 2, 5, 2, 7, 2, 2, 2], size=(n_rows, 10)).astype(
        np.uint8
    )
    keys = rng.integers(2**32, size=n_rows, dtype=np.uint32)
    class_ids = np.arange(n_rows) % 3
    grower = TreeGrower(10, 8, (1.0, 1.0, 1.0), 5, indicators=(0, 2, 3, 5, 7, 9))
    zero_counts = np.zeros((2, 3), np.int64)
    tree = Tree.of_leaves(zero_counts[:1]).split([0], [1], [3], zero_counts)
    tree = tree.split([2], [4], [1], zero_counts)
    nodes = np.array([1, 4])
    leaf_ids = np.where(bin_ids[:, 1] <= 3, 1, 3 + (bin_ids[:, 4] > 1))

    expected = np.zeros((3, 4, 2, 8), int)
    bootstrap_counts = compute_bootstrap_counts(keys, bootstrap_multiplier(seed))
    for (candidate_idx, node_idx), feature in np.ndenumerate(
        grower.candidates(seed, nodes)
    ):
        rows = leaf_ids == nodes[node_idx]
        np.add.at(
            expected,
            (class_ids[rows], candidate_idx, node_idx, bin_ids[rows, feature]),
            bootstrap_counts[rows],
        )

    batch_indices = np.split(np.arange(n_rows), [*range(1, 10), 1033])
    batches = [
        grower.batch(keys[rows], class_ids[rows], bin_ids[rows])
        for rows in batch_indices
    ]
    for batch in batches:
        batch.binned.numbers[list(grower.indicators)] = 0
    np.testing.assert_equal(grower.count(tree, seed, nodes, batches), expected.ravel())


def test_assemble_features_uses_whole_stage_codegen(spark):
    expressions = (
        "id / 2",
        "double('NaN')",
        "double('-Infinity')",
        "double(NULL)",
        "id",
    )
    df = spark.range(3, 4).selectExpr(*expressions).toDF("a", "b", "c", "d", "e f")
    vectors_df = df.select(assemble_features(df.columns))
    assert vectors_df.collect() == [([1.5, 0.0, 0.0, 0.0, 3.0],)]
    assert (
        vectors_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .startswith("*(1) Project")
    )


def test_bootstrap_counts_are_poisson_and_uncorrelated():
    keys = np.random.default_rng(5).integers(2**32, size=200_000, dtype=np.uint32)
    bootstrap_counts = np.array(
        [
            compute_bootstrap_counts(keys, bootstrap_multiplier(seed))
            for seed in range(42, 52)
        ]
    )
    np.testing.assert_allclose(bootstrap_counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(bootstrap_counts), np.eye(10), atol=0.02)


def test_large_balanced_forest_runs_no_more_jobs_than_single_tree(spark):
    rows = [(f"p{i}", int(i % 4 == 0), float(i % 4)) for i in range(200)]
    df = small_table(spark, rows, f"{PRODUCT_ID} string, {CLASS_ID} int, a double")
    with training_set(df, ["a"], ["common", "rare"]) as data:
        with spark_jobs(spark) as count_single_tree_jobs:
            RandomForest.fit(data, 1, balanced=True)
        with spark_jobs(spark) as count_forest_jobs:
            forest = RandomForest.fit(data, 400, balanced=True)
    assert sum(len(group.trees) for group in forest.groves) == 400
    assert 0 < count_forest_jobs() <= count_single_tree_jobs()


def test_single_block_deep_trees_run_no_more_jobs_than_stumps(spark):
    rng = np.random.default_rng(8)
    rows = [(f"p{i}", i % 2, rng.normal(size=3).tolist()) for i in range(600)]
    df = small_table(spark, rows, "id string, class_id int, point array<double>")
    bin_edges = [[-1.0, -0.5, 0.0, 0.5, 1.0]] * 3
    grower = TreeGrower(3, 8, (1.0, 1.0), 5)
    with spark_jobs(spark) as count_stump_jobs:
        stumps = grow_trees(df, bin_edges, grower, [1, 2], depth=1, blocks=1)
    with spark_jobs(spark) as count_deep_tree_jobs:
        deep_trees = grow_trees(df, bin_edges, grower, [1, 2], depth=15, blocks=1)
    assert all(
        len(stump.cuts) == 3 < len(tree.cuts) for stump, tree in zip(stumps, deep_trees)
    )
    assert 0 < count_deep_tree_jobs() <= count_stump_jobs()


@pytest.mark.parametrize("depth", [3, 12])
def test_router_skips_rows_outside_target_leaves(depth):
    rng, n_rows = np.random.default_rng(9), 5003
    bin_ids = rng.integers(8, size=(n_rows, 30), dtype=np.uint8)
    tree = Tree.of_leaves(np.zeros((1, 2)))
    leaf_ids = np.zeros(n_rows, int)
    nodes = tree.lefts
    for _ in range(depth):
        n_existing_nodes, (features, thresholds) = (
            len(tree.cuts),
            rng.integers([0, 2], [30, 5], (len(nodes), 2)).T,
        )
        tree = tree.split(nodes, features, thresholds, np.zeros((2 * len(nodes), 2)))
        goes_right = (
            bin_ids[np.arange(n_rows), tree.inputs[leaf_ids]] > tree.cuts[leaf_ids]
        )
        leaf_ids = tree.lefts[leaf_ids] + goes_right
        nodes = np.delete(tree.lefts[n_existing_nodes:], slice(3, None, 7))

    binned = BinnedFeatures.of(bin_ids)
    row_mask = np.arange(n_rows) % 3 > 0
    target_leaves = np.unique(leaf_ids)[-2:]
    np.testing.assert_equal(
        TreeRouter(tree).leaves_of(binned, True), (np.arange(n_rows), leaf_ids)
    )
    rows = np.flatnonzero(np.isin(leaf_ids, target_leaves) & row_mask)
    np.testing.assert_equal(
        TreeRouter(tree, target_leaves).leaves_of(binned, row_mask),
        (rows, leaf_ids[rows]),
    )


@pytest.mark.parametrize("indicators", [(), (0, 2, 3, 5)])
def test_whole_tree_matches_level_wise_growth_without_sorting_rows(
    monkeypatch, indicators
):
    rng = np.random.default_rng(10)
    seed = 11
    n_rows = 3000
    bin_ids = rng.integers([2, 7, 2, 2, 5, 2, 7], size=(n_rows, 7)).astype(np.uint8)
    keys = rng.integers(2**32, size=n_rows, dtype=np.uint32)
    class_ids = np.where(bin_ids[:, 1] < 2, 0, rng.integers(3, size=n_rows))
    grower = TreeGrower(7, 8, (1.0, 2.5, 0.5, 1.0), 5, indicators)
    batch_indices = np.split(np.arange(n_rows), [*range(1, 10), 1033])
    batches = [
        grower.batch(keys[rows], class_ids[rows], bin_ids[rows])
        for rows in batch_indices
    ]

    tree, nodes = grower.sapling()
    for _ in range(9):
        histograms = grower.count(tree, seed, nodes, batches)
        first_node_counts = grower.node_counts(nodes, histograms)[:, 0]
        tree, nodes = grower.deepen(
            tree, first_node_counts, *grower.best_splits(seed, nodes, histograms)
        )
    monkeypatch.delattr(HistogramBuilder, "_in_runs")
    np.testing.assert_equal(grower.whole_tree(seed, 9, batches), tree)
    assert len(tree.cuts) > 100
