"""Tests for each classifier: agreement with brute-force references, held-out performance and save/load round trips."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from staylens.ml import boosted_grid, neighbor_search, trees
from staylens.ml.boosting import Boosting
from staylens.ml.forest import UNLIMITED_DEPTH, Forest
from staylens.ml.linear import Logistic, SupportVectorClassifier
from staylens.ml.models import CLASSIFIERS, RiskModel
from staylens.ml.neighbor_search import NeighborIndex
from staylens.ml.neighbors import Neighbors, NeighborScorer
from staylens.ml.point_groups import PointGroups
from staylens.ml.training import Experiment
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder
from tests import brute_force
from tests.brute_force import area_under_curve, collect_rows_and_features
from tests.support import (
    assert_same_table,
    get_physical_plan,
    override_hot_key_threshold,
    collect_sorted_tuples,
)

MIN_TEST_AUC = {
    "logistic_regression": 0.75,
    "decision_tree": 0.55,
    "random_forest": 0.74,
    "gradient_boosting": 0.75,
    "nearest_neighbors": 0.63,
    "calibrated_svm": 0.74,
    "regularized_boosting": 0.7,
}


def collect_training_data(experiment: Experiment):
    return collect_rows_and_features(
        experiment.training.rows, experiment.training.preparation
    )


@pytest.fixture(scope="module")
def models(spark, visits):
    """Fit all standard models in parallel."""
    fit_jobs = [
        partial(RiskModel.fit, settings, visits.training)
        for settings in CLASSIFIERS.values()
    ]
    return dict(zip(CLASSIFIERS, run_in_parallel(spark, fit_jobs)))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_saved_model_predicts_held_out_visits(
    spark, visits, models, medium_dir, tmp_path, name
):
    model = models[name]
    model.save(spark, str(tmp_path))
    predictions = model.scorer.score(visits.test_rows).toPandas().set_index("row_id")
    assert (
        MIN_TEST_AUC[name]
        < area_under_curve(predictions.label, predictions.probability)
        < 0.9
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.label.mean(), abs=0.05
    )

    all_scores = RiskModel.load(spark, str(tmp_path)).score(
        DataFolder(spark, medium_dir)["raw_readmissions"]
    )
    all_scores = all_scores.toPandas().set_index("row_id").probability
    assert len(all_scores) == 4000 and all_scores.between(0, 1).all()
    assert (all_scores[predictions.index] == predictions.probability).all()


@pytest.mark.parametrize("experiment", ["visits", "awkward_visits"])
def test_logistic_regression_converges_to_optimum(request, experiment):
    experiment = request.getfixturevalue(experiment)
    rows, features = collect_training_data(experiment)
    weights, intercept = brute_force.fit_l2_logistic_regression(
        features, rows.label.to_numpy()
    )
    scorer = Logistic().fit(experiment.training)
    assert scorer.weights == pytest.approx(weights, abs=0.01)
    predictions, features = collect_rows_and_features(
        scorer.score(experiment.rows), experiment.training.preparation
    )
    expected = brute_force.sigmoid(features @ weights + intercept)
    assert predictions.probability.to_numpy() == pytest.approx(expected, abs=0.003)


def test_l1_logistic_regression_converges_to_sparse_optimum(visits):
    rows, features = collect_training_data(visits)
    weights, intercept = brute_force.fit_l1_logistic_regression(
        features, rows.label.to_numpy(), 0.05
    )
    scorer = Logistic(inverse_strength=0.05, penalty="l1").fit(visits.training)
    probabilities = brute_force.sigmoid(features @ scorer.weights + scorer.intercept)
    assert probabilities == pytest.approx(
        brute_force.sigmoid(features @ weights + intercept), abs=0.005
    )
    assert scorer.weights.count(0) > len(weights) / 2


def test_linear_model_scoring_avoids_python_udfs(awkward_visits):
    scores_df = Logistic().held_out_scores(awkward_visits.training, [Logistic()])
    assert "Python" not in get_physical_plan(
        scores_df
    ) and "Arrow" not in get_physical_plan(scores_df)


def test_supports_high_cardinality_categorical_features(spark, tmp_path):
    ward_expr = "if(id % 10 < 1, concat('ward', id DIV 10 % 2), string(id)) AS ward"
    df = spark.range(370_000).selectExpr(
        "id AS row_id", "id DIV 10 % 2 AS readmitted", ward_expr
    )
    training = Experiment.set_up(df, "readmitted", [], ["ward"]).training
    assert training.preparation.feature_count > 2**18
    for name, settings in (
        ("linear", Logistic(max_iterations=10)),
        ("tree", CLASSIFIERS["decision_tree"]),
    ):
        RiskModel.fit(settings, training).save(spark, str(tmp_path / name))
        scored_df = RiskModel.load(spark, str(tmp_path / name)).score(
            df.where("row_id IN (0, 10)")
        )
        assert collect_sorted_tuples(
            scored_df.selectExpr("ward", "probability > 0.5")
        ) == [("ward0", False), ("ward1", True)]


def test_only_rbf_kernel_learns_circular_decision_boundary(spark, tmp_path):
    points_df = spark.range(900).selectExpr(
        "id AS row_id", "id % 30 - 15 AS x", "id DIV 30 - 15 AS y"
    )
    experiment = Experiment.set_up(
        points_df.selectExpr("*", "x * x + y * y < 100 AS inside"),
        "inside",
        ["x", "y"],
        [],
    )
    auc_by_kernel = {}
    for kernel in ("linear", "rbf"):
        RiskModel.fit(SupportVectorClassifier(kernel=kernel), experiment.training).save(
            spark, str(tmp_path / kernel)
        )
        predictions = (
            RiskModel.load(spark, str(tmp_path / kernel))
            .scorer.score(experiment.test_rows)
            .toPandas()
        )
        auc_by_kernel[kernel] = area_under_curve(
            predictions.label, predictions.probability
        )
    assert auc_by_kernel["linear"] < 0.65 and auc_by_kernel["rbf"] > 0.98


@pytest.mark.parametrize("cells_per_task", [2**19, 1000])
def test_tree_splits_maximize_gini_gain(
    spark, awkward_visits, monkeypatch, cells_per_task
):
    monkeypatch.setattr(trees, "CELLS_PER_TASK", cells_per_task)
    rows, features = collect_training_data(awkward_visits)
    settings = replace(CLASSIFIERS["decision_tree"], min_leaf_rows=2, min_split_rows=7)
    scorer = settings.fit(awkward_visits.training)
    labels = rows.label.to_numpy()
    nodes = scorer.nodes(spark).to_pylist()
    gains = np.zeros(features.shape[1])
    expected_probs = np.zeros(len(rows))
    expected_shallow_probs = np.zeros(len(rows))

    def check_subtree(node: dict, row_indices: np.ndarray, depth: int):
        node_labels = labels[row_indices]
        expected_probs[row_indices] = node_labels.mean()
        if depth <= 2:
            expected_shallow_probs[row_indices] = node_labels.mean()
        best_gain = brute_force.best_split_gain(
            features[row_indices], node_labels, np.ones(len(node_labels)), min_weight=2
        )
        if len(node_labels) < 7 or node["leftChild"] < 0:
            assert len(node_labels) < 7 or best_gain < 1e-9
            return
        assert node["gain"] * len(node_labels) == pytest.approx(best_gain, abs=1e-9)
        left_mask = (
            features[row_indices, node["featureIndex"]]
            <= node["leftCategoriesOrThreshold"][0]
        )
        gains[node["featureIndex"]] += best_gain
        check_subtree(nodes[node["leftChild"]], row_indices[left_mask], depth + 1)
        check_subtree(nodes[node["rightChild"]], row_indices[~left_mask], depth + 1)

    check_subtree(nodes[0], np.arange(len(rows)), 0)
    assert scorer.feature_weights() == pytest.approx(gains / gains.sum())
    train_df = awkward_visits.training.rows
    assert [
        prob
        for _, prob in collect_sorted_tuples(
            scorer.score(train_df), "row_key", "probability"
        )
    ] == pytest.approx(expected_probs)
    shallow_df = scorer.score_cuts(train_df, [replace(settings, max_depth=2)])
    assert [
        prob for _, (prob,) in collect_sorted_tuples(shallow_df, "row_key", "scores")
    ] == pytest.approx(expected_shallow_probs)


@pytest.mark.parametrize(
    ("small", "large"),
    [
        (
            Forest(1, max_depth=3, min_split_rows=25, randomized=False),
            Forest(1, UNLIMITED_DEPTH, randomized=False),
        ),
        (
            Boosting(tree_count=6, min_leaf_rows=30),
            Boosting(tree_count=13, min_leaf_rows=30),
        ),
    ],
    ids=["tree", "boosting"],
)
def test_truncated_grid_model_matches_standalone_mllib_fit(
    visits, monkeypatch, small, large
):
    monkeypatch.setattr(boosted_grid, "SCORED_PER_TASK", 400)
    standalone_df = small.held_out_scores(visits.training, [small])
    grid_df = small.held_out_scores(visits.training, [small, large]).where(
        "candidate = 0"
    )
    if isinstance(small, Boosting):
        grid_df = grid_df.selectExpr(
            "candidate", "fold", "label", "1 / (1 + exp(-2 * score)) AS score"
        )
    assert_same_table(grid_df.toArrow(), standalone_df.toArrow())


def test_truncated_forest_averages_votes_of_first_trees(awkward_visits):
    _, features = collect_training_data(awkward_visits)
    scorer = Forest(tree_count=5).fit(awkward_visits.training)
    tree_votes = [
        [tree.predict(Vectors.dense(row)) for tree in scorer.model.trees[:2]]
        for row in features[:10]
    ]
    truncated_scores = collect_sorted_tuples(
        scorer.score_cuts(awkward_visits.training.rows, [Forest(tree_count=2)]),
        "row_key",
        "scores",
    )
    assert [prob for _, (prob,) in truncated_scores[:10]] == pytest.approx(
        np.mean(tree_votes, axis=1)
    )


@pytest.mark.parametrize(
    "settings",
    [Forest(tree_count=5), Boosting(tree_count=5)],
    ids=["forest", "boosting"],
)
def test_held_out_labels_do_not_leak_into_tree_scores(awkward_visits, settings):
    training = awkward_visits.training
    flipped_df = training.rows.selectExpr(
        "row_key", "if(fold = 0, 1 - label, label) AS label", "fold", "numbers", "codes"
    )
    score_dfs = [
        settings.held_out_scores(dataset, [settings])
        for dataset in (training, replace(training, rows=flipped_df))
    ]
    assert collect_sorted_tuples(
        score_dfs[0].where("fold = 0"), "score"
    ) == collect_sorted_tuples(score_dfs[1].where("fold = 0"), "score")
    assert collect_sorted_tuples(
        score_dfs[0].where("fold = 1"), "score"
    ) != collect_sorted_tuples(score_dfs[1].where("fold = 1"), "score")


@pytest.fixture(scope="module")
def rare_wards(spark):
    """Generate 32 synthetic visits for each of 1,250 wards, with 100% readmission in ward 7 and about 10% elsewhere."""
    readmitted_expr = "int(id % 1250 = 7 OR pmod(hash(id), 10) = 0) AS readmitted"
    df = spark.range(40_000).selectExpr(
        "id AS row_id", readmitted_expr, "string(id % 1250) AS ward"
    )
    return df, Experiment.set_up(df, "readmitted", [], ["ward"]).training


@pytest.mark.parametrize(
    "settings",
    [CLASSIFIERS["decision_tree"], Forest(5), Boosting(3)],
    ids=["tree", "forest", "boosting"],
)
def test_trees_learn_rare_category_of_high_cardinality_feature(
    spark, rare_wards, tmp_path, settings
):
    df, training = rare_wards
    RiskModel.fit(settings, training).save(spark, str(tmp_path))
    model = RiskModel.load(spark, str(tmp_path))
    scored_df = model.score(df.where("row_id IN (7, 8, 9)").replace("9", "unseen"))
    assert collect_sorted_tuples(scored_df.selectExpr("ward", "probability > 0.5")) == [
        ("7", True),
        ("8", False),
        ("unseen", False),
    ]
    assert model.top_features(1)[0][1] == "ward_7"
    assert sum(model.scorer.feature_weights()) == pytest.approx(1)


@pytest.mark.parametrize(
    "candidates",
    [[Forest(2, 3)], [Boosting(1), Boosting(2)]],
    ids=["forest", "boosted grid"],
)
def test_held_out_labels_do_not_leak_into_rare_category_encoding(
    rare_wards, candidates
):
    _, training = rare_wards
    flipped_df = training.rows.selectExpr(
        "row_key", "if(fold = 0, 1 - label, label) AS label", "fold", "numbers", "codes"
    )
    score_dfs = [
        candidates[0].held_out_scores(dataset, candidates)
        for dataset in (training, replace(training, rows=flipped_df))
    ]
    assert score_dfs[0].count() == len(candidates) * training.size()
    assert collect_sorted_tuples(
        score_dfs[0].where("fold = 0"), "score"
    ) == collect_sorted_tuples(score_dfs[1].where("fold = 0"), "score")


def test_max_fit_rows_limits_training_but_not_scoring(visits):
    settings = Boosting(tree_count=2, max_fit_rows=500)
    assert 400 < settings.fitting_input(visits.training)[1].count() < 600
    scores_df = settings.held_out_scores(
        visits.training, [settings, replace(settings, max_depth=2)]
    )
    assert scores_df.count() == 2 * visits.training.size()


def test_boosted_root_splits_maximize_gain_on_residuals(spark, visits, tmp_path):
    rows, features = collect_training_data(visits)
    scorer = Boosting(tree_count=12, learning_rate=0.3, min_category_share=0).fit(
        visits.training
    )
    scorer.save(spark, str(tmp_path))
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(
            str(tmp_path / "trees" / "data")
        ).collect()
    }
    signed_labels = 2.0 * rows.label.to_numpy() - 1
    margins = np.zeros(len(rows))
    gains = np.zeros(features.shape[1])

    def traverse_tree(
        tree_id: int, node_id: int, row_indices: np.ndarray, residuals: np.ndarray
    ):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            margins[row_indices] += residuals[row_indices].mean() * (
                0.3 if tree_id else 1
            )
            return
        left_mask = (
            features[row_indices, node.split.featureIndex]
            <= node.split.leftCategoriesOrThreshold[0]
        )
        for child_id, child_indices in (
            (node.leftChild, row_indices[left_mask]),
            (node.rightChild, row_indices[~left_mask]),
        ):
            gains[node.split.featureIndex] += (
                len(child_indices)
                * (residuals[child_indices].mean() - residuals[row_indices].mean()) ** 2
            )
            traverse_tree(tree_id, child_id, child_indices, residuals)

    for tree_id in range(12):
        residuals = (
            4 * signed_labels * brute_force.sigmoid(-2 * signed_labels * margins)
            if tree_id
            else signed_labels
        )
        best_gain = brute_force.best_split_gain(
            features, residuals, np.ones(len(rows)), min_weight=1
        )
        assert nodes[tree_id, 0].gain * len(rows) == pytest.approx(best_gain)
        traverse_tree(tree_id, 0, np.arange(len(rows)), residuals)
    assert scorer.feature_weights() == pytest.approx(gains / gains.sum())


def compute_exact_neighbor_distances(experiment: Experiment, scorer: NeighborScorer):
    """Return the scored test rows, the test-to-training distance matrix and the training rows."""
    train_rows, points = collect_training_data(experiment)
    predictions, queries = collect_rows_and_features(
        scorer.score(experiment.test_rows), experiment.training.preparation
    )
    return (
        predictions,
        brute_force.pairwise_distances(queries, points, scorer.settings.metric),
        train_rows,
    )


def test_default_neighbor_search_has_high_recall(visits):
    predictions, distances, train_rows = compute_exact_neighbor_distances(
        visits, Neighbors().fit(visits.training)
    )
    neighbor_distances = np.take_along_axis(
        distances,
        np.searchsorted(train_rows.row_key, np.stack(predictions.neighbor_ids)),
        axis=1,
    )
    assert (np.diff(neighbor_distances) >= 0).all()
    assert (neighbor_distances <= np.sort(distances)[:, [4]]).mean() > 0.97


def test_point_groups_prune_mismatched_categories_and_retain_near_neighbors():
    rng = np.random.default_rng(0)
    features = np.hstack(
        [rng.normal(size=(2100, 3)), *np.eye(4)[rng.integers(0, 4, (3, 2100))]]
    )
    queries, points = features[:100], features[100:]
    distances = brute_force.pairwise_distances(queries, points, "euclidean")
    groups = PointGroups(points)
    radii = np.sort(distances)[:, 4]
    query_indices, point_indices = groups.pairs(queries, radii, deviations=3, count=5)
    all_categories_differ = queries[:, 3:] @ points[:, 3:].T == 0
    assert (
        all_categories_differ[query_indices, point_indices].sum()
        < 0.1 * all_categories_differ.sum()
    )
    assert (
        len(query_indices) < 0.3 * distances.size
        and (distances[query_indices, point_indices] <= radii[query_indices]).sum()
        > 0.97 * 500
    )
    assert (
        len(groups.pairs(queries, radii, deviations=np.inf, count=5)[0])
        == distances.size
    )


def test_exhaustive_search_is_exact_with_multilevel_index_skew_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbor_search, "CELL_ROWS", 64)
    points_df = spark.range(1500).selectExpr(
        "id AS row_id",
        "id % 2 AS readmitted",
        *(
            f"if(id % 3 = 0, 0, pmod(hash(id, {axis}), 12)) AS x{axis}"
            for axis in range(2)
        ),
        "if(id % 3 = 0, 'same', string(if(id % 50 = 1, id, pmod(hash(id), 20)))) AS kind",
    )
    experiment = Experiment.set_up(points_df, "readmitted", ["x0", "x1"], ["kind"])
    training = experiment.training
    with override_hot_key_threshold(spark, 150):
        index = NeighborIndex.build(
            training.rows, training.preparation.category_sizes, 5, branches=5
        )
        predictions, distances, train_rows = compute_exact_neighbor_distances(
            experiment, NeighborScorer(Neighbors(reach=1.0), index)
        )
    assert len(index.centres) == 2
    exact_neighbors = np.argsort(distances, kind="stable")[:, :5]
    assert (
        np.stack(predictions.neighbor_ids)
        == train_rows.row_key.to_numpy()[exact_neighbors]
    ).all()
    assert predictions.probability.to_numpy() == pytest.approx(
        train_rows.label.to_numpy()[exact_neighbors].mean(axis=1)
    )


@pytest.mark.parametrize(
    "settings",
    [
        Logistic(),
        SupportVectorClassifier(),
        Forest(tree_count=3),
        Boosting(tree_count=3),
        Neighbors(),
    ],
    ids=lambda settings: type(settings).__name__,
)
def test_fits_tiny_single_class_dataset(spark, settings):
    df = spark.range(3).selectExpr(
        "id AS row_id", "0 AS readmitted", "string(id) AS kind"
    )
    experiment = Experiment.set_up(df, "readmitted", [], ["kind"])
    scorer, held_out_df = settings.fit_and_validate(experiment.training)
    assert held_out_df.count() == 3
    assert all(
        0 <= probability < 0.5
        for (probability,) in collect_sorted_tuples(
            scorer.score(experiment.rows), "probability"
        )
    )
