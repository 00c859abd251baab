"""Tests for the classifier jobs and queries: results, written outputs and failure handling."""

from dataclasses import dataclass, replace
from functools import partial

import pytest

from staylens.functions.columns import MissingColumnsError
from staylens.jobs import analysis
from staylens.jobs.analysis import run_analysis
from staylens.ml.linear import LinearScorer, Logistic
from staylens.ml.models import CLASSIFIERS
from staylens.plans import readmissions_sql, risk_models
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder
from tests.brute_force import area_under_curve
from tests.support import run_sql


@dataclass(frozen=True)
class FitFailingClassifier(Logistic):
    def fit_and_validate(self, training):
        raise MemoryError("too large")


class FailingScorer(LinearScorer):
    def score(self, prepared_df):
        return prepared_df.selectExpr(
            "*", "if(label < 0, 0D, raise_error('cannot score')) AS probability"
        )


@dataclass(frozen=True)
class ScoreFailingClassifier(Logistic):
    def fit_and_validate(self, training):
        return FailingScorer([0.0], 0.0, []), training.no_scores()


@pytest.fixture
def few_trees(monkeypatch):
    """Reduce the ensemble tree counts for job-level tests."""
    for name in ("random_forest", "gradient_boosting", "regularized_boosting"):
        monkeypatch.setitem(CLASSIFIERS, name, replace(CLASSIFIERS[name], tree_count=8))


def get_saved_model_names(output_dir) -> set[str]:
    return {
        path.parent.parent.name for path in output_dir.glob("models/*/*/model.json")
    }


def collect_report(report_df) -> dict:
    return {
        (section, item, metric): value
        for section, item, metric, value in report_df.collect()
    }


def test_training_queries_score_each_labelled_visit_and_handle_empty_input(
    spark, awkward_dir, empty_dir, few_trees
):
    queries = [
        getattr(risk_models, f"train_{name}")
        for name in CLASSIFIERS
        if name != "nearest_neighbors"
    ]
    labelled_visits = run_sql(
        awkward_dir,
        "SELECT row_id FROM raw_readmissions WHERE readmitted IN (0, 1) ORDER BY 1",
    )

    def check_query(query):
        result_df = query(spark, awkward_dir)
        empty_df = query(spark, empty_dir)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
        result_pdf = result_df.drop("neighbor_ids").toPandas()
        assert list(result_pdf) == [
            "row_id",
            "readmitted",
            "split",
            "probability",
            "prediction",
        ]
        assert sorted(result_pdf.row_id) == labelled_visits["row_id"].to_pylist()
        scores_pdf = (
            result_pdf if query in queries else result_pdf[result_pdf.split == "test"]
        )
        assert (
            scores_pdf.probability.between(0, 1).all()
            and (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
        )

    run_in_parallel(
        spark,
        [
            partial(check_query, query)
            for query in (*queries, risk_models.predict_nearest_neighbors)
        ],
    )


def test_prior_inpatient_visits_rank_among_top_features(spark, medium_dir, few_trees):
    for _, ranking_pdf in (
        risk_models.top_feature_importances(spark, medium_dir)
        .toPandas()
        .groupby("model")
    ):
        assert (
            ranking_pdf.sort_order.tolist() == list(range(1, 21))
            and ranking_pdf.importance.is_monotonic_decreasing
        )
        assert "n_inpatient" in ranking_pdf.feature_name[:5].tolist()
    coefficients = (
        risk_models.top_model_coefficients(spark, medium_dir)
        .toPandas()
        .set_index("feature_name")
        .coefficient
    )
    assert (
        coefficients.abs().is_monotonic_decreasing and coefficients["n_inpatient"] > 0
    )


def test_saved_model_scores_every_visit(spark, awkward_dir, tmp_path):
    scores_pdf = risk_models.score_with_saved_model(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    labelled_ids = run_sql(
        awkward_dir, "SELECT row_id FROM raw_readmissions WHERE readmitted IN (0, 1)"
    )["row_id"]
    assert len(scores_pdf) == 200 and scores_pdf.probability.between(0, 1).all()
    assert set(scores_pdf.row_id[scores_pdf.is_labelled]) == set(
        labelled_ids.to_pylist()
    )
    assert "risk_scores" in DataFolder(spark, tmp_path)


def test_model_trained_from_raw_files_beats_chance_without_label_leakage(
    spark, medium_dir, tmp_path
):
    test_pdf = (
        risk_models.train_from_raw_files(spark, medium_dir, str(tmp_path))
        .where("split = 'test'")
        .toPandas()
    )
    assert (
        0.53 < area_under_curve(test_pdf.readmitted_30_days, test_pdf.probability) < 0.9
    )
    assert "features" in DataFolder(spark, tmp_path) and get_saved_model_names(
        tmp_path
    ) == {"logistic_regression"}


def test_best_stay_model_has_highest_test_auc(spark, medium_dir, tmp_path):
    scores_pdf = risk_models.compare_stay_models(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert (scores_pdf.groupby("stay_id").split.agg(["size", "nunique"]) == (3, 1)).all(
        axis=None
    )
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert abs(len(test_pdf) - 0.2 * len(scores_pdf)) < 3
    model_groups = test_pdf.groupby("model")
    auc_by_model = {
        name: area_under_curve(group.is_30day_readmission, group.probability)
        for name, group in model_groups
    }
    assert set(scores_pdf.model[scores_pdf.is_best]) == {
        max(auc_by_model, key=auc_by_model.get)
    }
    assert all(
        0.66 < auc_by_model[name] < 0.9
        for name in ("logistic_regression", "random_forest")
    )
    saved_metrics = DataFolder(spark, tmp_path).read_report("model_metrics")["models"]
    assert {
        name: metrics["roc_auc"] for name, metrics in saved_metrics.items()
    } == pytest.approx(auc_by_model)


def test_analysis_report_has_all_sections_and_rates_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    report = collect_report(run_analysis(spark, awkward_dir, str(tmp_path)))
    output = DataFolder(spark, tmp_path)
    expected_overall = run_sql(
        awkward_dir,
        f"FROM ({readmissions_sql.OVERVIEW}) WHERE definition = 'is_30day_readmission'",
    )
    for metric in (
        "total_stays",
        "total_patients",
        "readmissions_count",
        "readmission_rate",
    ):
        assert report["overall", "all", metric] == pytest.approx(
            expected_overall[metric][0].as_py()
        )
    expected_group_rates = run_sql(
        awkward_dir,
        f"""SELECT dimension, group_value, readmission_rate FROM ({readmissions_sql.RATE_BY_DEMOGRAPHICS})
        UNION ALL SELECT 'age_group', age_group, readmission_rate FROM ({readmissions_sql.RATE_BY_AGE_GROUP})
        UNION ALL SELECT 'length_of_stay', length_group, readmission_rate
        FROM ({readmissions_sql.RATE_BY_STAY_LENGTH})""",
    )
    for section, item, rate in zip(*expected_group_rates.to_pydict().values()):
        assert report[section, item, "readmission_rate"] == pytest.approx(rate)

    def section(name: str, metric: str) -> dict:
        return {
            key[1]: value for key, value in report.items() if key[::2] == (name, metric)
        }

    assert list(section("best_model", "roc_auc").values()) == [
        max(section("model", "roc_auc").values())
    ]
    silhouette_scores = section("silhouette", "silhouette")
    cluster_sizes = section("cluster", "stays")
    assert len(cluster_sizes) == int(max(silhouette_scores, key=silhouette_scores.get))
    assert sum(cluster_sizes.values()) == report["overall", "all", "total_stays"]
    assert all(
        name in output
        for name in (
            "rates",
            "top_diagnoses",
            "correlations",
            "roc_curves",
            "projection",
        )
    )
    assert output["analysis_report"].count() == len(report)
    assert get_saved_model_names(tmp_path) == set(
        analysis.COMPARED_MODELS
    ) and output.newest_report("segmentation")


def test_analysis_falls_back_to_features_table_and_continues_after_stage_failure(
    spark, empty_dir, tmp_path, monkeypatch
):
    with pytest.raises(ValueError, match="no data"):
        run_analysis(spark, empty_dir, str(tmp_path), processed_dir=str(tmp_path))
    features_df = spark.range(40).selectExpr(
        "id AS age", "id < 10 AS readmitted_30_days", "true AS is_readmission"
    )
    DataFolder(spark, tmp_path).write_snapshot("features", features_df)
    monkeypatch.setattr(analysis, "compare_models", lambda *_: 1 / 0)
    report = collect_report(
        run_analysis(spark, empty_dir, str(tmp_path), processed_dir=str(tmp_path))
    )
    assert {section for section, _, _ in report} == {
        "overall",
        "age_group",
        "silhouette",
        "cluster",
    }
    assert report["overall", "all", "readmission_rate"] == 25
