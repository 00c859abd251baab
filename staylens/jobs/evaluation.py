"""Shared helpers for the model jobs: evaluate fitted models on the test set and write chart data."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.metrics import (
    CONFUSION_CELLS,
    METRICS,
    Roc,
    classification_report,
    confusion_matrix,
)
from staylens.ml.models import RiskModel
from staylens.runtime import run_in_parallel, create_local_df, materialize
from staylens.sources.folder import DataFolder, new_run_timestamp


def save_model(output: DataFolder, name: str, model: RiskModel) -> str:
    """Save the model to ``models/<name>/<run timestamp>`` and return that path."""
    path = output.child("models", name, new_run_timestamp())
    model.save(output.spark, path)
    return path


def score_with_models(
    models: Mapping[str, RiskModel], features_df: DataFrame, *columns: str
) -> DataFrame:
    """Score preprocessed rows with each model and union the results as ``model``, ``columns`` and ``probability``."""
    scored_dfs = [
        model.scorer.score(features_df).select(
            F.lit(name).alias("model"), *columns, "probability"
        )
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, scored_dfs)


def stored_scores(model: RiskModel, test_rows: DataFrame) -> DataFrame:
    """Materialize each preprocessed row's ``label`` and ``score``. Eager evaluation isolates failures to this model."""
    return materialize(
        model.scorer.score(test_rows).selectExpr("label", "probability AS score")
    )


def evaluate_models(
    models: Mapping[str, RiskModel], test_rows: DataFrame, output: DataFolder
) -> dict[str, dict]:
    """Score the test set with each model and evaluate the results with :func:`evaluate_scores`."""
    test_rows = materialize(test_rows)
    scored_dfs = run_in_parallel(
        output.spark,
        [partial(stored_scores, model, test_rows) for model in models.values()],
    )
    return evaluate_scores(dict(zip(models, scored_dfs)), output)


def evaluate_scores(
    scores_by_model: Mapping[str, DataFrame],
    output: DataFolder,
    curve_table: str = "roc_curves",
) -> dict[str, dict]:
    """Return each model's confusion matrix, metrics and ``classes`` report, and write ROC curves to ``curve_table``."""
    scores_df = reduce(
        DataFrame.union,
        (df.withColumn("model", F.lit(name)) for name, df in scores_by_model.items()),
    )
    confusion_df = confusion_matrix(scores_df, ["model"])
    roc = Roc(scores_df, ["model"])
    metric_rows, class_rows, auc_rows, _ = run_in_parallel(
        output.spark,
        [
            confusion_df.collect,
            classification_report(confusion_df, ["model"]).collect,
            roc.areas().collect,
            lambda: output.write_snapshot(curve_table, roc.points()),
        ],
    )
    default_metrics = {
        **dict.fromkeys(CONFUSION_CELLS, 0),
        **dict.fromkeys(METRICS, 0.0),
        "roc_auc": None,
    }
    results = {name: {**default_metrics, "classes": {}} for name in scores_by_model}
    for row in metric_rows + auc_rows:
        results[row.model].update(
            {name: row[name] for name in default_metrics if name in row}
        )
    for row in class_rows:
        class_metrics = row.asDict()
        results[class_metrics.pop("model")]["classes"][
            class_metrics.pop("class_label")
        ] = class_metrics
    return results


def best_model(results: Mapping[str, dict]) -> str:
    """Return the name of the model with the highest test ROC AUC, choosing the first on ties."""
    return max(
        results,
        key=lambda name: (
            -1.0 if results[name]["roc_auc"] is None else results[name]["roc_auc"]
        ),
    )


def write_feature_rankings(
    output: DataFolder, models: Mapping[str, RiskModel], top_n: int
) -> None:
    """Write the ``top_n`` features of each model that has feature importances or coefficients."""
    rows = [
        (name, *feature)
        for name, model in models.items()
        for feature in model.top_features(top_n)
    ]
    rankings_df = create_local_df(
        output.spark,
        rows,
        "model string, sort_order int, feature_name string, weight double",
    )
    output.write_snapshot("feature_rankings", rankings_df.coalesce(1))
