"""Queries that evaluate the ward's risk score, ``screening_risk``, against observed readmissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.parsing import finite_or_null
from staylens.ml import metrics
from staylens.ml.training import with_label
from staylens.runtime import create_local_df
from staylens.sources.folder import DataFolder


def _screened_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits_df = with_label(
        DataFolder(spark, data_dir)["raw_readmissions"], "readmitted"
    )
    return visits_df.withColumn("score", finite_or_null("screening_risk")).dropna(
        subset=["label", "score"]
    )


def _with_overall_group(scores_df: DataFrame) -> DataFrame:
    """Append a placeholder row so the 'all' group is reported even if there are no visits."""
    placeholder_df = create_local_df(
        scores_df.sparkSession, [("all",)], "group_kind string"
    )
    return scores_df.unionByName(placeholder_df, allowMissingColumns=True)


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Return the confusion matrix, accuracy, precision, recall and F1. Scores above ``threshold`` are positive."""
    matrix_df = metrics.confusion_matrix(
        _screened_visits(spark, data_dir), threshold=threshold
    )
    return matrix_df.select(F.lit(float(threshold)).alias("threshold"), "*")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.classification_report(
        metrics.confusion_matrix(_screened_visits(spark, data_dir))
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve: mean risk score versus observed fraction of readmissions, in ten bins."""
    return metrics.calibration_curve(_screened_visits(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve, with a point for every distinct risk score."""
    scores_df = _screened_visits(spark, data_dir).selectExpr(
        "'all' AS group_kind", "label", "score"
    )
    return (
        metrics.Roc(_with_overall_group(scores_df), ["group_kind"])
        .points()
        .drop("group_kind")
    )


def roc_auc_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, overall and per medical specialty."""
    scores_df = _screened_visits(spark, data_dir).selectExpr(
        "stack(2, 'all', NULL, 'specialty', medical_specialty) AS (group_kind, medical_specialty)",
        "label",
        "score",
    )
    return metrics.Roc(
        _with_overall_group(scores_df), ["group_kind", "medical_specialty"]
    ).areas()
