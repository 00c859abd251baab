"""Queries for stay clustering, principal component analysis and readmission rate forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml import segments
from staylens.ml.forecast import forecast_rates
from staylens.ml.preparation import profile_numeric_columns
from staylens.ml.projection import with_principal_components
from staylens.operators import views
from staylens.plans.folders import output_folder
from staylens.plans.readmissions import monthly_readmission_trend
from staylens.runtime import create_local_df, materialize
from staylens.sources.folder import DataFolder


def _materialize_stay_features(
    spark: SparkSession, data_dir: str, *also: str
) -> DataFrame:
    """Materialize the stay summary's numeric features and the columns in ``also`` for reuse across passes."""
    stays = views.stay_summary(DataFolder(spark, data_dir))
    selected_columns = {*also, *segments.segment_features(stays)}
    return materialize(
        stays.select(*(name for name in stays.columns if name in selected_columns))
    )


def _assign_segments(stays: DataFrame, k: int, output: DataFolder) -> DataFrame:
    if stays.count() < segments.MIN_STAYS:
        return stays.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        ).filter(F.lit(False))
    (segmentation,) = segments.find_segments(stays, [k])
    output.write_report("segmentation", segmentation.as_dict())
    return segmentation.assign(stays)


def choose_cluster_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return k-means inertia and silhouette for each k from 2 to 10, and save the model with the best silhouette."""
    stays = _materialize_stay_features(spark, data_dir)
    rows = []
    if cluster_counts := segments.cluster_counts_for(stays.count()):
        candidates = segments.find_segments(stays, cluster_counts, with_silhouette=True)
        best = segments.best_segmentation(candidates)
        output_folder(spark, output_dir, "segments").write_report(
            "segmentation", best.as_dict()
        )
        rows = [
            (model.cluster_count, model.inertia, model.silhouette, model is best)
            for model in candidates
        ]
    return create_local_df(
        spark, rows, "k int, inertia double, silhouette double, is_best boolean"
    )


def cluster_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Return each stay's cluster and distance to its centroid, and save the centroids and scaling parameters."""
    stays = _materialize_stay_features(spark, data_dir, "stay_id", "patient_id")
    clustered = _assign_segments(stays, k, output_folder(spark, output_dir, "segments"))
    return clustered.select("stay_id", "patient_id", "cluster_no", "distance")


def cluster_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Return the size, feature means and readmission rate of each cluster from :func:`cluster_stays`."""
    stays = _materialize_stay_features(
        spark, data_dir, "patient_id", "is_readmission", "is_30day_readmission"
    )
    clustered = _assign_segments(stays, k, output_folder(spark, output_dir, "segments"))
    return segments.describe_segments(clustered, "is_30day_readmission")


def project_stays_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stay onto the first two principal components for a scatter plot."""
    stays = _materialize_stay_features(spark, data_dir, "stay_id")
    features = segments.segment_features(stays)
    return with_principal_components(
        stays, profile_numeric_columns(stays, features)
    ).drop(*features)


def forecast_readmission_trend(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Return historical monthly 30-day readmission rates and a ``horizon``-month forecast with a 95% interval."""
    return forecast_rates(monthly_readmission_trend(spark, data_dir), horizon)
