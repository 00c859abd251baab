"""PCA projection of stays onto the first two principal components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.preparation import with_scaled_numerics
from staylens.operators.statistics import Profile

N_COMPONENTS = 2


def with_principal_components(stays: DataFrame, profile: Profile) -> DataFrame:
    """Add ``component_<n>`` and ``variance_share_<n>``. ``profile`` must have been fitted on these stays.

    Each eigenvector's sign is chosen so that its largest-magnitude loading is positive, for a deterministic projection.
    """
    prepared = with_scaled_numerics(stays, profile)
    feature_count = len(profile.numbers)
    # Pad with zero-variance dimensions in case there are fewer features than components.
    covariance = np.zeros((feature_count + N_COMPONENTS, feature_count + N_COMPONENTS))
    if feature_count:
        lower_triangle = np.tril_indices(feature_count)
        covariance[lower_triangle] = prepared.selectExpr(
            *(f"avg(numbers[{i}] * numbers[{j}])" for i, j in zip(*lower_triangle))
        ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)

    components, variance_ratios = [], []
    for rank in range(1, N_COMPONENTS + 1):
        eigenvector = eigenvectors[:, -rank]
        loadings = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).round(9).argmax()])
        ).tolist()
        terms = [f"numbers[{i}] * {loadings[i]!r}D" for i in range(feature_count)]
        components.append(F.expr(f"{' + '.join(terms) or '0D'} AS component_{rank}"))
        variance_ratio = (
            max(float(eigenvalues[-rank] / eigenvalues.sum()), 0.0)
            if eigenvalues.any()
            else None
        )
        variance_ratios.append(
            F.lit(variance_ratio).cast("double").alias(f"variance_share_{rank}")
        )
    return prepared.select(*stays.columns, *components, *variance_ratios)
