"""Small feature sets use dense vectors with the same values as their sparse equivalents."""

from pyspark.ml.linalg import DenseVector

from staylens.ml import linear, trees
from tests.support import get_physical_plan


def test_dense_and_sparse_vectors_match_for_retained_dropped_and_unseen_categories(
    spark, monkeypatch
):
    df = spark.range(12).selectExpr(
        "array(id / 2) AS numbers", "array(int(id % 4), 0, int(id % 3)) AS codes"
    )
    features = trees.TreeFeatures(
        number_count=1, category_sizes=[3, 1, 2], indicators=[1, 3, 5, 6]
    )
    dense_vectors = [row.features for row in features.with_vector(df).collect()]
    assert all(isinstance(vector, DenseVector) for vector in dense_vectors)
    monkeypatch.setattr(trees, "MAX_DENSE_FEATURES", 0)
    assert dense_vectors == [
        DenseVector(row.features.toArray())
        for row in features.with_vector(df).collect()
    ]


def test_linear_model_vectors_are_assembled_without_json_parsing(
    awkward_visits, monkeypatch
):
    monkeypatch.setattr(linear, "materialize", lambda df: df)
    dense_df = linear._assemble_vectors(awkward_visits.training)
    assert "json" not in get_physical_plan(dense_df).lower()
    monkeypatch.setattr(linear, "MAX_DENSE_FEATURES", 0)
    sparse_rows = linear._assemble_vectors(awkward_visits.training).collect()
    assert [row.features for row in dense_df.collect()] == [
        DenseVector(row.features.toArray()) for row in sparse_rows
    ]
