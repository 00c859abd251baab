"""Tests for materializing reused tables in columnar format and storing sparse vectors without text serialization."""

from pyspark.ml.linalg import SparseVector

from staylens.ml.linear import _assemble_vectors
from staylens.ml.training import TrainingSet
from staylens.runtime import store_columns


def test_store_columns_supports_column_pruning(spark, capsys):
    df = spark.range(100).selectExpr(
        "nullif(id % 10, 3) AS age", "string(id % 2) AS `ward name`"
    )
    stored_df = store_columns(df)
    stored_df.select("age").explain("formatted")

    assert "ReadSchema: struct<age:bigint>" in capsys.readouterr().out
    assert sorted(map(repr, stored_df.collect())) == sorted(map(repr, df.collect()))
    assert store_columns(df.limit(0)).isEmpty()


def test_sparse_training_vectors_are_exact_and_read_from_parquet(spark, capsys):
    base_exprs = "id AS row_key", "int(id % 2) AS label", "int(id % 5) AS fold"
    df = spark.range(600).selectExpr(
        *base_exprs, "id / 7 AS age", "string(id % 300) AS code"
    )
    training_set = TrainingSet.fit(df, ["age"], ["code"])
    vectors_df = _assemble_vectors(training_set)
    vectors_df.explain()

    assert "FileScan parquet" in capsys.readouterr().out
    assert sorted(map(tuple, vectors_df.collect()), key=lambda row: row[2][0]) == [
        (
            row.label,
            row.fold,
            SparseVector(301, [0, 1 + row.codes[0]], [row.numbers[0], 1.0]),
        )
        for row in training_set.rows.orderBy("row_key").collect()
    ]
