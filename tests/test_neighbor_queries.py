"""Rows share a nearest-neighbor query key if and only if their features and fold are equal."""

from staylens.ml.neighbors import _query_key


def test_query_keys_distinguish_rows_without_string_casts(spark):
    feature_exprs = (
        "array(double(id % 5), double(id % 7)) AS numbers",
        "array(int(id % 11)) AS codes",
    )
    df = spark.range(3000).selectExpr(*feature_exprs, "int(id % 3) AS fold")
    keyed_df = df.selectExpr("*", f"{_query_key('fold')} AS query")

    assert (
        keyed_df.distinct().count()
        == keyed_df.select("query").distinct().count()
        == 5 * 7 * 11 * 3
    )
    assert keyed_df.filter("length(query) <> 16").isEmpty()
    assert "string(" not in _query_key("fold")
