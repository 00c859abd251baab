"""Built-in queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write tables or models accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL, used as a reference in the tests.
"""
