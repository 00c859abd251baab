"""Output locations for the tables, models and reports that queries write."""

from pyspark.sql import SparkSession

from staylens.runtime import new_run_dir
from staylens.sources.folder import DataFolder


def output_folder(
    spark: SparkSession, output_dir: str | None, run_name: str
) -> DataFolder:
    """Return the folder at ``output_dir``, defaulting to a new run directory on the cluster's shared storage."""
    return DataFolder(spark, output_dir or new_run_dir(spark, run_name))
