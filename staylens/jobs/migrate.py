"""Schema migration job: update every warehouse table to its declared schema."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from staylens.sources.folder import DataFolder
from staylens.sources.schemas import STORED_TABLES


def run_migration(
    spark: SparkSession, warehouse_dir: str, table_names: Iterable[str] = STORED_TABLES
) -> None:
    """Create missing tables and add missing columns to existing tables at their declared positions.

    The migration is idempotent and does not read or rewrite existing rows.
    """
    warehouse = DataFolder(spark, warehouse_dir)
    for name in table_names:
        warehouse.create_table(STORED_TABLES[name]).widen(STORED_TABLES[name].schema)
