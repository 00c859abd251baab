"""Final step of every load: atomically commit the merged table, quarantine rejected rows, and report the counts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from staylens.runtime import run_in_parallel, create_local_df
from staylens.sources.folder import DataFolder

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
_COUNTS_SCHEMA = "table_name string, rows_processed long, rows_rejected long, rows_inserted long, rows_updated long, rows_after long"


@dataclass(frozen=True)
class LoadCounts:
    """Counts of source rows read and rejected, keys inserted and updated, and table rows after the load."""

    table_name: str
    rows_processed: int
    rows_rejected: int
    rows_inserted: int
    rows_updated: int
    rows_after: int


def commit_load(
    warehouse: DataFolder,
    name: str,
    merged_df: DataFrame,
    rejected_df: DataFrame,
    count_source_rows: Callable[[], int],
    source: str | None = None,
) -> tuple[DataFrame, LoadCounts]:
    """Commit ``merged_df`` as the new table version and return the written rows (with ``load_action``) and the counts.

    The counts are saved in the commit metadata, and ``rejected_df`` is written to ``quarantine/rejected_<table>``.
    """
    spark = warehouse.spark
    table = warehouse.table(name)

    def write_merged() -> tuple[str, DataFrame, dict[str, int]]:
        folder = table.stage(merged_df)
        staged_df = spark.read.schema(merged_df.schema).parquet(
            table.location_of(folder)
        )
        return (
            folder,
            staged_df,
            dict(staged_df.groupBy("load_action").count().collect()),
        )

    def write_rejected() -> int:
        return (
            DataFolder(spark, warehouse.child("quarantine"))
            .publish(f"rejected_{name}", rejected_df)
            .count()
        )

    (folder, written_df, actions), rejected, processed = run_in_parallel(
        spark, [write_merged, write_rejected, count_source_rows]
    )
    inserted = actions.get("inserted", 0)
    updated = actions.get("updated", 0)
    counts = LoadCounts(
        name, processed, rejected, inserted, updated, sum(actions.values())
    )
    table.commit(
        table.current().schema, [folder], {"source": source, "counts": asdict(counts)}
    )
    log.info("loaded %s", counts)
    return written_df, counts


def rejected_source_counts(
    warehouse: DataFolder, name: str, source_df: DataFrame, error: Exception
) -> LoadCounts:
    """Log the error and return the load counts for a source that was rejected entirely."""
    log.error("nothing is loaded into %s: %s", name, error)
    rejected_count = source_df.count()
    return LoadCounts(
        name, rejected_count, rejected_count, 0, 0, warehouse[name].count()
    )


def report_loads(
    warehouse: DataFolder, source: str | None, loads: Sequence[LoadCounts]
) -> DataFrame:
    """Write the JSON load report and return the per-table counts plus a ``total`` row."""
    total = LoadCounts(
        "total", *map(sum, zip([0] * 5, *(astuple(load)[1:] for load in loads)))
    )
    summary = {
        "source": source,
        "table_count": len(loads),
        "rows_inserted": total.rows_inserted,
    }
    warehouse.write_report(
        LOAD_REPORT, {**summary, "tables": [asdict(load) for load in loads]}
    )
    return create_local_df(
        warehouse.spark, map(astuple, [*loads, total]), _COUNTS_SCHEMA
    )
