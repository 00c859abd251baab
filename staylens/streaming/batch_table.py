"""A merge-on-read table that a stream updates by appending changes."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import conform_to_schema
from staylens.operators.skew import size_aware_lookup_join
from staylens.sources import files
from staylens.sources.folder import DataFolder
from staylens.sources.schemas import TableSpec

# Compact the most recent changes once the table has more data folders than this.
MAX_FOLDERS = 16
# Maximum number of range predicates covering a lookup's values. Data between the ranges is skipped.
LOOKUP_RANGES = 32


class BatchTable:
    """Each micro-batch appends only its own changes, and ``fold`` merges them into one current row per key on read.

    The batch ID is committed atomically with its rows, so replaying a batch after a failure is idempotent.
    Lookups use the ``sorted_by`` column, which must be the table's key or have a single value per key.
    Parquet statistics then allow skipping the files and pages that fall between a batch's values.
    """

    def __init__(
        self,
        state: DataFolder,
        spec: TableSpec,
        fold: Callable[[DataFrame], DataFrame],
        seed_folder: DataFolder | None = None,
        sorted_by: str | None = None,
    ):
        self.table = state.create_table(spec, seed_folder)
        self.table.widen(spec.schema)
        self.schema = spec.schema
        self.key = spec.key
        self.sorted_by = sorted_by or spec.key
        self.fold = fold

    def has(self, batch_id: int) -> bool:
        return self.table.current().note.get("batch_id", -1) >= batch_id

    def add(self, batch_id: int, changes_df: DataFrame) -> None:
        if self.has(batch_id):
            return
        self.table.append(
            changes_df.sortWithinPartitions(self.sorted_by), {"batch_id": batch_id}
        )
        if len(self.table.current().folders) > MAX_FOLDERS:
            self._compact()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.current(self.table.read())

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Merge the given stored changes into one row per key."""
        return conform_to_schema(self.fold(changes_df), self.schema)

    def changes_near(self, rows: DataFrame) -> DataFrame:
        """Return the stored changes in ranges covering the ``sorted_by`` values in ``rows``. May include non-matching rows."""
        sort_col = self.sorted_by
        by_partition = (
            rows.select(sort_col)
            .distinct()
            .repartitionByRange(LOOKUP_RANGES, sort_col)
            .groupBy(F.spark_partition_id())
        )
        ranges = by_partition.agg(
            F.min(sort_col).alias("least"), F.max(sort_col).alias("greatest")
        ).collect()
        predicates = (
            F.col(sort_col).between(F.lit(bounds.least), F.lit(bounds.greatest))
            for bounds in ranges
        )
        return self.table.read().filter(reduce(operator.or_, predicates, F.lit(False)))

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose ``sorted_by`` value occurs in ``rows``."""
        keys_df = rows.select(self.sorted_by).distinct()
        return self.current(
            size_aware_lookup_join(
                self.changes_near(rows), keys_df, keys_df.columns, self.key, "left_semi"
            )
        )

    def _compact(self) -> None:
        """Compact the most recent folders, including an older one only if it is no larger than their combined size.

        This bounds write amplification: a row is rewritten about once per doubling of the table, regardless of batch count.
        """
        table, version = self.table, self.table.current()
        paths = list(map(table.location_of, version.folders))
        sizes = [files.size(table.spark, path) for path in paths]
        start = len(paths) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self.current(
            table.spark.read.schema(version.schema).parquet(*paths[start:])
        )
        # Also sort by the key so that rows with a skewed sort value can span several files.
        staged_folder = table.stage(compacted_df.orderBy(self.sorted_by, self.key))
        table.commit(
            version.schema, [*version.folders[:start], staged_folder], version.note
        )
