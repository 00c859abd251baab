"""Skew-resistant window functions that split large groups across tasks.

A standard window sends a whole group to one task, which fails for the placeholder patient or for a global ranking.
Here a large group is range-partitioned into chunks of roughly equal size. The window runs within each chunk, and a
small broadcast table carries the last row or the running total from each chunk into the next. The result is identical
to that of a standard window, and the rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylens.operators.skew import (
    MAX_PIECES,
    CHUNK_COLUMN,
    HotKeys,
    sample_for_chunking,
)
from staylens.runtime import materialize

_WHOLE = "_whole"
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Up to this rank limit, Spark prunes rows outside each group's top N before the shuffle.
MAX_PRUNED_RANK = 1000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted ascending (nulls first) by ``order``. Tied rows stay in the same chunk.

    Each transformation returns a new instance; :attr:`rows` is the result. The input is scanned more than once, so
    materialize it first if it is expensive to compute.
    """

    frame: DataFrame
    order: Sequence[str]
    hot: HotKeys
    is_placed: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``rows`` by ``keys``, with nulls as a group of their own."""
        boundaries = _find_chunk_boundaries(rows, keys, order_by)
        chunk_ranges: dict[int, range] = {}
        for i, (key_hash, _) in enumerate(boundaries):
            chunk_ranges[key_hash] = range(
                chunk_ranges[key_hash].start if key_hash in chunk_ranges else i, i + 2
            )
        hot_keys = HotKeys(dict(rows.select(*keys).dtypes), chunk_ranges)
        return cls(
            (
                _with_chunk_id(rows, hot_keys, order_by, [b for _, b in boundaries])
                if hot_keys
                else rows
            ),
            order_by,
            hot_keys,
        )

    @classmethod
    def whole(cls, rows: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Materialize ``rows`` and treat them as a single group."""
        return cls.of(
            materialize(rows.withColumn(_WHOLE, F.lit(True))), [_WHOLE], order_by
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(CHUNK_COLUMN, _WHOLE)

    def with_previous(self, **sources: str) -> "OrderedGroups":
        """Add columns that hold the preceding row's values, null for a group's first row."""
        return self._with_adjacent(sources, F.lag, F.max_by)

    def with_next(self, **sources: str) -> "OrderedGroups":
        """Add columns that hold the following row's values, null for a group's last row."""
        return self._with_adjacent(sources, F.lead, F.min_by)

    def with_running_sum(self, **values: Column) -> "OrderedGroups":
        """Add the running sum of each value within the group, including the current row. Nulls count as 0."""
        values = {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
        return self._with_running(
            values,
            F.sum,
            lambda chunk_sum, carry: chunk_sum + F.coalesce(carry, F.lit(0)),
        )

    def with_running_max(self, **values: Column) -> "OrderedGroups":
        """Add the running maximum of each value within the group, including the current row. Nulls are ignored."""
        return self._with_running(values, F.max, F.greatest)

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within the group, as a long."""
        return self.with_running_sum(**{name: F.lit(1)})

    def join(self, lookup: DataFrame, how: str = "inner") -> "OrderedGroups":
        """Join at most one ``lookup`` row per group, without shuffling the grouped rows again."""
        lookup = self.hot.replicate(lookup) if self.hot else lookup
        return replace(self, frame=self.frame.join(lookup, self._piece_keys, how))

    @property
    def _piece_keys(self) -> list[str]:
        return [*self.hot.keys, CHUNK_COLUMN] if self.hot else self.hot.keys

    def _hot_pieces(self) -> GroupedData:
        return self.frame.filter(self.hot.matches()).groupBy(*self._piece_keys)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.hot.keys).orderBy(CHUNK_COLUMN)

    def _with_adjacent(
        self, sources: Mapping[str, str], offset_fn: Callable, boundary_agg: Callable
    ) -> "OrderedGroups":
        window = Window.partitionBy(*self._piece_keys).orderBy(*self.order)
        chunk_exprs = {
            name: offset_fn(source).over(window) for name, source in sources.items()
        }
        if not self.hot:
            return replace(self, frame=self.frame.withColumns(chunk_exprs))
        values = F.struct(
            *(F.col(source).alias(name) for name, source in sources.items())
        )
        boundary_rows = self._hot_pieces().agg(
            boundary_agg(values, F.struct(*self.order)).alias("_end")
        )
        is_boundary = offset_fn(CHUNK_COLUMN).over(window).isNull()
        return self._with_carry(
            boundary_rows.select(
                *self._piece_keys,
                offset_fn("_end").over(self._across_pieces()).alias("_carry"),
            ),
            {
                name: F.when(is_boundary, F.col("_carry")[name]).otherwise(value)
                for name, value in chunk_exprs.items()
            },
        )

    def _with_running(
        self,
        values: Mapping[str, Column],
        agg_fn: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        window = (
            Window.partitionBy(*self._piece_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        chunk_exprs = {
            name: agg_fn(value).over(window) for name, value in values.items()
        }
        if not self.hot:
            return replace(self, frame=self.frame.withColumns(chunk_exprs))
        chunk_totals = self._hot_pieces().agg(
            *(agg_fn(value).alias(name) for name, value in values.items())
        )
        preceding_chunks = self._across_pieces().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.struct(
            *(agg_fn(name).over(preceding_chunks).alias(name) for name in values)
        )
        return self._with_carry(
            chunk_totals.select(*self._piece_keys, carry.alias("_carry")),
            {
                name: combine(value, F.col("_carry")[name])
                for name, value in chunk_exprs.items()
            },
        )

    def _with_carry(
        self, carry_df: DataFrame, columns: Mapping[str, Column]
    ) -> "OrderedGroups":
        """Join each chunk's ``_carry`` and evaluate ``columns``. ``carry_df`` has one row per chunk of a hot key."""
        # Repartition explicitly, or Spark would reuse a partitioning by key alone and keep a hot key in one task.
        partitioned = (
            self.frame if self.is_placed else self.frame.repartition(*self._piece_keys)
        )
        # Materialize, or every later step would recompute it and double the number of scans.
        carry_df = materialize(
            carry_df.select(F.struct(*self._piece_keys).alias("_carried_to"), "_carry")
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col("_carried_to")[key]) for key in self._piece_keys
        ]
        joined = partitioned.join(
            F.broadcast(carry_df), join_condition, "left"
        ).withColumns(dict(columns))
        return replace(self, frame=joined.drop(*carry_df.columns), is_placed=True)


def _find_chunk_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[tuple[int, str]]:
    """Return the sorted chunk boundaries of large groups as (key hash, key and sort columns as JSON)."""
    sample_result = sample_for_chunking(rows.select(*keys, *order_by))
    if sample_result is None:
        return []
    sample, samples_per_chunk = sample_result
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    boundaries = sample.withColumn("_position", row_number).filter(
        F.col("_position") % samples_per_chunk == 0
    )
    sorted_boundaries = boundaries.orderBy(*keys, *order_by).limit(2 * MAX_PIECES)
    serialized = sorted_boundaries.select(
        F.xxhash64(*keys), F.to_json(F.struct(*keys, *order_by), _BOUNDARY_JSON_OPTIONS)
    )
    return [tuple(boundary) for boundary in serialized.collect()]


def _with_chunk_id(
    rows: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Assign chunk ids to hot-key rows by binary search over ``boundaries``, using one projection per level."""
    sort_key = F.struct(*hot_keys.keys, *order_by)
    boundary_schema = ArrayType(rows.select(*hot_keys.keys, *order_by).schema)
    rows = rows.withColumn(CHUNK_COLUMN, F.when(hot_keys.matches(), 0))
    for level in reversed(range(len(boundaries).bit_length())):
        step = 2**level
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"),
            boundary_schema,
            _BOUNDARY_JSON_OPTIONS,
        )
        rows = rows.withColumn(
            CHUNK_COLUMN,
            F.col(CHUNK_COLUMN) * 2
            + F.when(F.get(midpoints, CHUNK_COLUMN) <= sort_key, 1).otherwise(0),
        )
    return rows.fillna({CHUNK_COLUMN: 0})


def with_sort_order(small_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``sort_order``. The window is unpartitioned, so the input must be small."""
    return small_df.withColumn(
        "sort_order", F.row_number().over(Window.orderBy(*order_by))
    )


def top_rows(rows: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with their ``sort_order``."""
    return with_sort_order(rows.orderBy(*order_by).limit(count), *order_by)


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], count: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``count`` rows of each group sorted ascending by ``order_by``, with their ``sort_order``."""
    if count <= MAX_PRUNED_RANK:
        ranked = rows.withColumn(
            "sort_order",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = (
            OrderedGroups.of(materialize(rows), keys, order_by)
            .with_row_number("sort_order")
            .rows
        )
    return ranked.filter(F.col("sort_order") <= count).withColumn(
        "sort_order", F.col("sort_order").cast("int")
    )
