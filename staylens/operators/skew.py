"""Skew-resistant joins for data where one key holds a large share of the rows.

Hot keys are detected in a bounded sample and salted across several *chunks*. Sampling only affects partitioning,
never the result. Adaptive query execution (AQE) is not enough here: it does not split skewed partitions in full outer
joins or in joins whose other side is an aggregate.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.runtime import run_in_parallel, create_local_df, materialize

CHUNK_COLUMN = "_piece"
TILE_COLUMNS = ("_tile_row", "_tile_column")
CHUNK_ROWS_SETTING = "spark.staylens.pieceRows"
DEFAULT_CHUNK_ROWS = 100_000
# Chunks grow beyond the configured size if their count would exceed this limit. This bounds every sample, hot key
# list and carry table in this package, regardless of input size.
MAX_PIECES = 32_768
SAMPLES_PER_CHUNK = 16
MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead of a broadcast table, in addition to its values.
BYTES_PER_ENTRY = 64


def configured_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a task may process before the key is split."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def sample_for_chunking(
    rows: DataFrame, chunk_rows: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a sample of ``rows`` and the number of sampled rows per chunk, or None if all rows fit in one chunk."""
    row_count = rows.count()
    chunk_rows = max(
        chunk_rows or configured_chunk_rows(rows.sparkSession),
        math.ceil(row_count / MAX_PIECES),
    )
    if row_count <= chunk_rows:
        return None
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_rows)
    return rows.sample(samples_per_chunk / chunk_rows, seed=0), samples_per_chunk


@dataclass(frozen=True)
class HotKeys:
    """Maps each hot key's hash to its chunk ids (salt values). All other keys use chunk 0."""

    key_types: Mapping[str, str]
    pieces: Mapping[int, range]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], chunk_rows: int | None = None
    ) -> "HotKeys":
        """Detect the keys, including null, whose estimated row count exceeds the chunk size."""
        rows, chunks = rows.select(*keys), {}
        if sampled := sample_for_chunking(rows, chunk_rows):
            sample, samples_per_chunk = sampled
            hot_counts = (
                sample.groupBy(F.xxhash64(*keys))
                .count()
                .filter(F.col("count") > samples_per_chunk)
                .collect()
            )
            chunks = {
                key_hash: range(math.ceil(count / samples_per_chunk))
                for key_hash, count in hot_counts
            }
        return cls(dict(rows.dtypes), chunks)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def keys(self) -> list[str]:
        return list(self.key_types)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(
            f"{self._hash} IN ({', '.join(map(str, self.pieces))})" if self else "false"
        )

    def scatter(
        self, rows: DataFrame, row_id: str, chunk_column: str = CHUNK_COLUMN
    ) -> DataFrame:
        """Assign each row to one chunk of its key. Hashing ``row_id`` keeps this deterministic across task retries."""
        chunk_id = F.col("_first_piece") + F.pmod(F.xxhash64(row_id), "_piece_count")
        return self._with_pieces(
            rows, chunk_column, F.coalesce(chunk_id.cast("int"), F.lit(0))
        )

    def replicate(self, rows: DataFrame, chunk_column: str = CHUNK_COLUMN) -> DataFrame:
        """Replicate each row to every chunk of its key."""
        chunk_ids = F.expr(
            "coalesce(sequence(_first_piece, _first_piece + _piece_count - 1), array(0))"
        )
        return self._with_pieces(rows, chunk_column, F.explode(chunk_ids))

    @property
    def _hash(self) -> str:
        # Equal values of different types have different hashes, so the other side of a join is cast first.
        return f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtype})' for key, dtype in self.key_types.items())})"

    def _with_pieces(self, rows: DataFrame, name: str, chunk_id: Column) -> DataFrame:
        chunk_ranges = create_local_df(
            rows.sparkSession,
            [
                (key_hash, chunk_ids.start, len(chunk_ids))
                for key_hash, chunk_ids in self.pieces.items()
            ],
            "_key_hash long, _first_piece int, _piece_count int",
        )
        joined = rows.join(
            F.broadcast(chunk_ranges), F.expr(f"{self._hash} = _key_hash"), "left"
        )
        return joined.withColumn(name, chunk_id).drop(*chunk_ranges.columns)


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides and return them with the join keys. Each fact still matches all ``lookup`` rows of its key.

    For a hot key, ``facts`` are distributed across chunks by ``row_id`` and the lookup rows are replicated to each.
    Streaming DataFrames cannot be sampled and are left unsalted; the micro-batch size bounds their skew.
    """
    hot_keys = not facts.isStreaming and HotKeys.find(facts, keys)
    if not hot_keys:
        return facts, lookup, list(keys)
    return (
        hot_keys.scatter(facts, row_id),
        hot_keys.replicate(lookup),
        [*keys, CHUNK_COLUMN],
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    lookup_bytes: float = math.inf,
) -> DataFrame:
    """Run a many-to-one join of ``facts`` to ``lookup``. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Uses a broadcast join if the lookup is known to be small, and otherwise a shuffle join with the hot keys salted.
    """
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(keys), how)
    facts, lookup, join_keys = salt_hot_keys(facts, lookup, keys, row_id)
    return facts.join(lookup, join_keys, how).drop(CHUNK_COLUMN)


def size_aware_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Estimate the size of a typically small lookup so that :func:`lookup_join` can avoid shuffling the facts."""
    lookup = materialize(lookup)
    return lookup_join(
        facts, lookup, keys, row_id, how, estimate_broadcast_bytes(lookup)
    )


def estimate_broadcast_bytes(lookup: DataFrame) -> int:
    """Estimate the table's broadcast size in bytes. Returns 0 if it is empty."""
    return (
        lookup.selectExpr(
            f"sum(octet_length(string(struct(*))) + {BYTES_PER_ENTRY})"
        ).first()[0]
        or 0
    )


@dataclass(frozen=True)
class Tiling:
    """Partitions a hot key's many-to-many join into a grid, so that each pair of rows is joined in exactly one tile."""

    hot_left: HotKeys
    hot_right: HotKeys

    @classmethod
    def find(cls, left: DataFrame, right: DataFrame, key: str) -> "Tiling":
        spark = left.sparkSession
        # A tile's cost is the product of its two row counts, so each side is much smaller than a regular chunk.
        side_rows = max(configured_chunk_rows(spark) // 10, 2)
        return cls(
            *run_in_parallel(
                spark,
                [
                    partial(HotKeys.find, side, [key], side_rows)
                    for side in (left, right)
                ],
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hot_left or self.hot_right)

    @property
    def columns(self) -> list[str]:
        return [*self.hot_left.keys, *(TILE_COLUMNS if self else ())]

    def place_left(self, rows: DataFrame, row_id: str) -> DataFrame:
        return (
            self.hot_right.replicate(
                self.hot_left.scatter(rows, row_id, TILE_COLUMNS[0]), TILE_COLUMNS[1]
            )
            if self
            else rows
        )

    def place_right(self, rows: DataFrame, row_id: str) -> DataFrame:
        return (
            self.hot_left.replicate(
                self.hot_right.scatter(rows, row_id, TILE_COLUMNS[1]), TILE_COLUMNS[0]
            )
            if self
            else rows
        )

    def place_everywhere(self, rows: DataFrame) -> DataFrame:
        return (
            self.hot_left.replicate(
                self.hot_right.replicate(rows, TILE_COLUMNS[1]), TILE_COLUMNS[0]
            )
            if self
            else rows
        )


def full_outer_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a skew-resistant many-to-many full outer join of tables that share only the ``key`` column."""
    tiling = Tiling.find(left, right, key)
    if not tiling:
        return left.join(right, key, "full")

    is_hot = tiling.hot_left.matches() | tiling.hot_right.matches()
    non_skewed = left.filter(~is_hot).join(right.filter(~is_hot), key, "full")
    left = left.filter(is_hot)
    right = right.filter(is_hot)

    # An explicit partition count prevents AQE from coalescing tiles based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_tiles = tiling.place_left(left.dropna(subset=key), left_id).repartition(
        num_partitions, *tiling.columns
    )
    right_tiles = tiling.place_right(right.dropna(subset=key), right_id).repartition(
        num_partitions, *tiling.columns
    )
    matched = left_tiles.join(right_tiles, tiling.columns).drop(*TILE_COLUMNS)

    # Only hot keys remain on either side, so the distinct keys are bounded and safe to broadcast.
    left_only = left.join(F.broadcast(right.select(key).distinct()), key, "left_anti")
    right_only = right.join(F.broadcast(left.select(key).distinct()), key, "left_anti")
    return non_skewed.unionByName(matched).unionByName(
        left_only.unionByName(right_only, allowMissingColumns=True)
    )
