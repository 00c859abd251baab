"""Upsert incoming records into a keyed table: validate, deduplicate by key, then insert or update."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.integrity import find_orphan_keys
from staylens.operators.skew import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    size_aware_lookup_join,
)
from staylens.runtime import materialize
from staylens.sources.schemas import TableSpec

_KEY_SERIES_COUNT = 10_000
_KEY_DIGITS = 13


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``. Partial aggregation shuffles only one row per key from each task."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def deduplicate_by_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`latest_per_key` to a mostly unique key. Counting keys first avoids shuffling the unique rows."""
    duplicate_keys = materialize(
        rows.groupBy(F.col(key).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    broadcast_bytes = estimate_broadcast_bytes(duplicate_keys)
    if not broadcast_bytes:
        return rows
    if broadcast_bytes > MAX_BROADCAST_BYTES:
        return latest_per_key(rows, [key], order_by)
    is_duplicate = F.col(key).eqNullSafe(F.col("_repeated"))
    unique, duplicates = (
        rows.join(F.broadcast(duplicate_keys), is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(latest_per_key(duplicates, [key], order_by))


def validate_constraints(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    row_id: str = "row_id",
) -> DataFrame:
    """Add a ``reason`` column with the first table constraint that each row violates, or null if the row is valid.

    A null in a required column yields ``missing_<column>``, or ``bad_<column>`` for a date. A foreign key with no
    match in its table in ``parents`` yields, for example, ``unknown_patient``.
    """
    columns, when_clauses = df.columns, []
    for name in spec.required:
        when_clauses.append(
            f"WHEN {name} IS NULL THEN '{'bad' if name.endswith('_date') else 'missing'}_{name}'"
        )
    for key, parent in spec.parents.items():
        orphan_keys = find_orphan_keys(df, parents[parent], key).withColumn(
            f"_unknown_{key}", F.lit(True)
        )
        df = size_aware_lookup_join(df, orphan_keys, [key], row_id)
        when_clauses.append(
            f"WHEN _unknown_{key} THEN 'unknown_{key.removesuffix('_id')}'"
        )
    return df.select(*columns, F.expr(f"CASE {' '.join(when_clauses)} END AS reason"))


def merge(
    target: DataFrame, source: DataFrame, key: str, loaded_at: datetime
) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target``, adding ``load_action``: inserted, updated or kept.

    Columns present in the source overwrite the target, even with nulls; other columns are preserved. ``created_at``
    is set on insert, and ``updated_at`` on insert or when a value changes.
    """
    update_columns = [name for name in source.columns if name != key]
    source = source.selectExpr(
        key,
        "true AS _is_loaded",
        *(f"{name} AS _new_{name}" for name in update_columns),
    )
    is_unchanged = " AND ".join(
        ["_is_stored <=> true", *(f"{name} <=> _new_{name}" for name in update_columns)]
    )
    load_timestamp = f"TIMESTAMP_NTZ '{loaded_at.isoformat()}'"
    column_exprs = {
        name: f"if(_is_loaded, _new_{name}, {name})" for name in update_columns
    }
    column_exprs["created_at"] = f"if(_is_stored, created_at, {load_timestamp})"
    column_exprs["updated_at"] = (
        f"if(_is_loaded AND NOT ({is_unchanged}), {load_timestamp}, updated_at)"
    )
    return (
        target.withColumn("_is_stored", F.lit(True))
        .join(source, key, "full")
        .selectExpr(
            *(f"{column_exprs.get(name, name)} AS {name}" for name in target.columns),
            "if(_is_loaded, if(_is_stored, 'updated', 'inserted'), 'kept') AS load_action",
        )
    )


def with_surrogate_key(df: DataFrame, key: str, series: int) -> DataFrame:
    """Add a surrogate ``key`` column with values such as ``S0000-0000004LDQPDS``.

    Values combine the key's initial, the series and ``row_id`` in base 36: unique and deterministic, with no shuffle.
    """
    encoded_id = F.lpad(F.conv(F.hex("row_id"), 16, 36), _KEY_DIGITS, "0")
    return df.withColumn(
        key, F.concat(F.lit(f"{key[0].upper()}{series:04d}-"), encoded_id)
    )


def unused_key_series(existing_keys: DataFrame) -> int:
    """Return the lowest surrogate key series not used in the single-column DataFrame ``existing_keys``."""
    series_expr = F.regexp_extract(
        existing_keys.columns[0], rf"\A[A-Z]([0-9]{{4}})-[0-9A-Z]{{{_KEY_DIGITS}}}\z", 1
    )
    unused = set(range(_KEY_SERIES_COUNT)) - {
        int(used)
        for (used,) in existing_keys.select(series_expr).distinct().collect()
        if used
    }
    if not unused:
        raise ValueError(f"all {_KEY_SERIES_COUNT} series of surrogate keys are in use")
    return min(unused)
