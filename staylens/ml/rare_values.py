"""Target encoding for rare values of high-cardinality categorical columns.

Each column gets one ordinal feature: the difference between a value's positive rate and the overall rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.training import NO_FOLD, TrainingSet
from staylens.operators.skew import BYTES_PER_ENTRY, lookup_join

# Pseudo-count of rows at the overall rate added to each value, so that one or two rows have little influence.
SMOOTHING_ROWS = 10


def fit_target_encoding(
    fold_counts: DataFrame, training: TrainingSet, held_out_fold: int, level_count: int
) -> DataFrame:
    """Return each ``feature`` with its ``rows`` count, encoded ``level`` and out-of-fold ``fold_levels``.

    ``fold_counts`` has total (``rows``) and positive (``ones``) counts per feature and fold; ``held_out_fold`` is
    excluded. Levels are equal-width bins of the rate rather than quantiles, so a value with an outlying rate gets its
    own bin however rare it is. Level 0 is the overall rate.
    """
    base_rate = training.size(held_out_fold, [1]) / training.size(held_out_fold)

    def build_level_expr(excluded_fold: int) -> str:
        positive_count, row_count = (
            f"sum(if(fold = {excluded_fold}, 0, `{name}`))" for name in ("ones", "rows")
        )
        return f"round({level_count - 1} * ({positive_count} - {base_rate!r}D * {row_count}) / ({row_count} + {SMOOTHING_ROWS}))"

    fold_entries = ", ".join(
        f"{fold}, {build_level_expr(fold)}"
        for fold in sorted({fold for fold, _ in training.counts})
    )
    level_exprs = F.expr(f"{build_level_expr(NO_FOLD)} AS level"), F.expr(
        f"map({fold_entries}) AS fold_levels"
    )
    return (
        fold_counts.filter(f"fold <> {held_out_fold}")
        .groupBy("feature")
        .agg(F.sum("rows").alias("rows"), *level_exprs)
    )


def with_target_encoding(
    prepared: DataFrame,
    levels: DataFrame,
    columns: Sequence[tuple[int, range]],
    out_of_fold: bool,
) -> DataFrame:
    """Add ``_levels``, one per (column index, feature range) in ``columns``. Frequent and unseen values get level 0.

    Use ``out_of_fold`` for training rows, or the encoding would leak each row's own label to the tree.
    """
    input_columns = [f"`{name}`" for name in prepared.columns]
    joined = prepared.withColumn("_salt", F.xxhash64(*input_columns))
    level_exprs = []
    for column_idx, features in columns:
        lookup = levels.filter(F.col("feature").between(features[0], features[-1]))
        level = F.col("fold_levels" if out_of_fold else "level").alias(
            f"_level_{column_idx}"
        )
        lookup = lookup.select((F.col("feature") - features[0]).alias("_code"), level)
        keyed_df = joined.withColumn("_code", F.col("codes")[column_idx])
        lookup_bytes = 3 * BYTES_PER_ENTRY * len(features)
        joined = lookup_join(
            keyed_df, lookup, ["_code"], "_salt", lookup_bytes=lookup_bytes
        )
        level_exprs.append(
            f"coalesce(_level_{column_idx}{'[fold]' if out_of_fold else ''}, 0D)"
        )
    return joined.selectExpr(
        *input_columns, f"array({', '.join(level_exprs)}) AS _levels"
    )
