"""Deterministic train/test split and cross-validation fold assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ordered import OrderedGroups

SEED = 42
N_FOLDS = 5
TEST_PERCENT = 20


def assign_splits(
    df: DataFrame,
    row_id: str,
    stratify_by: str | None = None,
    seed: int = SEED,
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, ``fold``.

    Rows in each stratum are ordered by a hash of their ID and then assigned round-robin. Proportions are therefore
    exact to within one row, and the result does not depend on how the input is ordered or partitioned.
    """
    hashed = df.withColumn("_shuffled", F.xxhash64(F.lit(seed), row_id))
    order_by = ["_shuffled", row_id]
    groups = (
        OrderedGroups.of(hashed, [stratify_by], order_by)
        if stratify_by
        else OrderedGroups.whole(hashed, order_by)
    )
    running_test_count = f"(_turn * {test_percent} DIV 100)"
    is_test = f"{running_test_count} > (_turn - 1) * {test_percent} DIV 100"
    return (
        groups.with_row_number("_turn")
        .rows.selectExpr(
            "*",
            f"if({is_test}, 'test', 'train') AS split",
            f"if({is_test}, NULL, int((_turn - 1 - {running_test_count}) % {N_FOLDS})) AS fold",
        )
        .drop("_shuffled", "_turn")
    )
