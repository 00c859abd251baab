"""Exact evaluation metrics for risk scores. Inputs have a 0/1 ``label``, a ``score`` and optional grouping columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.bands import band_number, equal_width_edges
from staylens.functions.ratios import ratio_or_zero
from staylens.operators.ordered import OrderedGroups
from staylens.runtime import materialize

THRESHOLD = 0.5
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
METRICS = ("accuracy", *CLASS_SCORES, "roc_auc")


def _class_scores(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    ]


def confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1, predicting 1 when ``score > threshold``."""
    cell = F.col("label") * 2 + (F.col("score") > threshold).cast("int")
    counts_df = scored_df.groupBy(*group_cols).agg(
        *(F.count_if(cell == i).alias(name) for i, name in enumerate(CONFUSION_CELLS))
    )
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    metric_exprs = [
        ratio_or_zero(tn + tp, tn + fp + fn + tp),
        *_class_scores(tp, fp, fn),
    ]
    return counts_df.withColumns(dict(zip(METRICS, metric_exprs)))


def classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class metrics and support, with macro and weighted averages, from :func:`confusion_matrix` output."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives
    neg_metrics = _class_scores(tn, fn, fp)
    pos_metrics = _class_scores(tp, fp, fn)
    macro_avg = [(neg + pos) / 2 for neg, pos in zip(neg_metrics, pos_metrics)]
    weighted_avg = [
        ratio_or_zero(neg * negatives + pos * positives, total)
        for neg, pos in zip(neg_metrics, pos_metrics)
    ]
    report_rows = [
        (F.lit("0"), *neg_metrics, negatives),
        (F.lit("1"), *pos_metrics, positives),
        (F.lit("macro avg"), *macro_avg, total),
        (F.lit("weighted avg"), *weighted_avg, total),
    ]
    stacked = F.stack(
        F.lit(len(report_rows)), *(value for row in report_rows for value in row)
    )
    return confusion_df.select(
        *group_cols, stacked.alias("class_label", *CLASS_SCORES, "support")
    )


def calibration_curve(scored_df: DataFrame, bin_count: int = 10) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score for each equal-width score bin."""
    score_bin = band_number(F.col("score"), equal_width_edges(0, 1, bin_count)[1:-1])
    return scored_df.groupBy(score_bin.alias("band_no")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS observed_share"),
        F.expr("avg((score - label) * (score - label)) AS brier_score"),
    )


class Roc:
    """ROC curves and AUC for each group. Rows are pre-aggregated by distinct score, without binning.

    A row with a null label and score is not counted, but ensures its group appears in the results.
    """

    def __init__(self, scored_df: DataFrame, group_cols: Sequence[str]):
        self.groups = list(group_cols)
        score_counts_df = scored_df.groupBy(*group_cols, "score").agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
        self._levels = materialize(
            score_counts_df.selectExpr("*", "-score AS highest_first")
        )
        self._running = OrderedGroups.of(
            self._levels, group_cols, ["highest_first"]
        ).with_running_sum(
            point_no=F.expr("int(score IS NOT NULL)"),
            true_positives=F.col("ones"),
            false_positives=F.col("zeros"),
        )
        self._totals = [
            F.expr("sum(ones) AS positives"),
            F.expr("sum(zeros) AS negatives"),
        ]

    def areas(self) -> DataFrame:
        """Compute ``roc_auc``: the fraction of correctly ranked positive-negative pairs, counting ties as half."""
        return (
            self._running.rows.groupBy(*self.groups)
            .agg(
                *self._totals,
                F.expr("sum(zeros * (true_positives - ones / 2)) AS ranked_rightly"),
            )
            .withColumn(
                "roc_auc",
                F.expr("try_divide(ranked_rightly, double(positives) * negatives)"),
            )
            .drop("ranked_rightly")
        )

    def points(self) -> DataFrame:
        """Return the origin (point 0), then one point per distinct score, descending. Group keys must not be null."""
        totals_df = self._levels.groupBy(*self.groups).agg(*self._totals)
        origins_df = totals_df.selectExpr(
            "*", "0L AS point_no", "0L AS true_positives", "0L AS false_positives"
        )
        return (
            self._running.join(totals_df)
            .rows.dropna(subset="score")
            .unionByName(origins_df, allowMissingColumns=True)
            .selectExpr(
                *self.groups,
                "point_no",
                "score AS threshold",
                "true_positives",
                "false_positives",
                "try_divide(true_positives, positives) AS true_positive_rate",
                "try_divide(false_positives, negatives) AS false_positive_rate",
            )
        )
