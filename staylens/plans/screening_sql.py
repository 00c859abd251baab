"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.screening`."""

_SCREENED_CTE = """screened AS (
    SELECT medical_specialty, readmitted AS outcome, screening_risk AS risk, (screening_risk > 0.5)::INT AS guess
    FROM raw_readmissions WHERE readmitted IN (0, 1) AND isfinite(screening_risk)
)"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION_MATRIX = f"""
WITH {_SCREENED_CTE}
SELECT 0.5::DOUBLE AS threshold,
       count(*) FILTER (outcome = 0 AND guess = 0) AS tn, count(*) FILTER (outcome = 0 AND guess = 1) AS fp,
       count(*) FILTER (outcome = 1 AND guess = 0) AS fn, count(*) FILTER (outcome = 1 AND guess = 1) AS tp,
       {_safe_divide("tp + tn", "count(*)")} AS accuracy, {_safe_divide("tp", "tp + fp")} AS precision_score,
       {_safe_divide("tp", "tp + fn")} AS recall_score, {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score
FROM screened
"""

CLASSIFICATION_REPORT = f"""
WITH {_SCREENED_CTE}, counts AS (
    SELECT class::VARCHAR AS class_label,
           (SELECT count(*) FROM screened WHERE outcome = class AND guess = class) AS hits,
           (SELECT count(*) FROM screened WHERE guess = class) AS guesses,
           (SELECT count(*) FROM screened WHERE outcome = class) AS support
    FROM range(2) outcomes (class)
), classes AS (
    SELECT class_label, {_safe_divide("hits", "guesses")} AS precision_score, {_safe_divide("hits", "support")} AS recall_score,
           {_safe_divide("2 * precision_score * recall_score", "precision_score + recall_score")} AS f1_score, support
    FROM counts
)
SELECT * FROM classes
UNION ALL SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {_safe_divide("sum(precision_score * support)", "sum(support)")},
    {_safe_divide("sum(recall_score * support)", "sum(support)")}, {_safe_divide("sum(f1_score * support)", "sum(support)")},
    sum(support)::BIGINT FROM classes
"""

CALIBRATION = f"""
WITH {_SCREENED_CTE}
SELECT (SELECT 1 + count(*) FROM range(1, 10) tenths (n) WHERE risk > n / 10)::INT AS band_no, count(*) AS row_count,
       avg(risk) AS mean_score, avg(outcome) AS observed_share, avg((risk - outcome) ** 2) AS brier_score
FROM screened GROUP BY band_no
"""

ROC_CURVE = f"""
WITH {_SCREENED_CTE}, points AS (
    SELECT row_number() OVER falling AS point_no, risk AS threshold,
           (sum(sum(outcome)) OVER falling)::BIGINT AS true_positives,
           (sum(sum(1 - outcome)) OVER falling)::BIGINT AS false_positives
    FROM screened GROUP BY risk WINDOW falling AS (ORDER BY risk DESC)
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM points
"""

# Compute AUC from the rank sum of the positives (Mann-Whitney U), using the average rank for tied scores.
_AUC_AGGREGATES = """count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
    (sum(mean_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc"""

AUC_BY_SPECIALTY = f"""
WITH {_SCREENED_CTE}
SELECT 'all' AS group_kind, NULL::VARCHAR AS medical_specialty, {_AUC_AGGREGATES}
FROM (SELECT *, rank() OVER (ORDER BY risk) + (count(*) OVER (PARTITION BY risk) - 1) / 2 AS mean_rank FROM screened)
UNION ALL
SELECT 'specialty', medical_specialty, {_AUC_AGGREGATES}
FROM (
    SELECT *, rank() OVER (PARTITION BY medical_specialty ORDER BY risk)
              + (count(*) OVER (PARTITION BY medical_specialty, risk) - 1) / 2 AS mean_rank
    FROM screened
)
GROUP BY medical_specialty
"""
