"""DuckDB reference SQL for the exact curve queries, using standard window functions."""


def _sweep_sql(cohort_expr: str) -> str:
    return f"""(
SELECT *, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(n_pos, 0), 0) AS recall, coalesce(fp / nullif(n_neg, 0), 0) AS fpr
FROM (SELECT *, row_number() OVER falling AS place,
             (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
             (sum(pos) OVER whole)::BIGINT AS n_pos, (sum(neg) OVER whole)::BIGINT AS n_neg
      FROM (SELECT {cohort_expr} AS cohort, score AS threshold,
                   count(*) FILTER (label > 0.5) AS pos, count(*) FILTER (label <= 0.5) AS neg
            FROM case_scores WHERE isfinite(score) AND isfinite(label) GROUP BY 1, 2)
      WINDOW whole AS (PARTITION BY cohort),
             falling AS (PARTITION BY cohort ORDER BY threshold DESC))
)"""


def _areas_sql(sweep: str) -> str:
    return f"""(
SELECT cohort, n_pos, n_neg,
       CASE WHEN n_neg = 0 THEN 1
            ELSE sum((fpr - last_fpr) * (recall + last_recall) / 2) END AS area_under_roc,
       sum((recall - last_recall) * (precision + last_precision) / 2) AS area_under_pr
FROM (SELECT *, lag(fpr, 1, 0) OVER along AS last_fpr, lag(recall, 1, 0) OVER along AS last_recall,
             coalesce(lag(precision) OVER along, precision) AS last_precision
      FROM {sweep} WINDOW along AS (PARTITION BY cohort ORDER BY place))
GROUP BY cohort, n_pos, n_neg
)"""


_POOLED_SWEEP = _sweep_sql("'all'")
_COHORT_SWEEP = _sweep_sql("cohort")
_CLASS_COUNTS = "coalesce(max(n_pos), 0) AS n_pos, coalesce(max(n_neg), 0) AS n_neg"

CONFUSION_BY_THRESHOLD = f"""
SELECT threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn FROM {_POOLED_SWEEP}
"""

THRESHOLDS = f"SELECT threshold, place, pos + neg AS n FROM {_POOLED_SWEEP}"

ROC_CURVE = f"""
SELECT place AS point_no, fpr, recall AS tpr FROM {_POOLED_SWEEP}
UNION ALL SELECT 0, 0, 0
UNION ALL SELECT count(*) + 1, 1, 1 FROM {_POOLED_SWEEP}
"""

PR_CURVE = f"""
SELECT place AS point_no, recall, precision FROM {_POOLED_SWEEP}
UNION ALL SELECT 0, 0, precision FROM {_POOLED_SWEEP} WHERE place = 1
"""

AREA_UNDER_ROC = f"""
SELECT {_CLASS_COUNTS}, max(area_under_roc) AS area_under_roc FROM {_areas_sql(_POOLED_SWEEP)}
"""

AREA_UNDER_PR = f"SELECT {_CLASS_COUNTS}, max(area_under_pr) AS area_under_pr FROM {_areas_sql(_POOLED_SWEEP)}"

PRECISION_BY_THRESHOLD = f"SELECT threshold, precision FROM {_POOLED_SWEEP}"

RECALL_BY_THRESHOLD = f"SELECT threshold, recall FROM {_POOLED_SWEEP}"

FPR_BY_THRESHOLD = f"SELECT threshold, fpr FROM {_POOLED_SWEEP}"

F1_BY_THRESHOLD = f"""
SELECT threshold,
       CASE WHEN tp = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM {_POOLED_SWEEP}
"""

F_HALF_BY_THRESHOLD = f"""
SELECT threshold,
       CASE WHEN tp = 0 THEN 0
            ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f_beta
FROM {_POOLED_SWEEP}
"""

ROC_CURVE_BY_COHORT = f"""
SELECT cohort, place AS point_no, fpr, recall AS tpr FROM {_COHORT_SWEEP}
UNION ALL SELECT cohort, 0, 0, 0 FROM {_COHORT_SWEEP} GROUP BY cohort
UNION ALL SELECT cohort, count(*) + 1, 1, 1 FROM {_COHORT_SWEEP} GROUP BY cohort
"""

AREAS_BY_COHORT = f"SELECT * FROM {_areas_sql(_COHORT_SWEEP)}"

BEST_THRESHOLD_BY_COHORT = f"""
SELECT cohort, threshold, 2 * tp / (tp + fp + n_pos) AS f1, precision, recall
FROM {_COHORT_SWEEP}
QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY f1 DESC, threshold DESC) = 1
"""
