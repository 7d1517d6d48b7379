"""DuckDB reference SQL for the prediction queries."""

from scorewright.plans.inputs_sql import VALID_PREDICTIONS

ERRORS_BY_RUN = """
SELECT run_id, count(*) FILTER (usable) AS n_judged, count(*) - n_judged AS n_unjudged,
       count(*) FILTER (usable AND label <> prediction) AS n_wrong,
       n_wrong / nullif(n_judged, 0) AS error_rate,
       (n_judged - n_wrong) / nullif(n_judged, 0) AS accuracy
FROM (SELECT *, isfinite(label) AND isfinite(prediction) AS usable FROM prediction_log)
GROUP BY run_id
"""

MISCLASSIFIED_PREDICTIONS = f"""
SELECT run_id, case_id, prediction, label FROM {VALID_PREDICTIONS} WHERE label <> prediction
"""

CONFUSION_BY_RUN = f"""
SELECT run_id, label, prediction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share_of_label
FROM {VALID_PREDICTIONS} GROUP BY run_id, label, prediction
"""
