"""DuckDB reference SQL for the scoring queries."""

from scorewright.plans.inputs_sql import (
    COMPLETE_POINTS,
    NUMERIC_EXAMPLES,
    VALID_MODELS,
    dense_examples,
    logistic_scores,
    parsed_sparse,
)


def _network_predictions_sql(
    table: str, n_inputs: int, n_classes: int, model_filter: str = "true"
) -> str:
    """Build forward-pass SQL for valid networks matching ``model_filter``, recursing per layer."""
    probability_exprs = ", ".join(
        f"odds[{i + 1}] / list_sum(odds) AS p{i}" for i in range(n_classes)
    )
    return f"""
WITH RECURSIVE forward AS (
    SELECT model_name, line_id, label, layers, weights, features AS signal, features AS sums
    FROM {dense_examples(table, n_inputs)}, {VALID_MODELS}
    WHERE kind = 'network' AND layers[1] = {n_inputs} AND layers[-1] = {n_classes} AND {model_filter}
      AND len(list_filter(layers, lambda size: size > 0)) = len(layers)
      AND len(weights) = list_sum(list_transform(layers[2:], lambda b, i: (layers[i] + 1.0) * b))
    UNION ALL
    SELECT model_name, line_id, label, layers[2:], weights[(layers[1] + 1) * layers[2] + 1:],
           list_transform(next_sums, lambda z: 1 / (1 + exp(-z))), next_sums
    FROM (SELECT *, list_transform(range(1, layers[2] + 1), lambda j:
                        weights[layers[1] * layers[2] + j] + list_sum(list_transform(signal,
                            lambda x, i: x * weights[(i - 1) * layers[2] + j]))) AS next_sums
          FROM forward WHERE len(layers) > 1))
SELECT model_name, line_id, label, {probability_exprs},
       (list_position(odds, list_max(odds)) - 1)::DOUBLE AS prediction
FROM (SELECT *, list_transform(sums, lambda z: exp(z - list_max(sums))) AS odds
      FROM forward WHERE len(layers) = 1)
"""


def _model_quality_sql(scores_sql: str, rank_col: str) -> str:
    """Build SQL for error metrics and ROC AUC, deriving AUC from the positives' mean rank."""
    return f"""
SELECT model_name, count(*) AS n_examples,
       count(*) FILTER ((score > coalesce(cutoff, 0.5)) <> (label = 1)) AS n_wrong,
       n_wrong / n_examples AS error_rate,
       CASE WHEN min(label) = max(label) THEN max(label)
            ELSE (sum(label * mid_rank) / sum(label) - (sum(label) + 1) / 2) / sum(1 - label)
       END AS area_under_roc
FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY {rank_col})
                + (count(*) OVER (PARTITION BY model_name, {rank_col}) - 1) / 2 AS mid_rank
      FROM {scores_sql} WHERE label IN (0, 1))
GROUP BY model_name
"""


_WIDE_SCORES = f"""(
WITH good AS (SELECT * FROM {parsed_sparse("wide_lines")} WHERE status = 'good'),
     models AS (SELECT * FROM {VALID_MODELS} WHERE kind = 'wide'),
     margins AS (
         SELECT model_name, line_id, sum(amount * weight ORDER BY feature_index) AS margin,
                count(*) AS n_known
         FROM (SELECT line_id, unnest(indices) AS feature_index, unnest(amounts) AS amount
               FROM good)
         JOIN (SELECT model_name, generate_subscripts(weights, 1) AS feature_index,
                      unnest(weights) AS weight FROM models) USING (feature_index)
         GROUP BY ALL)
SELECT model_name, line_id, label, cutoff, coalesce(margin, 0) AS total,
       1 / (1 + exp(-total)) AS score, n_entries - coalesce(n_known, 0) AS n_unknown
FROM (SELECT model_name, cutoff, line_id, label, len(indices) AS n_entries FROM good, models)
LEFT JOIN margins USING (model_name, line_id)
)"""

POINT_SCORES = f"""
SELECT model_name, point_id, score, (score > cutoff)::DOUBLE AS prediction
FROM {logistic_scores(COMPLETE_POINTS)}
"""

WIDE_SCORES = f"SELECT model_name, line_id, score, n_unknown FROM {_WIDE_SCORES}"

TWO_CLASS_PREDICTIONS = _network_predictions_sql(
    "two_class_lines", 5, 2, "layers = [5, 20, 20, 2]"
)

THREE_CLASS_PREDICTIONS = _network_predictions_sql(
    "three_class_lines", 4, 3, "layers = [4, 5, 4, 3]"
)

MODEL_QUALITY = _model_quality_sql(logistic_scores(COMPLETE_POINTS), "score")

WIDE_MODEL_QUALITY = _model_quality_sql(_WIDE_SCORES, "total")

NETWORK_ACCURACY = f"""
SELECT model_name, count(*) AS n_examples, count(*) FILTER (prediction = label) AS n_correct,
       n_correct / n_examples AS accuracy
FROM (SELECT * FROM ({_network_predictions_sql("two_class_lines", 5, 2)}) WHERE label IN (0, 1)
      UNION ALL BY NAME
      SELECT * FROM ({_network_predictions_sql("three_class_lines", 4, 3)}) WHERE label IN (0, 1, 2))
GROUP BY model_name
"""

ERRORS_BY_FILE = f"""
SELECT model_name, path, count(*) AS n_examples,
       count(*) FILTER ((score > coalesce(cutoff, 0.5)) <> (label = 1)) AS n_wrong,
       n_wrong / n_examples AS error_rate
FROM {logistic_scores(NUMERIC_EXAMPLES)} GROUP BY model_name, path
"""
