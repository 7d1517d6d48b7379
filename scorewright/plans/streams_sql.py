"""DuckDB reference SQL for the streaming jobs, evaluated over the complete input tables."""

from scorewright.plans.inputs_sql import (
    VALID_PREDICTIONS,
    NUMERIC_EXAMPLES,
    WORDS,
    logistic_scores,
)

_NEW_LINES = """(
SELECT *, time_bucket(INTERVAL 2 SECONDS, arrived_at) AS batch_start
FROM inbox_lines WHERE modified_at >= TIMESTAMP '2025-03-03 08:00:00'
)"""

NEW_LINES = f"SELECT path, line_text FROM {_NEW_LINES}"

WORDS_BY_BATCH = f"""
SELECT batch_start, word, count(*) AS n
FROM (SELECT batch_start, unnest({WORDS}) AS word FROM {_NEW_LINES}) GROUP BY ALL
"""

BATCH_SIZES = f"""
SELECT batch_start, count(DISTINCT path) AS n_files, count(*) AS n_lines,
       sum(len({WORDS}))::BIGINT AS n_words,
       len(list_distinct(flatten(list({WORDS})))) AS n_distinct_words
FROM {_NEW_LINES} GROUP BY batch_start
"""

TOP_WORDS_BY_BATCH = f"""
SELECT batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INT AS place, word, n
FROM ({WORDS_BY_BATCH}) QUALIFY place <= 10
"""

WORD_TOTALS = f"""
SELECT word, sum(n)::BIGINT AS n, max(batch_start) AS last_batch
FROM ({WORDS_BY_BATCH}) GROUP BY word
"""

SCORED_LINES = f"""
SELECT model_name, line_id, label, score, (score > cutoff)::DOUBLE AS prediction
FROM {logistic_scores(NUMERIC_EXAMPLES)}
"""

ERRORS_BY_HOUR = f"""
SELECT run_id, date_trunc('hour', predicted_at) AS hour_start, count(*) AS n_judged,
       count(*) FILTER (label <> prediction) AS n_wrong, n_wrong / n_judged AS error_rate
FROM {VALID_PREDICTIONS} WHERE predicted_at IS NOT NULL GROUP BY run_id, hour_start
"""
