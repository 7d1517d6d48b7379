"""DuckDB subqueries for parsing, validation and scoring, shared by the other SQL modules.

Unlike the Spark parsers, these parse token by token, so the implementations cross-check each other.
"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
PADDING = "' ' || chr(9)"
FIELDS = "string_split(rtrim(line_text, ','), ',')"

WORDS = """
CASE WHEN regexp_full_match(line_text, ' +') THEN []::VARCHAR[]
     ELSE string_split(rtrim(line_text, ' '), ' ') END
"""

PARSED_NUMERIC = f"""(
SELECT *,
       CASE WHEN len(fields) < 6 THEN 'too_few_fields'
            WHEN len(list_filter(numbers, lambda x: isfinite(x))) < 5 THEN 'bad_feature'
            WHEN NOT regexp_full_match(fields[6], '{INTEGER_PATTERN}') THEN 'bad_label'
            WHEN NOT coalesce(try_cast(fields[6] AS DOUBLE) IN (0, 1), false) THEN 'unknown_class'
       END AS reason
FROM (SELECT *,
             list_transform(fields[1:5], lambda x:
                 CASE WHEN regexp_full_match(trim(x, {PADDING}), '{NUMBER_PATTERN}')
                      THEN try_cast(trim(x, {PADDING}) AS DOUBLE) END) AS numbers
      FROM (SELECT *, {FIELDS} AS fields FROM numeric_lines))
)"""

NUMERIC_EXAMPLES = f"""(
SELECT line_id, path, abs(try_cast(fields[6] AS DOUBLE)) AS label,
       numbers[5] AS f0, numbers[4] AS f1, numbers[3] AS f2, numbers[2] AS f3, numbers[1] AS f4
FROM {PARSED_NUMERIC} WHERE reason IS NULL
)"""

RATING_EXAMPLES = f"""(
SELECT *, codes[7] AS label, codes[1] AS f0, codes[2] AS f1, codes[3] AS f2,
       codes[4] AS f3, codes[5] AS f4, codes[6] AS f5
FROM (SELECT *,
             list_transform(fields, lambda x:
                 CASE x WHEN 'P' THEN 3 WHEN 'A' THEN 2 WHEN 'N' THEN 1 WHEN 'NB' THEN 1
                        ELSE 0 END::DOUBLE) AS codes
      FROM (SELECT *, {FIELDS} AS fields FROM rating_lines))
WHERE len(fields) >= 7 AND codes[7] <= 1
)"""

COMPLETE_POINTS = """(
SELECT * FROM labelled_points
WHERE isfinite(f0) AND isfinite(f1) AND isfinite(f2) AND isfinite(f3) AND isfinite(f4)
)"""

VALID_PREDICTIONS = (
    "(SELECT * FROM prediction_log WHERE isfinite(label) AND isfinite(prediction))"
)

VALID_MODELS = """(
SELECT model_name, kind, layers, weights, CASE WHEN isfinite(threshold) THEN threshold END AS cutoff
FROM saved_models
WHERE len(weights) > 0 AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights)
)"""


def parsed_sparse(table: str, width: int = 2**31 - 1) -> str:
    """Build SQL to parse sparse lines into ``status``, ``label``, ``indices`` and ``amounts``."""
    return f"""(
SELECT *,
       CASE WHEN body = '' OR starts_with(body, '#') THEN 'skipped'
            WHEN NOT regexp_full_match(tokens[1], '{NUMBER_PATTERN}')
                 OR len(list_filter(tokens[2:], lambda t:
                        NOT regexp_full_match(t, '{INTEGER_PATTERN}:{NUMBER_PATTERN}'))) > 0 THEN 'malformed'
            WHEN len(list_filter(indices, lambda i: i BETWEEN 1 AND {width})) < len(indices)
                 THEN 'index_out_of_range'
            WHEN indices <> list_sort(list_distinct(indices)) THEN 'unordered_indices'
            WHEN len(list_filter([label] || amounts, lambda x: isfinite(x))) <= len(amounts)
                 THEN 'not_finite'
            ELSE 'good' END AS status
FROM (SELECT *, try_cast(tokens[1] AS DOUBLE) AS label,
             [try_cast(split_part(t, ':', 1) AS INT) FOR t IN tokens[2:]] AS indices,
             [try_cast(split_part(t, ':', 2) AS DOUBLE) FOR t IN tokens[2:]] AS amounts
      FROM (SELECT *, regexp_split_to_array(body, ' +') AS tokens
            FROM (SELECT *, trim(line_text, {PADDING}) AS body FROM {table})))
)"""


def dense_examples(table: str, width: int) -> str:
    """Build SQL to select a sparse table's valid lines with a dense ``features`` list."""
    return f"""(
SELECT line_id, label,
       list_transform(range(1, {width + 1}), lambda i:
           coalesce(amounts[list_position(indices, i)], 0)) AS features
FROM {parsed_sparse(table, width)} WHERE status = 'good'
)"""


def logistic_scores(examples: str) -> str:
    """Build SQL to add ``score`` and ``cutoff`` for every valid five-feature logistic model."""
    return f"""(
SELECT e.*, model_name, cutoff,
       1 / (1 + exp(-(weights[1] * f0 + weights[2] * f1 + weights[3] * f2
                      + weights[4] * f3 + weights[5] * f4))) AS score
FROM {examples} e, {VALID_MODELS} WHERE kind = 'logistic' AND len(weights) = 5
)"""
