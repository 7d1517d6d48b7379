"""DuckDB reference SQL for the parsing and validation queries."""

from scorewright.plans import inputs_sql
from scorewright.plans.inputs_sql import dense_examples, parsed_sparse

NUMERIC_EXAMPLES = (
    f"SELECT line_id, label, f0, f1, f2, f3, f4 FROM {inputs_sql.NUMERIC_EXAMPLES}"
)

RATING_EXAMPLES = (
    f"SELECT line_id, label, f0, f1, f2, f3, f4, f5 FROM {inputs_sql.RATING_EXAMPLES}"
)

WIDE_ENTRIES = f"""
WITH good AS (SELECT * FROM {parsed_sparse("wide_lines")} WHERE status = 'good')
SELECT line_id,
       unnest(CASE WHEN indices = [] THEN [NULL] ELSE indices END) AS feature_index,
       unnest(amounts) AS feature_value, label,
       (SELECT coalesce(max(list_max(indices)), 0) FROM good) AS width
FROM good
"""

FIXED_WIDTH_EXAMPLES = f"""
SELECT line_id, label, trunc(label) + 0 AS label_class, features[1] AS f0, features[2] AS f1,
       features[3] AS f2, features[4] AS f3, features[5] AS f4
FROM {dense_examples("imbalanced_lines", 5)}
"""

FIRST_RATINGS = f"""
SELECT (row_number() OVER (ORDER BY path, line_no))::INT AS place,
       line_id, label, f0, f1, f2, f3, f4, f5
FROM {inputs_sql.RATING_EXAMPLES} QUALIFY place <= 10
"""

BAD_NUMERIC_LINES = f"""
SELECT line_id, path, line_no, reason FROM {inputs_sql.PARSED_NUMERIC} WHERE reason IS NOT NULL
"""

_ALL_SPARSE_LINES = f"""(
SELECT 'imbalanced_lines' AS source, * FROM {parsed_sparse("imbalanced_lines", 5)}
UNION ALL SELECT 'two_class_lines', * FROM {parsed_sparse("two_class_lines", 5)}
UNION ALL SELECT 'three_class_lines', * FROM {parsed_sparse("three_class_lines", 4)}
UNION ALL SELECT 'wide_lines', * FROM {parsed_sparse("wide_lines")}
)"""

SPARSE_FILE_REPORT = f"""
SELECT source, path,
       count(*) FILTER (status = 'good') AS n_good,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status NOT IN ('good', 'skipped')) AS n_bad,
       min(line_no) FILTER (status NOT IN ('good', 'skipped')) AS first_bad_line,
       coalesce(max(list_max(indices)) FILTER (status = 'good'), 0) AS max_index
FROM {_ALL_SPARSE_LINES} GROUP BY source, path
"""

BAD_SPARSE_LINES = f"""
SELECT source, line_id, path, line_no, status AS reason
FROM {_ALL_SPARSE_LINES} WHERE status NOT IN ('good', 'skipped')
"""

UNKNOWN_TOKENS = f"""
SELECT field_no::INT AS field_no, token, count(*) AS n
FROM (SELECT unnest(range(7)) AS field_no, unnest(fields[1:7]) AS token
      FROM {inputs_sql.RATING_EXAMPLES})
WHERE token NOT IN ('P', 'A', 'N', 'NB', 'B') GROUP BY ALL
"""

FILE_SIZES = """
SELECT path, count(*) AS n_lines, count(*) FILTER (line_text = '') AS n_empty,
       sum(length(line_text))::BIGINT AS n_chars
FROM numeric_lines GROUP BY path
"""

_IS_SELECTED = "regexp_full_match(path, '[^/]*/([5-9]|1[0-5])_[6-7][^/]*_[2-4][^/]*')"

SELECTED_LINES = f"SELECT path, line_text FROM numeric_lines WHERE {_IS_SELECTED}"

SELECTION_BY_FOLDER = f"""
SELECT level || '/{{[5-9],1[0-5]}}_[6-7]*_[2-4]*' AS pattern, folder,
       count(DISTINCT path) AS n_files, count(DISTINCT path) FILTER (selected) AS n_selected,
       count(*) FILTER (selected) AS n_lines,
       count(reason) FILTER (selected) AS n_bad,
       count(*) FILTER (selected AND reason IS NULL AND label = 1) AS n_pos,
       count(*) FILTER (selected AND reason IS NULL AND label = 0) AS n_neg
FROM (SELECT *, split_part(path, '/', 1) AS folder, {_IS_SELECTED} AS selected,
             try_cast(fields[6] AS DOUBLE) AS label
      FROM {inputs_sql.PARSED_NUMERIC} WHERE len(string_split(path, '/')) = 2)
JOIN (VALUES ('*'), ('data1')) AS levels(level) ON level IN ('*', folder)
GROUP BY ALL
"""


def _network_compatibility_sql(table: str, n_inputs: int, n_classes: int) -> str:
    return f"""
SELECT '{table}' AS source, path, n_good, file_width, max(file_width) OVER () AS source_width,
       ['too_narrow', 'equal', 'too_wide'][sign(file_width - {n_inputs}) + 2] AS width_check,
       n_too_wide, n_bad_label
FROM (SELECT path, count(*) FILTER (status = 'good') AS n_good,
             coalesce(max(list_max(indices)) FILTER (status = 'good'), 0) AS file_width,
             count(*) FILTER (status = 'good' AND list_max(indices) > {n_inputs}) AS n_too_wide,
             count(*) FILTER (status = 'good' AND label NOT IN {tuple(range(n_classes))})
                 AS n_bad_label
      FROM {parsed_sparse(table)} GROUP BY path)
"""


NETWORK_COMPATIBILITY_REPORT = f"""
{_network_compatibility_sql("two_class_lines", 5, 2)}
UNION ALL {_network_compatibility_sql("imbalanced_lines", 5, 2)}
UNION ALL {_network_compatibility_sql("three_class_lines", 4, 3)}
"""
