"""DuckDB reference SQL for the class distribution queries."""

CLASS_DISTRIBUTION = """
SELECT dataset, label_class, n, n / sum(n) OVER (PARTITION BY dataset) AS share
FROM (SELECT dataset, CASE WHEN isfinite(label) THEN trunc(label) + 0 END AS label_class,
             count(*) AS n
      FROM labelled_points GROUP BY ALL)
"""

DOWNSAMPLING_RATES = """
SELECT dataset, n_pos, n_neg, n_pos / nullif(n_neg - n_pos, 0) AS fraction,
       coalesce(fraction BETWEEN 0 AND 1, false) AS usable,
       CASE WHEN usable THEN n_neg * fraction ELSE n_neg END AS expected_neg
FROM (SELECT dataset, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg
      FROM labelled_points GROUP BY dataset)
"""
