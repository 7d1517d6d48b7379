"""DuckDB reference SQL for the document word counts."""

from scorewright.plans.inputs_sql import WORDS

WORD_COUNTS = rf"""
SELECT word, count(*) AS n
FROM (SELECT unnest({WORDS}) AS word
      FROM (SELECT unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS line_text
            FROM (SELECT regexp_split_to_array(text, '\r\n|\r|\n') AS pieces
                  FROM documents WHERE text <> '')))
GROUP BY word
"""
