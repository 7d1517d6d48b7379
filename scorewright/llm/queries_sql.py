"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

BASE_LICENSE_POSITIONS_SQL = r"""
SELECT doc_id, len(words) AS n_words, len(places) AS n_base,
       places[1] - 1 AS first_word, places[-1] - 1 AS last_word,
       array_to_string(list_sort(list_distinct(found)), ',') AS base_labels
FROM (SELECT *, list_filter(range(1, len(found) + 1), lambda i: found[i] IS NOT NULL) AS places
      FROM (SELECT *, list_transform(words, lambda word, i: CASE
                WHEN word = 'mit' AND words[i + 1] = 'license' THEN 'mit'
                WHEN word = 'apache' AND words[i + 1] = 'license' THEN 'apache'
                WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license'
                    THEN 'gpl' END) AS found
            FROM (SELECT doc_id, regexp_extract_all(
                      translate(coalesce(text, ''),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
                  FROM documents)))
"""
