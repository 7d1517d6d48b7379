"""Rule-based licence detection using only built-in DataFrame functions.

Each text is tokenised once. A rule runs only if the text contains all its keywords, so most texts
run no rules. Texts are never shuffled; only detections are, to resolve overlaps.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.frames import doc_id, raw_text, replicate_rows, valid_text
from scorewright.llm.license_rules import NO_LABEL, RULES, Rule

# After lower-casing A-Z, a word is a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_RULE_SCHEMA = "rule_no int, label string, priority int, confidence double"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    A detection holds its rule's number, label, priority and confidence, the zero-based indices of
    its ``first`` and ``last`` words, and a ``stands`` flag. The flag is false if the detection is
    suppressed: it overlaps one of higher priority or is contained in one of equal priority. For
    identical spans of equal priority, the earlier rule wins. ``labels`` holds the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is their highest confidence.

    A null or empty text has no words, no labels and score 0. Rows with a null or duplicate id each
    get their own result. Other columns are ignored, and empty input gives an empty result.
    """
    match_counts = (
        _match_rules(docs, rules)
        .groupBy(*_DOCUMENT_COLUMNS, "rule", "first", "last")
        .count()
    )
    fields = f"first, last, rule.*, {_overlap_filter_expr(sorted({rule.priority for rule in rules}))} AS stands"
    detection_expr = f"if(first IS NULL, null, struct({fields}))"
    retained_expr = (
        f"filter(detections, each -> each.stands AND each.label != '{NO_LABEL}')"
    )
    summaries = (
        match_counts.selectExpr(
            *_DOCUMENT_COLUMNS, "count", f"{detection_expr} AS detection"
        )
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(F.collect_list("detection")).alias("detections"),
            F.max("count").alias("copies"),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "detections",
            f"sort_array(array_distinct({retained_expr}.label)) AS labels",
            f"coalesce(array_max({retained_expr}.confidence), 0D) AS score",
            "copies",
        )
    )
    return replicate_rows(summaries, "copies")


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or one row with null match fields if a text has no matches."""
    rule_entries = [
        {
            "rule": {"rule_no": rule_no, **rule._asdict()},
            "keywords": rule.keywords(),
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for rule_no, rule in enumerate(rules)
    ]
    schema = f"array<struct<rule struct<{_RULE_SCHEMA}>, keywords array<string>, regex string>>"
    keywords = sorted(
        {keyword for entry in rule_entries for keyword in entry["keywords"]}
    )
    lowercase_text = F.translate(
        valid_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    candidate_rules = F.filter(
        F.from_json(F.lit(json.dumps(rule_entries)), schema),
        lambda entry: F.forall(
            entry["keywords"], lambda word: F.array_contains("present", word)
        ),
    )

    # Words never contain angle brackets, so brackets can mark the first and last word of a match.
    def positions_expr(condition: str) -> str:
        return f"array_compact(transform(marked, (word, at) -> if({condition}, bigint(at), null)))"

    starts = positions_expr("startswith(word, '<')")
    ends = positions_expr("endswith(word, '>')")
    spans = f"arrays_zip({starts}, {ends})"
    return (
        docs.select(
            doc_id(),
            F.xxhash64(raw_text()).alias("text_hash"),
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "present",
            F.array_intersect("words", F.split(F.lit(" ".join(keywords)), " ")),
        )
        .withColumn("gated", F.when(F.size("present") > 0, candidate_rules))
        .withColumn("line", F.expr("if(size(gated) > 0, array_join(words, ' '), null)"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            "line",
            "inline_outer(filter(gated, entry -> regexp_like(line, entry.regex)))",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "rule",
            "split(regexp_replace(line, regex, '<$0>'), ' ') AS marked",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS, "rule", f"inline_outer({spans}) AS (first, last)"
        )
    )


def _overlap_filter_expr(priorities: Sequence[int]) -> str:
    """Build a SQL predicate for unsuppressed detections from the running min/max of span bounds."""
    partition_by = f"PARTITION BY {', '.join(_DOCUMENT_COLUMNS)}"
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    forward_window = f"OVER ({partition_by} ORDER BY first, last DESC, rule.rule_no {preceding_rows})"
    backward_window = f"OVER ({partition_by} ORDER BY first DESC, last, rule.rule_no DESC {preceding_rows})"
    suppression_conditions = (
        f"""rule.priority = {priority} AND (
            max(if(rule.priority = {priority}, last, null)) {forward_window} >= last
            OR max(if(rule.priority > {priority}, last, null)) {forward_window} >= first
            OR min(if(rule.priority > {priority}, first, null)) {backward_window} <= last)"""
        for priority in priorities
    )
    return f"NOT coalesce({' OR '.join(['false', *suppression_conditions])}, false)"
