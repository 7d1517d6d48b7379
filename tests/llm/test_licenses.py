"""Tests for licence scanning against brute-force rule matching and pairwise overlap resolution."""

import random
import re
import string
from collections import Counter

import pytest

from scorewright.llm.license_rules import RULES, Rule
from scorewright.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import get_executed_plan

# Synthetic licence notices and their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public\nLicense": ["lgpl"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "CC BY-NC-SA 4.0; images: CC BY 2.5": ["cc-by", "cc-by-nc-sa"],
    "Tous droits réservés": ["proprietary"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "This is not in the public domain": [],
    "Fahren mit Lizenz, mit licensé, permit license": [],
}
OVERLAPPING_RULES = [
    Rule("a", "a b", 0),
    Rule("b", "a b( c)+", 0),
    Rule("c", "b c", 0),
    Rule("d", "c d", 1),
    Rule("e", "c d", 1),
    Rule("f", "d a", 2),
    Rule("g", "b c d a a", 0),
]


def brute_force_matches(text, rules):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(WORD_PATTERN, lowered)
    normalized = " ".join(words)
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_no,
        )
        for rule_no, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(a, b):
        priority_diff = rules[a[2]].priority - rules[b[2]].priority
        if priority_diff:
            return priority_diff > 0 and a[0] <= b[1] and b[0] <= a[1]
        if a[:2] == b[:2]:
            return a[2] < b[2]
        return a[0] <= b[0] and b[1] <= a[1]

    resolved = (
        (*det, not any(suppresses(other, det) for other in detections))
        for det in detections
    )
    return len(words), tuple(sorted(resolved))


def assert_matches_brute_force(result, rows, rules):
    def get_detections(row):
        return tuple(
            (det.first, det.last, det.rule_no, det.stands) for det in row.detections
        )

    actual = Counter((row.doc_id, row.n_words, get_detections(row)) for row in result)
    assert actual == Counter(
        (doc_id, *brute_force_matches(text, rules)) for doc_id, text in rows
    )


def test_default_rules_handle_notices_and_edge_cases(spark):
    rows = [
        *enumerate(NOTICES),
        *edge_case_documents(3000),
        *[(50, " ".join(NOTICES) * 3)] * 2,
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    result = scanned_df.collect()
    assert_matches_brute_force(result, rows, RULES)
    labels = {row.doc_id: row.labels for row in result}
    assert [labels[doc_id] for doc_id in range(len(NOTICES))] == list(NOTICES.values())
    assert all((0 < row.score <= 1) == bool(row.labels) for row in result)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scanned_df))


def test_resolves_overlaps_by_priority_then_containment(spark):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcd", k=200))) for doc_id in range(40)]
    rows.append((40, "x " * 400_000 + "a b"))
    result = scan_licenses(
        create_documents_df(spark, rows), OVERLAPPING_RULES
    ).collect()
    assert_matches_brute_force(result, rows, OVERLAPPING_RULES)


def test_empty_table_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_keywords_include_only_required_words():
    rule = Rule("x", "(the )?free (open|libre) soft ?ware licen[sc]e v2 now")
    assert rule.keywords() == ["now", "v2"]
    assert len(RULES) > 200 and all(rule.keywords() for rule in RULES)
    with pytest.raises(ValueError, match="No keyword"):
        Rule("x", "mit license|apache license").keywords()
