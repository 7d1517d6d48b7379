"""Fuzz the parsers against pure-Python references using thousands of randomly corrupted lines.

All lines are synthetic test data.
"""

import math
import random
import re

import pytest

from scorewright.model import feature_names
from scorewright.sources.numeric import parse_numeric
from scorewright.sources.ratings import parse_ratings
from scorewright.sources.screening import is_valid_line
from scorewright.sources.sparse import parse_fixed_width
from tests.support import make_lines_df

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
CORRUPTION_FRAGMENTS = [
    *"0129+-.eE,,:  \t#PANBdf$\\'\x00\x0b\x0c\x1f\x85\xa0\u2028",
    "",
    "",
    "e999",
    "NaN",
]


def generate_corrupted_lines(line, count=4000):
    rng = random.Random(line)
    for _ in range(count):
        fragments = list(line)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(fragments) + 1)
            fragments[index : index + rng.randrange(2)] = [
                rng.choice(CORRUPTION_FRAGMENTS)
            ]
        yield "".join(fragments)


def parse_float(text):
    if not NUMBER_PATTERN.fullmatch(text) or not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


def parse_int(text, allowed):
    if not INTEGER_PATTERN.fullmatch(text) or int(text) not in allowed:
        raise ValueError(text)
    return int(text)


def numeric_example(line):
    first, second, third, label, *_ = line.rstrip(",").split(",")
    return parse_int(label, (0, 1)), *(
        parse_float(field.strip(" \t")) for field in (third, second, first)
    )


def rating_example(line):
    codes = {"P": 3, "A": 2, "N": 1, "NB": 1}
    first, second, third, label, *_ = (
        codes.get(field, 0) for field in line.rstrip(",").split(",")
    )
    return parse_int(str(label), (0, 1)), first, second, third


def sparse_example(line):
    label, *entries = re.split(" +", line.strip(" \t"))
    example, index = [parse_float(label), 0, 0, 0], 0
    for entry in entries:
        index_text, value = entry.split(":")
        index = parse_int(index_text, range(index + 1, 4))
        example[index] = parse_float(value)
    return tuple(example)


@pytest.mark.parametrize(
    ("parse", "by_hand", "line"),
    [
        (parse_numeric, numeric_example, "1.5, -2,3e1,0"),
        (parse_ratings, rating_example, "P,A,N,NB"),
        (parse_fixed_width, sparse_example, "1 1:.5 3:-2e1"),
    ],
    ids=["numeric", "ratings", "sparse"],
)
def test_parser_matches_reference_on_corrupted_lines(spark, parse, by_hand, line):
    def try_reference_parse(text):
        try:
            return by_hand(text)
        except ValueError:
            return None

    texts = set(generate_corrupted_lines(line))
    valid_df = parse(make_lines_df(spark, texts), 3).filter(is_valid_line())
    rows = valid_df.select("line_text", "label", *feature_names(3)).collect()
    examples_by_text = {row.line_text: row[1:] for row in rows}

    assert 50 < len(examples_by_text) < len(texts) - 50
    for text in texts:
        assert examples_by_text.get(text) == try_reference_parse(text), text
