"""Small versions of the standard tables, populated with edge-case rows.

All data is synthetic, including the deliberately corrupted lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scorewright.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

PATHS = [
    "data1/5_6a_2b",
    "data2/12_70_40",
    "data1/16_6_2",
    "5_6_2",
    "data1/old/5_6_2",
    "data3/7_7_4/inside.txt",
    "with space/9_6 +%20_3\u00e9.txt",
    "_under/.dot[1]{a,b}:x=1.gz",
    "\U0001f600.txt",
    "\uff21.txt",
]

NUMERIC_LINES = [
    "1,2,3,4,5,1,extra",
    " 1 ,\t2,+3.,.4,5e-1,0,,",
    "0,0,-0,0.0,0e9,01",
    "1,2,3,4,5,+1",
    "5,4,3,2,1,-0",
    "1e-320,1e150,-1e-7,123456789012345678901234567890,0.1,000",
    "",
    ",,,,,,",
    ",,,,,,x",
    "1,2,3,4,5",
    "1,2,3,4,5,,,",
    "1,2,3,4,5,,1",
    "x0,x1,x2,x3,x4,label",
    "1;2;3;4;5;1",
    *(f"1,2,{value},4,5,1" for value in ("NaN", "inf", "1e999", "-1e999")),
    *(f"1,2,{value},4,5,1" for value in ("1d", "2f", "0x1p3", ".")),
    *(f"1,2,{value},4,5,1" for value in ("", '"3"', "1 2", "1e", "1_0")),
    *(f"1,2,{value},4,5,1" for value in ("\u22121", "\u0663", "\xa03")),
    *(f"1,2,3,4,5,{label}" for label in ("1.0", " 1", "1 ", "1\u2028", "1\x85")),
    *(f"1,2,3,4,5,{label}" for label in ("2", "-1", "9" * 400)),
]

RATING_LINES = [
    "P,A,N,N,A,P,NB",
    "P,A,N,N,A,P,B,extra",
    "p, P,\u0420,?,,NB,N",
    "risk,management,flexibility,credit,competition,operations,class",
    "P,A,N,N,A,P,,x",
    "P,A,N,N,A,P,,,",
    "P,A,N,N,A,P,A",
    "P,A,N,N,A,P,P",
    "P,A,N",
    "",
]

SPARSE_LINES = [
    "1",
    "-0.0 1:0 3:2.5e-2",
    " \t+0  +1:1   002:-.5 \t",
    *(
        f"{label} 1:0.5 4:-1"
        for label in ("1.7", "0.3", "-0.5", "-1", "2", "1e300", "1e0")
    ),
    "0 5:1",
    "1 6:1",
    "0 2:1 2147483647:0.5",
    "1 " + " ".join(f"{index}:0.01" for index in range(1, 6000)),
    "",
    " \t ",
    "  # a remark",
    *(
        f"1 {entries}"
        for entries in ("0:1", "-1:1", "2147483648:1", "1:NaN", "1:1e999")
    ),
    *(f"1 {entries}" for entries in ("2:1 1:1", "1:1 1:1", "2:1 0:1")),
    *(f"1 {entries}" for entries in ("1:", ":1", "1=1", "1:1:1", "1.0:1", "1:1d")),
    "1 " + "9" * 400 + ":1",
    "1 1:1 # redo",
    "1 1:1 ",
    "1 1:1\u2028",
    "1\t1:1",
    "1,,,,,",
    "? 1:1",
    "1e999 1:1",
    "1:1",
]

TEXT_LINES = [
    "a b a",
    "",
    "   ",
    " a  b ",
    "a\tb",
    "A a\xa0b",
    "\u00e9 e\u0301",
    "\U0001f600 \uff21",
    "x" * 5000,
]

DOCUMENTS = [None, "", "\n", "a\r\nb\rc\n\r", "a \n\n", "a b"]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write every standard table with edge-case rows and return the directory path."""
    rng = random.Random(5)
    rows_by_table = {
        "numeric_lines": _lines(
            NUMERIC_LINES * 2 + [_make_numeric_line(rng) for _ in range(300)]
        ),
        "rating_lines": _lines(
            RATING_LINES * 2 + [_make_rating_line(rng) for _ in range(40)]
        ),
        "imbalanced_lines": _make_sparse_lines(rng, width=5, labels="00001"),
        "two_class_lines": _make_sparse_lines(rng, width=5, labels="01"),
        "three_class_lines": _make_sparse_lines(rng, width=4, labels="012"),
        "wide_lines": _make_sparse_lines(rng, width=30, labels="01"),
        "inbox_lines": _make_inbox_rows(rng),
        "labelled_points": _points(rng),
        "case_scores": _scores(rng),
        "prediction_log": _make_prediction_rows(),
        "saved_models": _models(rng),
        "documents": list(enumerate(DOCUMENTS + TEXT_LINES)),
    }
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", SCHEMAS[name], rows_by_table[name])
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write every standard table with no rows and return the directory path."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file with the given DDL schema."""
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(fields, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def _lines(texts: list[str]) -> list[tuple]:
    n_files = len(PATHS)
    return [
        (i, PATHS[i % n_files], i // n_files + 1, text) for i, text in enumerate(texts)
    ]


def _make_numeric_line(rng: random.Random) -> str:
    return ",".join(f"{rng.gauss(0, 1):.3f}" for _ in range(5)) + "," + rng.choice("01")


def _make_rating_line(rng: random.Random) -> str:
    return ",".join([*rng.choices("PAN", k=6), rng.choice(["B", "NB"])])


def _make_sparse_lines(rng: random.Random, width: int, labels: str) -> list[tuple]:
    def make_line() -> str:
        indices = sorted(rng.sample(range(1, width + 1), 3))
        entries = (f"{index}:{rng.gauss(0, 1):.2f}" for index in indices)
        return " ".join([rng.choice(labels), *entries])

    return _lines(SPARSE_LINES * 2 + [make_line() for _ in range(150)])


def _make_inbox_rows(rng: random.Random) -> list[tuple]:
    start = datetime(2025, 3, 3, 8)
    # Each file is (write time, arrival time, lines), with times in seconds relative to start.
    files = [
        (-1e-6, 1, ["too old"]),
        (0, 0, TEXT_LINES),
        (1, 1.999999, TEXT_LINES),
        (1, 2, [" ".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(5)]),
        (5, 6.5, ["  ", " "]),
        (
            7,
            6 * 86400 - 5.5 * 3600,
            ["late, and in an hour that the session's zone skips"],
        ),
    ]
    lines = [
        (
            f"inbox/{file_no}.txt",
            line_no,
            text,
            *(start + timedelta(seconds=offset) for offset in offsets),
        )
        for file_no, (*offsets, texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    return [(i, *line) for i, line in enumerate(lines)]


def _points(rng: random.Random) -> list[tuple]:
    def make_features() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(5)]

    # (positive count, negative count) for each dataset.
    class_counts = {
        "main": (60, 240),
        "Main": (10, 20),
        None: (10, 15),
        "even": (8, 8),
        "": (10, 5),
    }
    class_counts |= {"no positives": (0, 7), "no negatives": (4, 0), "pair": (1, 1)}
    rows = [
        (dataset, label, *make_features())
        for dataset, (n_pos, n_neg) in class_counts.items()
        for label in [1.0] * n_pos + [0.0] * n_neg
    ]
    edge_case_labels = [None, nan, inf, -inf, 1.7, 0.3, -0.5, -0.0, -1.0, 2.0, 1e300]
    rows += [("main", label, *make_features()) for label in edge_case_labels]
    rows += [
        ("main", 1.0, value, *make_features()[1:])
        for value in (None, nan, inf, -inf, 1e6)
    ]
    rows += [
        ("unlabelled", None, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("unlabelled", None, *[-1e300] * 5),
    ] * 2
    return [(i, *row) for i, row in enumerate(rows)]


def _scores(rng: random.Random) -> list[tuple]:
    scores = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        0.5,
        1.0,
        -3.0,
        5e-324,
        1.7976931348623157e308,
    ]
    rows = [
        (1, *fields)
        for fields in product(["a", None], scores, [None, nan, -1.0, 0.5, 0.51, 1.0])
    ]
    rows += [(2, "A", 0.2, 1.0), (2, "A", 0.7, 1.0), (3, "negatives", 0.2, 0.0)] * 2
    for case_id in range(3000):
        rows.append((case_id, "b", 0.5 + rng.random() * 1e-12, rng.choice([0.0, 1.0])))
    return rows


def _make_prediction_rows() -> list[tuple]:
    values = [None, nan, inf, -1.0, 0.0, -0.0, 1.0, 1.5, 1e-7]
    timestamps = [
        None,
        datetime(2025, 2, 17, 9, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
    ]
    rows = [(7, 1, *fields) for fields in product(values, values, timestamps)]
    pre_epoch_timestamp = datetime(1969, 12, 31, 23, 30)
    return rows * 2 + [
        (8, 2, None, 1.0, timestamps[1]),
        (9, 3, 1.0, 1.0, pre_epoch_timestamp),
    ]


def _models(rng: random.Random) -> list[tuple]:
    def make_weights(count: int) -> list[float]:
        return [rng.gauss(0, 1) for _ in range(count)]

    return [
        ("plain", "logistic", None, make_weights(5), 0.5),
        ('it\'s "quoted" \\ \u00e9', "logistic", None, make_weights(5), 0.3),
        ("cleared", "logistic", None, make_weights(5), None),
        ("nan threshold", "logistic", None, make_weights(5), nan),
        ("undecided", "logistic", None, [0.0] * 5, inf),
        ("short", "logistic", None, make_weights(4), 0.5),
        ("diverged", "logistic", None, [*make_weights(4), nan], 0.5),
        ("holed", "logistic", None, [*make_weights(4), None], 0.5),
        ("lost", "logistic", None, None, 0.5),
        ("narrow", "wide", None, make_weights(5), 0.5),
        ("broad", "wide", None, make_weights(7000), None),
        ("blank", "wide", None, [], 0.5),
        ("two", "network", [5, 20, 20, 2], make_weights(582), None),
        ("two tied", "network", [5, 20, 20, 2], [0.0] * 582, None),
        ("two cut", "network", [5, 20, 20, 2], make_weights(581), None),
        ("no layers", "network", None, make_weights(582), None),
        ("two shallow", "network", [5, 8, 2], make_weights(66), None),
        ("two shallow cut", "network", [5, 8, 2], make_weights(582), None),
        ("two hollow", "network", [5, 0, 2], make_weights(2), None),
        ("two holed", "network", [5, None, 2], make_weights(12), None),
        ("three flat", "network", [4, 3], make_weights(15), None),
        ("other inputs", "network", [3, 2], make_weights(8), None),
        ("three", "network", [4, 5, 4, 3], make_weights(64), None),
        (
            "three steep",
            "network",
            [4, 5, 4, 3],
            [1000 * weight for weight in make_weights(64)],
            None,
        ),
    ]
