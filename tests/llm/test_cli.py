"""Each corpus command, run on a small table. The insults are made up for the tests."""

import pandas as pd
import pytest

from scorewright.llm.cli import main
from tests.llm.corpus import generate_text

TEXTS = [generate_text(40, 1), generate_text(40, 1), "idiot, moron", "MIT License"]


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("toxicity --remove", "doc_id", [0, 1, 3]),
        ("near-duplicates", "class_id", [0, 0, 2, 3]),
        ("repeats --remove --min-bytes 20", "text", sorted(["", *TEXTS[1:]])),
        ("leaks --remove --benchmark {table}", "doc_id", [2, 3]),
        ("tokens", "n_bytes", sorted(len(text.encode()) for text in TEXTS)),
        ("sequences --end-id 50256", "size(doc_ids)", [4]),
        ("licenses", "labels", [[], [], [], ["mit"]]),
        ("languages --examples {table}", "lang_pred", ["xx"] * 4),
        ("neighbours -k 1 --queries {table}", "vec_id", [2, 3, 3, 3]),
        ("shards", "shard", ["b"] * 4),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_output(spark, tmp_path, command, column, expected):
    input_path = tmp_path / "input.parquet"
    ids = dict.fromkeys(["doc_id", "item_id", "vec_id"], range(4))
    embeddings = [[1.0, float(i)] for i in range(1, 5)]
    pd.DataFrame(
        {**ids, "text": TEXTS, "lang": "xx", "embedding": embeddings}
    ).to_parquet(input_path)

    name, *options = (arg.format(table=input_path) for arg in command.split())
    main([name, str(input_path), str(tmp_path), *options])
    result = spark.read.parquet(str(tmp_path / name)).selectExpr(column)
    assert sorted(row[0] for row in result.collect()) == expected
