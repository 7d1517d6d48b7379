"""Test shard assignment against a recursive bucket-splitting reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from scorewright.llm.sharding import (
    HASH_BITS,
    ID_BYTES,
    assign_shards,
    id_hash,
    read_shards,
    write_shards,
)
from tests.llm.corpus import (
    count_row_occurrences,
    create_documents_df,
    edge_case_documents,
)
from tests.support import get_executed_plan


def split_shards_recursively(rows, max_bytes, prefix=""):
    if len(rows) == 1 or sum(row.n_bytes for row in rows) <= max_bytes:
        return {row.doc_id: f"b{prefix}" for row in rows}
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_rows = [
            row for row in rows if f"{row.hash:0{HASH_BITS}b}".startswith(child_prefix)
        ]
        shards |= split_shards_recursively(child_rows, max_bytes, child_prefix)
    return shards


@pytest.mark.parametrize("max_bytes", [10**9, 20_000, 150])
def test_splits_only_oversized_buckets(spark, max_bytes):
    docs = create_documents_df(
        spark, [(doc_id, "é" * (doc_id * 7 % 100)) for doc_id in range(1500)]
    )
    sharded_df = assign_shards(docs, max_bytes)
    rows = sharded_df.withColumn("hash", id_hash()).collect()
    assert len(rows) == 1500
    assert all(row.n_bytes == len(row.text.encode()) + ID_BYTES for row in rows)
    assert {row.doc_id: row.shard for row in rows} == split_shards_recursively(
        rows, max_bytes
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_executed_plan(sharded_df)
    )


def test_edge_cases_and_skewed_ids_respect_size_limit_and_round_trip(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        *((7, "x" * (size % 400)) for size in range(0, 3000, 50)),
    ]
    rows += [(None, None)] * 300
    sharded_df = assign_shards(
        create_documents_df(spark, rows).withColumnRenamed("n", "shard"), 2000
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = read_shards(spark, str(tmp_path / "shards"), sharded_df.schema)
    assert count_row_occurrences(stored_df, "doc_id", "text") == Counter(rows)

    sizes_by_shard = defaultdict(list)
    for row in stored_df.collect():
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 2000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(stored_df.inputFiles()) == len(sizes_by_shard)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))


def test_empty_table_has_no_shards(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, []), 100)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        read_shards(spark, str(tmp_path / "shards"), sharded_df.schema).collect() == []
    )
