"""Tests for streaming jobs under restarts, failures, replays and out-of-order delivery."""

import logging
import os
import time
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scorewright.model import LOGISTIC, Model
from scorewright.plans import streams_sql
from scorewright.plans.streams import INBOX_START
from scorewright.sources.folders import write_result
from scorewright.sources.tables import PREDICTIONS_SCHEMA, table_path
from scorewright.streaming import tables as stream_tables
from scorewright.streaming.errors import HourlyErrors
from scorewright.streaming.lines import LineIngestion, LineScorer
from scorewright.streaming.sources import (
    get_or_create_start_time,
    read_line_stream,
    read_table_stream,
)
from scorewright.streaming.tables import BatchLog, TotalsTable
from scorewright.streaming.words import (
    BatchSizes,
    BatchWordCounts,
    LiveWordCounts,
    WordTotals,
)
from tests.support import assert_same_table, make_df, run_sql, write_files


def write_micro_batches(tables_dir, table_name, output_dir, count=3):
    """Shuffle a table's rows into `count` Parquet files, yielding the directory after each write."""
    table = pq.read_table(table_path(tables_dir, table_name))
    output_dir.mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    for batch_id, row_indices in enumerate(np.array_split(shuffled_indices, count)):
        pq.write_table(table.take(row_indices), output_dir / f"{batch_id}.parquet")
        yield str(output_dir)


def test_batch_results_are_independent_of_arrival_order_and_restarts(
    spark, small_tables, tmp_path
):
    for source in write_micro_batches(
        small_tables, "inbox_lines", tmp_path / "inbox.parquet"
    ):
        job = BatchSizes(spark, str(tmp_path / "out"))
        job.catch_up(read_line_stream(spark, source, INBOX_START))
    for result_df, sql in (
        (job.counts(), streams_sql.WORDS_BY_BATCH),
        (job.top_words(), streams_sql.TOP_WORDS_BY_BATCH),
        (job.sizes(), streams_sql.BATCH_SIZES),
    ):
        assert_same_table(result_df.toArrow(), run_sql(small_tables, sql))


def test_late_predictions_update_hours_already_reported(spark, small_tables, tmp_path):
    snapshots = []
    for source in write_micro_batches(
        small_tables, "prediction_log", tmp_path / "log.parquet"
    ):
        job = HourlyErrors(spark, str(tmp_path / "out"))
        job.catch_up(read_table_stream(spark, source, PREDICTIONS_SCHEMA))
        snapshots.append({row[:2]: row.n_judged for row in job.rates().collect()})
    assert any(snapshots[-1][hour] > count for hour, count in snapshots[0].items())
    assert_same_table(
        job.rates().toArrow(), run_sql(small_tables, streams_sql.ERRORS_BY_HOUR)
    )


@pytest.mark.parametrize("failing_batch", [1, 2])
def test_replay_is_idempotent_after_failure_between_write_and_commit(
    spark, small_tables, tmp_path, failing_batch
):
    class FailingWordTotals(WordTotals):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if batch_id == failing_batch:
                raise OSError("A failure made up for the test")

    *_, source = write_micro_batches(
        small_tables, "inbox_lines", tmp_path / "inbox.parquet", count=4
    )
    lines_df = read_line_stream(spark, source, INBOX_START, max_files=1)
    output_dir = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        FailingWordTotals(spark, output_dir, fold_every=2).catch_up(lines_df)
    job = WordTotals(spark, output_dir, fold_every=2)
    job.catch_up(lines_df)
    assert_same_table(
        job.totals().toArrow(), run_sql(small_tables, streams_sql.WORD_TOTALS)
    )


def test_totals_cleanup_deletes_only_snapshots_from_current_run(spark, tmp_path):
    def run_batches(batch_ids):
        schema = "key string, n bigint"
        table = TotalsTable(spark, str(tmp_path), schema, {"n": F.sum}, fold_every=2)
        for batch_id in batch_ids:
            table.add(
                make_df(spark, [("all", 1), (str(batch_id), 1)], schema), batch_id
            )
        return table

    run_batches([0, 1])
    table = run_batches([2, 2, 3, 3, 4, 5, 6, 7, 1, 4])
    assert dict(table.read().collect()) == {"all": 8} | {
        str(batch_id): 1 for batch_id in range(8)
    }
    remaining_dirs = sorted(path.name for path in (tmp_path / "totals").iterdir())
    assert remaining_dirs == ["batch=0", "batch=4", "batch=6"]


def test_batch_log_is_compacted_across_restarts_and_failures(
    spark, tmp_path, monkeypatch
):
    def run_batches(batch_ids):
        batch_log = BatchLog(spark, str(tmp_path), "id bigint", fold_every=3)
        for batch_id in batch_ids:
            batch_log.add(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        return batch_log.read()

    def write_with_compaction_failure(df, path):
        write_result(df, path, complete="-" not in Path(path).name)
        if "-" in Path(path).name:
            raise OSError("A failure made up for the test")

    run_batches(range(9))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(stream_tables, "write_result", write_with_compaction_failure)
        run_batches([9])
    assert sorted(row.id for row in run_batches([]).collect()) == list(range(10))

    stored_df = run_batches([*range(9, 20), *range(24, 32)])
    assert sorted(row.id for row in stored_df.collect()) == [*range(20), *range(24, 32)]
    batch_dirs = {Path(file).parent.name for file in stored_df.inputFiles()}
    assert batch_dirs == {"batch=0-26", "batch=27-29", "batch=30", "batch=31"}
    assert len(list(tmp_path.iterdir())) < 16


def test_scoring_batches_leaves_no_scratch_files(spark, tmp_path, scratch_files):
    source = write_files(tmp_path / "in", {str(i): "0,5,1\n" for i in range(10)})
    files_before = scratch_files()
    job = LineScorer(
        spark, str(tmp_path / "out"), [Model("any", LOGISTIC, [1.0, 0.0])], width=2
    )
    job.catch_up(read_line_stream(spark, source, max_files=1))
    assert job.scores().count() == len(list((tmp_path / "out/scores").iterdir())) == 10
    assert scratch_files() == files_before


def test_batch_log_reads_only_complete_batches_with_success_markers_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    batch_log = BatchLog(session, str(tmp_path), "id bigint")
    batch_log.add(session.range(3), 0)
    session.range(50).write.parquet(str(tmp_path / "batch=1"))
    assert batch_log.read().count() == 3


def test_new_files_are_ingested_exactly_once_even_when_late(spark, tmp_path):
    start = datetime(2020, 1, 1, tzinfo=UTC)

    def write_and_ingest(name, seconds_after_start):
        source = write_files(tmp_path / "in", {name: "same\nsame\n\n"})
        os.utime(tmp_path / "in" / name, (start.timestamp() + seconds_after_start,) * 2)
        job = LineIngestion(spark, str(tmp_path / "out"))
        job.catch_up(read_line_stream(spark, source, start))
        return job

    write_and_ingest("a year on", 365 * 86400)
    write_and_ingest("old", -1)
    job = write_and_ingest("deep/at the start", 0)
    assert sorted(job.lines().collect()) == [
        (path, text)
        for path in ("a year on", "deep/at the start")
        for text in ("", "same", "same")
    ]


def test_word_counts_reset_per_batch_and_log_at_most_ten_words(spark, tmp_path, caplog):
    job = BatchWordCounts(spark, str(tmp_path / "out"), interval=1)
    with caplog.at_level(logging.INFO, "scorewright"):
        for name, text in (("first", "a b a"), ("second", "a c d e f g h i j k l m")):
            job.catch_up(
                read_line_stream(spark, write_files(tmp_path / "in", {name: text}))
            )
            time.sleep(1)
    assert [row.n for row in sorted(job.counts().filter("word = 'a'").collect())] == [
        2,
        1,
    ]
    assert (
        sum(record.name.startswith("scorewright") for record in caplog.records)
        == 2 + 10
    )


def test_line_scorer_scores_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    models = [Model("first feature", LOGISTIC, [1.0, 0.0], threshold=0.5)]
    for name, text in (("a", "0,5,1\nbroken\n0,-5,1\n"), ("b", "0,0,0\n")):
        job = LineScorer(spark, str(tmp_path / "out"), models, width=2)
        job.catch_up(
            read_line_stream(spark, write_files(tmp_path / "in", {name: text}))
        )
    predictions_df = job.scores().select("path", "line_no", "prediction")
    assert sorted(predictions_df.collect()) == [("a", 1, 1), ("a", 3, 0), ("b", 1, 0)]
    assert [row[1:] for row in job.rejected().collect()] == [
        ("a", 2, "broken", "too_few_fields")
    ]


def test_live_word_counts_report_empty_ticks_and_resume_after_restart(spark, tmp_path):
    source = write_files(tmp_path / "in", {})

    def run_for_two_ticks():
        job = LiveWordCounts(spark, str(tmp_path / "out"))
        query = job.start(read_line_stream(spark, source), every=0.5)
        deadline = time.monotonic() + 60
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.05)
        query.stop()
        return job.ticks().collect()

    assert {(row.word, row.n) for row in run_for_two_ticks()} == {(None, 0)}
    write_files(tmp_path / "in", {"note": "a b a\n"})
    rows = run_for_two_ticks()
    assert sorted((row.word, row.n) for row in rows if row.n) == [("a", 2), ("b", 1)]
    ticks = {row.tick_no for row in rows}
    assert ticks == set(range(len(ticks))) and len(ticks) >= 4


def test_initial_start_time_is_persisted(spark, tmp_path):
    assert get_or_create_start_time(spark, str(tmp_path)) == get_or_create_start_time(
        spark, str(tmp_path)
    )
