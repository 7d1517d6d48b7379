"""Streaming jobs that count words in incoming files.

In this module, a *batch* is a tumbling window over ``arrived_at``, two seconds long by default.
These windows are independent of Spark's micro-batches, so stops, restarts and delivery order do not
affect the results.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.operators.words import top_words, word_counts, explode_words
from scorewright.streaming.job import StreamJob
from scorewright.streaming.sources import to_utc_ntz
from scorewright.streaming.tables import COMPACTION_INTERVAL, BatchLog, TotalsTable

log = logging.getLogger(__name__)

INTERVAL_SECONDS = 2
DISPLAY_WORDS = 10
# When processing a backlog, log only this many of the latest batches. All batches are stored.
DISPLAY_BATCHES = 30


class BatchWordCounts(StreamJob):
    """Count words in each batch independently and log the top ``shown`` words.

    Logged counts are one micro-batch's increments; ``counts`` and ``top_words`` return the sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        interval: int = INTERVAL_SECONDS,
        shown: int = DISPLAY_WORDS,
    ):
        super().__init__(output)
        self._interval, self._shown = interval, shown
        self._counts = BatchLog(
            spark,
            f"{output}/counts",
            "batch_start timestamp_ntz, word string, n bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = word_counts(
            _with_batch_start(batch_df, self._interval), ["batch_start"]
        )
        self._counts.add(counts, batch_id)
        if self._shown:
            top_df = top_words(
                self._counts.read_latest(batch_id), ["batch_start"], self._shown
            )
            sorted_df = top_df.orderBy(F.desc("batch_start"), F.desc("n"), "word")
            for row in sorted_df.take(DISPLAY_BATCHES * self._shown):
                log.info(
                    "%s, part %d: %r +%d", row.batch_start, batch_id, row.word, row.n
                )

    def counts(self) -> DataFrame:
        """Return the current count ``n`` per ``batch_start`` and ``word``."""
        stored_df = self._counts.read()
        if self._counts.has_one_batch():
            return stored_df
        return stored_df.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))

    def top_words(self, limit: int = DISPLAY_WORDS) -> DataFrame:
        """Return the most frequent words in each batch processed so far."""
        return top_words(self.counts(), ["batch_start"], limit)


class BatchSizes(BatchWordCounts):
    """Track file and line counts per batch in addition to word counts."""

    def __init__(
        self, spark: SparkSession, output: str, interval: int = INTERVAL_SECONDS
    ):
        super().__init__(spark, output, interval, shown=0)
        self._files = BatchLog(
            spark,
            f"{output}/files",
            "batch_start timestamp_ntz, path string, n_lines bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        lines_by_file = _with_batch_start(batch_df, self._interval).groupBy(
            "batch_start", "path"
        )
        self._files.add(lines_by_file.agg(F.count("*").alias("n_lines")), batch_id)

    def sizes(self) -> DataFrame:
        """Return the file, line, word and distinct word counts of each non-empty batch."""
        files = self._files.read().groupBy("batch_start")
        words = self.counts().groupBy("batch_start")
        return (
            files.agg(
                F.count_distinct("path").alias("n_files"),
                F.sum("n_lines").alias("n_lines"),
            )
            .join(
                words.agg(
                    F.sum("n").alias("n_words"), F.count("*").alias("n_distinct_words")
                ),
                "batch_start",
                "left",
            )
            .fillna(0)
        )


class WordTotals(StreamJob):
    """Merge each batch's word counts into a table of running totals."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        interval: int = INTERVAL_SECONDS,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(output)
        self._interval = interval
        self._totals = TotalsTable(
            spark,
            f"{output}/words",
            "word string, n bigint, last_batch timestamp_ntz",
            merges={"n": F.sum, "last_batch": F.max},
            fold_every=fold_every,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        words = explode_words(
            _with_batch_start(batch_df, self._interval), ["batch_start"]
        ).groupBy("word")
        counts = words.agg(
            F.count("*").alias("n"), F.max("batch_start").alias("last_batch")
        )
        self._totals.add(counts, batch_id)

    def totals(self) -> DataFrame:
        """Return each ``word``, its running count ``n`` and the ``last_batch`` it appeared in."""
        return self._totals.read()


class LiveWordCounts(StreamJob):
    """Count words in new files on every trigger (tick), including triggers with no new data."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self._ticks = BatchLog(
            spark,
            f"{output}/ticks",
            "tick_no bigint, tick_at timestamp_ntz, word string, n bigint",
        )

    def start(
        self, stream: DataFrame, every: float | None = INTERVAL_SECONDS
    ) -> StreamingQuery:
        # Spark skips triggers with no new data, so emit one heartbeat row per trigger.
        rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
        heartbeat = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
        lines = stream.select("line_text").union(
            heartbeat.select(F.lit(None).cast("string"))
        )
        return super().start(
            lines.withColumn("tick_at", to_utc_ntz(F.current_timestamp())), every
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tick_df = batch_df.withColumn("tick_no", F.lit(batch_id).cast("bigint"))
        if explode_words(tick_df).isEmpty():
            heartbeat = tick_df.filter(F.col("line_text").isNull())
            placeholder = heartbeat.selectExpr(
                "tick_no", "tick_at", "line_text AS word", "0L AS n"
            )
            self._ticks.add(placeholder, batch_id)
            log.info("Tick %d: no new words", batch_id)
            return
        self._ticks.add(word_counts(tick_df, ["tick_no", "tick_at"]), batch_id)
        top_rows = (
            self._ticks.read_latest(batch_id)
            .orderBy(F.desc("n"), "word")
            .take(DISPLAY_WORDS)
        )
        log.info("Tick %d: %s", batch_id, [(row.word, row.n) for row in top_rows])

    def ticks(self) -> DataFrame:
        """Return the count ``n`` per ``tick_no``, ``tick_at`` and ``word``.

        A tick with no words has one row with a null ``word`` and ``n`` set to 0, which
        distinguishes an idle source from a stalled job.
        """
        return self._ticks.read()


def _with_batch_start(lines: DataFrame, interval: int) -> DataFrame:
    return lines.withColumn(
        "batch_start", F.window("arrived_at", f"{interval} seconds").start
    )
