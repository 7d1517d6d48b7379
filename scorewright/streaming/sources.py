"""Streaming file sources that deliver each new file in a directory once."""

from __future__ import annotations

import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scorewright.sources.folders import FileSystemPath, escape_glob, write_result
from scorewright.sources.tables import STREAMING_LINES_SCHEMA, is_table
from scorewright.sources.text import line_columns
from scorewright.workspace import create_local_df

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Maximum files per micro-batch. Remaining files are deferred to the next one.
MAX_FILES_PER_TRIGGER = 1000


def read_line_stream(
    spark: SparkSession,
    source: str,
    start: datetime | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream ``path``, ``line_text``, ``modified_at`` and ``arrived_at``; all times are UTC.

    ``source`` is either a directory tree of text files, where ``arrived_at`` is the processing
    time, or a line table (``*.parquet``) that stores both timestamps. Files last modified before
    ``start`` are excluded regardless of arrival time. ``max_files`` limits the files per
    micro-batch, spreading a backlog over several triggers.
    """
    if is_table(source):
        lines = read_table_stream(spark, source, STREAMING_LINES_SCHEMA, max_files)
    else:
        raw_df = _create_stream_reader(spark, max_files).text(escape_glob(source))
        lines = raw_df.select(
            *line_columns(spark, source),
            to_utc_ntz(F.col("_metadata.file_modification_time")).alias("modified_at"),
            to_utc_ntz(F.current_timestamp()).alias("arrived_at"),
        )
    if start is None:
        return lines
    if start.tzinfo is not None:
        start = start.astimezone(UTC).replace(tzinfo=None)
    return lines.filter(
        F.col("modified_at") >= F.lit(start.isoformat()).cast("timestamp_ntz")
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream rows from a single Parquet file, or from a directory as files are added."""
    pattern = escape_glob(path)
    if FileSystemPath(spark, path).is_file():
        # The file source accepts a directory or a glob, but not a plain file path.
        parent_dir, file_name = posixpath.split(pattern)
        pattern = posixpath.join(parent_dir, f"{{{file_name}}}")
    return _create_stream_reader(spark, max_files).schema(schema).parquet(pattern)


def get_or_create_start_time(spark: SparkSession, output: str) -> datetime:
    """Return the job's original start time, persisting it under ``output`` on the first run.

    Reusing this start time lets a restarted job pick up files that arrived while it was down.
    """
    if not FileSystemPath(spark, output).holds("start/_SUCCESS"):
        start_df = create_local_df(
            spark, [{"value": datetime.now(UTC).isoformat()}], "value string"
        )
        write_result(start_df, f"{output}/start", "text")
    return datetime.fromisoformat(
        spark.read.text(f"{escape_glob(output)}/start").first().value
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def _create_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=max_files,
    )
