"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorewright.workspace import scratch_released


class StreamJob(ABC):
    """A job that updates tables under ``output`` one micro-batch at a time.

    The checkpoint is stored alongside the tables, so a job restarted with the same output directory
    resumes where it stopped, without skipping or duplicating files.
    """

    def __init__(self, output: str):
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Implementations must be idempotent."""

    def start(self, stream: DataFrame, every: float | None = None) -> StreamingQuery:
        """Start the query with a trigger interval of ``every`` seconds, or run once if ``None``."""
        interval = None if every is None else f"{every * 1000:.0f} milliseconds"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(scratch_released()(self.process))
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available files, blocking until done."""
        self.start(stream).awaitTermination()
