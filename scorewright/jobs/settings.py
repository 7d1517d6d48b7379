"""Settings and report types for the training jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorewright.model import Model
from scorewright.operators import sampling
from scorewright.sources.text import read_lines

Metrics = dict[str, int | float | None]


@dataclass(frozen=True)
class JobSettings:
    """Settings shared by all training jobs.

    ``seed=None`` gives a new random split on every run. ``pattern`` filters input files by relative
    path. ``strict`` fails the job on any invalid line or hidden file instead of only reporting it.
    ``single_file=False`` writes exports as multiple part files. ``sample_size`` limits a trial run
    to approximately that many examples.
    """

    train_fraction: float = sampling.TRAIN_FRACTION
    seed: int | None = sampling.DEFAULT_SEED
    pattern: str | None = None
    strict: bool = False
    single_file: bool = True
    sample_size: int | None = None

    def lines(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the lines of the selected input files."""
        return read_lines(spark, source, self.pattern, self.strict)

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample approximately ``sample_size`` examples, or return all of them if it is unset."""
        if self.sample_size is None:
            return df
        return sampling.sample_approx_size(df, "line_id", self.sample_size, self.seed)

    def sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply optional sampling and return the training and test sets."""
        split_df = sampling.split(
            self.sample(df), "line_id", self.train_fraction, self.seed
        )
        return sampling.sides(split_df)

    def split_in_three(self, df: DataFrame) -> DataFrame:
        """Apply optional sampling and add ``side``, halving the holdout into validation and test."""
        sampled_df = self.sample(df)
        return sampling.split_in_three(
            sampled_df, "line_id", self.train_fraction, self.seed
        )


@dataclass(frozen=True)
class JobReport:
    """A trained model and the metrics of its run, keyed by name."""

    figures: Metrics
    model: Model
