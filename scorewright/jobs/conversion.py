"""Job that converts numeric CSV examples to the sparse LIBSVM format read by other jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from scorewright.model import feature_names
from scorewright.sources.numeric import NUMERIC_WIDTH, parse_numeric
from scorewright.sources.screening import LineCounts, screened
from scorewright.sources.sparse import write_sparse
from scorewright.sources.text import read_lines
from scorewright.workspace import scratch_released


@scratch_released()
def convert_numeric_to_sparse(
    spark: SparkSession,
    source: str,
    output: str,
    width: int = NUMERIC_WIDTH,
    pattern: str | None = None,
    strict: bool = False,
) -> LineCounts:
    """Overwrite ``output/libsvm`` with valid lines and ``output/rejected`` with invalid lines."""
    parsed_df = parse_numeric(read_lines(spark, source, pattern, strict), width)
    with screened(parsed_df, output, strict) as (valid_df, line_counts):
        write_sparse(valid_df, feature_names(width), output)
    return line_counts
