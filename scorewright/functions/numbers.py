"""Numeric helpers for columns that may contain null, NaN or infinite values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.functions.formulas import is_finite, quoted


def all_finite(*col_names: str) -> Column:
    """Test whether all the named columns are finite. Supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(is_finite(quoted(col_name)) for col_name in col_names))


def truncate(col_name: str) -> Column:
    """Truncate a double of any magnitude toward zero: 1.7 gives 1, -0.5 gives 0, NaN gives null."""
    value = F.col(col_name)
    return F.when(all_finite(col_name), value - value % 1)


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
