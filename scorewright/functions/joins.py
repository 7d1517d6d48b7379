"""Join per-group statistics back to their rows, handling high-cardinality and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from scorewright.functions.formulas import quoted
from scorewright.workspace import checkpoint_df

MAX_BROADCAST_BYTES = 48 * 2**20
# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which also caps the hot key count.
MAX_HOT_KEYS = 100_000


def join_group_stats(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_hot_groups: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Checkpoint ``facts`` to compute it once, then join to ``rows`` via ``join_stored_facts``."""
    checkpointed_df = checkpoint_df(facts)
    return join_stored_facts(
        rows, checkpointed_df, keys, size, max_broadcast_bytes, max_hot_groups
    )


def join_stored_facts(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_hot_groups: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join ``rows`` with ``facts``, a materialized table with one row per group.

    The join is null-safe. ``facts`` is broadcast if its estimated size is small enough. Otherwise,
    only its hot keys are broadcast, based on the row counts in column ``size``. Rows with hot keys
    then avoid a shuffle, and the rest use a sort-merge join with no skewed keys.
    """
    facts = facts.withColumnsRenamed({key: f"group_{key}" for key in keys})
    right_keys = [f"group_{key}" for key in keys]
    join_condition = [F.col(key).eqNullSafe(F.col(f"group_{key}")) for key in keys]

    row_bytes = sum(
        _estimate_bytes(F.col(quoted(field.name)), field.dataType)
        for field in facts.schema
    )
    n_bytes, n_rows, max_group_size = facts.agg(
        F.sum(row_bytes), F.sum(size), F.max(size)
    ).first()
    if (n_bytes or 0) <= max_broadcast_bytes:
        return rows.join(F.broadcast(facts), join_condition, "left").drop(*right_keys)

    if max_group_size * max_hot_groups <= n_rows:
        return rows.join(facts.hint("merge"), join_condition, "left").drop(*right_keys)
    # A hot key's share of the broadcast budget must not exceed its share of the rows.
    min_row_fraction = F.greatest(
        row_bytes / max_broadcast_bytes, F.lit(1 / max_hot_groups)
    )
    hot_stats_df = F.broadcast(facts.filter(F.col(size) / n_rows > min_row_fraction))
    non_skewed_df = rows.join(hot_stats_df, join_condition, "left_anti").join(
        facts.hint("merge"), join_condition, "left"
    )
    return (
        rows.join(hot_stats_df, join_condition).union(non_skewed_df).drop(*right_keys)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        return F.lit(8)
    return 16 + F.coalesce(payload_bytes, F.lit(0))
