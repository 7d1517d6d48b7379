"""Per-group logistic regression that handles heavily skewed group sizes.

Small groups are shuffled once and each fitted within a single task. Groups too large for one task
stay distributed and are fitted together in shared scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions import newton
from scorewright.functions.joins import join_group_stats
from scorewright.model import weight_schema_ddl, weight_names
from scorewright.operators.logistic import MAX_ITERATIONS, fit_indexed_models
from scorewright.operators.sampling import class_counts
from scorewright.workspace import cached, checkpoint_df, create_local_df

# Pickle the Newton solver with the UDF so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# Bounds on the largest group fitted in one task, which defaults to total rows / parallelism.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000
GROUPS_PER_WAVE = 20_000


def fit_by_group(
    examples: DataFrame,
    features: Sequence[str],
    group_col: str,
    max_iterations: int = MAX_ITERATIONS,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Fit one logistic regression per group.

    Returns each group's ``n_pos``, ``n_neg``, weights ``w0``, ``w1``, ... and mean ``log_loss``.
    Null keys form their own group. A group missing either class gets null weights and loss.
    """
    df = examples.select(F.col(group_col).alias("key"), "label", *features)
    counts_df = checkpoint_df(class_counts(df, ["key"]))
    n_rows, max_group_rows = counts_df.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.max("n"))
    ).first()
    if max_task_rows is None:
        rows_per_task = n_rows // examples.sparkSession.sparkContext.defaultParallelism
        max_task_rows = min(max(rows_per_task, MIN_TASK_ROWS), MAX_TASK_ROWS)

    if max_group_rows <= max_task_rows:
        models_df = _fit_small_groups(df, features, max_iterations)
    else:
        large_counts_df = counts_df.filter(F.col("n") > max_task_rows)
        small_groups_df = join_group_stats(
            df, large_counts_df, ["key"], size="n"
        ).filter(F.col("n").isNull())
        models_df = _fit_small_groups(
            small_groups_df.select(*df.columns), features, max_iterations
        )
        for batch_df in _batch_large_groups(large_counts_df):
            models_df = models_df.unionByName(
                _fit_large_groups(df, features, batch_df, max_iterations)
            )
    return models_df.withColumnRenamed("key", group_col)


def _fit_small_groups(
    df: DataFrame, features: Sequence[str], max_iterations: int
) -> DataFrame:
    result_cols = [*weight_names(len(features)), "log_loss"]

    def fit_group(group: pa.Table) -> pa.Table:
        labels = group["label"].to_numpy()
        n_pos = int(labels.sum())
        result_values = [None] * len(result_cols)
        if 0 < n_pos < len(labels):
            feature_matrix = np.column_stack(
                [group[name].to_numpy() for name in features]
            )
            fits = newton.fit_arrays(feature_matrix, labels, max_iterations)
            result_values = [*fits.weights[0], fits.log_loss[0]]
        group_stats = {
            "key": group["key"][:1],
            "n_pos": [n_pos],
            "n_neg": [len(labels) - n_pos],
        }
        result_arrays = (pa.array([value], pa.float64()) for value in result_values)
        return pa.table(group_stats | dict(zip(result_cols, result_arrays)))

    return df.groupBy("key").applyInArrow(fit_group, _result_schema(df, features))


def _batch_large_groups(large_counts_df: DataFrame) -> list[DataFrame]:
    """Split large groups into batches small enough to embed their weights in one query."""
    n_batches = math.ceil(large_counts_df.count() / GROUPS_PER_WAVE)
    batch_id = F.pmod(F.xxhash64("key"), F.lit(n_batches))
    return [large_counts_df.filter(batch_id == i) for i in range(n_batches)]


def _fit_large_groups(
    df: DataFrame, features: Sequence[str], batch_df: DataFrame, max_iterations: int
) -> DataFrame:
    """Fit one batch of large groups. ``batch_df`` holds their ``class_counts`` rows."""
    spark = df.sparkSession
    groups = [row.asDict() for row in batch_df.collect()]
    trainable_groups = [group for group in groups if group["n_pos"] and group["n_neg"]]
    if trainable_groups:
        lookup_rows = (
            {"key": group["key"], "model_no": i}
            for i, group in enumerate(trainable_groups)
        )
        lookup_df = create_local_df(
            spark, lookup_rows, f"{_key_field(df)}, model_no int"
        )
        joined_df = df.join(
            F.broadcast(lookup_df), df["key"].eqNullSafe(lookup_df["key"])
        )
        with cached(joined_df.select("model_no", "label", *features)) as cached_df:
            train_df = cached_df.withColumn("copies", F.lit(1))
            fits = fit_indexed_models(
                train_df, features, len(trainable_groups), max_iterations
            )
        for group, weights, loss in zip(trainable_groups, fits.weights, fits.log_loss):
            group.update(zip(weight_names(len(features)), weights), log_loss=loss)
    return create_local_df(spark, groups, _result_schema(df, features))


def _result_schema(df: DataFrame, features: Sequence[str]) -> str:
    weights_ddl = weight_schema_ddl(len(features))
    return (
        f"{_key_field(df)}, n_pos bigint, n_neg bigint, {weights_ddl}, log_loss double"
    )


def _key_field(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"
