"""Train/test splitting, sampling and class rebalancing.

Rows are selected by a hash of their ``key``, which requires no shuffle or persistence. Identical
examples with different keys are sampled independently, and results are deterministic when
recomputed. ``seed=None`` generates a new seed once per call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.draws import resolve_seed, uniform
from scorewright.functions.joins import join_group_stats
from scorewright.functions.numbers import truncate
from scorewright.workspace import materialize_as_parquet

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Default seed and training fractions: one for general use, one for data with few positives.
DEFAULT_SEED = 11
TRAIN_FRACTION = 0.6
RARE_CLASS_TRAIN_FRACTION = 0.8


def with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    """Add a unique surrogate ``key`` and materialize the result so the keys stay stable."""
    return materialize_as_parquet(
        df.withColumn(key, F.monotonically_increasing_id()), "keyed"
    )


def is_in_train_split(key: str, train_fraction: float, seed: int | Column) -> Column:
    """Return a predicate matching the rows assigned to the training set for this seed."""
    return uniform(key, seed, "split") < _validate_fraction(train_fraction)


def is_in_sample(key: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate. For a given seed, a larger sample contains every smaller one."""
    return uniform(key, seed, "sample") < _validate_fraction(fraction)


def split(
    examples: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``side`` column: ``train`` with probability ``train_fraction``, otherwise ``test``."""
    is_train = is_in_train_split(key, train_fraction, resolve_seed(seed))
    return examples.withColumn("side", F.when(is_train, TRAIN).otherwise(TEST))


def split_in_three(
    examples: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Like ``split``, but a held-out row is ``validation`` or ``test`` with equal probability."""
    seed = resolve_seed(seed)
    split_name = F.when(is_in_train_split(key, train_fraction, seed), TRAIN).when(
        is_in_train_split(key, (1 + train_fraction) / 2, seed), VALIDATION
    )
    return examples.withColumn("side", split_name.otherwise(TEST))


def sides(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split DataFrame."""
    return examples.filter(F.col("side") == TRAIN), examples.filter(
        F.col("side") == TEST
    )


def sample(
    df: DataFrame, key: str, fraction: float, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement."""
    return df.filter(is_in_sample(key, fraction, resolve_seed(seed)))


def sample_approx_size(
    df: DataFrame, key: str, size: int, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Sample approximately ``size`` rows, or return all rows if there are at most ``size``."""
    n_rows = df.count()
    return df if n_rows <= size else sample(df, key, size / n_rows, seed)


def class_counts(
    examples: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Count rows per group: total (``n``), labelled exactly 1 (``n_pos``) and 0 (``n_neg``)."""
    return examples.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
    )


def downsampling_rates(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the negative downsampling rate per group.

    With P positives and N negatives, ``fraction`` is P/(N-P). ``usable`` indicates whether it is a
    valid probability, and ``expected_neg`` is the expected number of negatives after downsampling.
    """
    fraction = F.col("fraction")
    is_valid = F.col("usable")
    return (
        class_counts(examples, by)
        .drop("n")
        .withColumn("fraction", F.try_divide("n_pos", F.col("n_neg") - F.col("n_pos")))
        .withColumn("usable", F.coalesce(fraction.between(0, 1), F.lit(False)))
        .withColumn(
            "expected_neg", F.col("n_neg") * F.when(is_valid, fraction).otherwise(1.0)
        )
    )


def mark_rebalanced(
    examples: DataFrame,
    key: str,
    seed: int | None = DEFAULT_SEED,
    by: Sequence[str] = (),
    label: str = "label",
    even: bool = False,
) -> DataFrame:
    """Add a ``kept`` flag, true for all positives and a random sample of each group's negatives.

    With P positives and N negatives, negatives are sampled with probability P/(N-P). This retains
    somewhat more negatives than positives, and all of them if N <= 2P. ``even`` uses P/N instead,
    for equally sized classes. The flag is false for rows labelled neither 0 nor 1.
    """
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    denominator = n_neg if even else n_neg - n_pos
    rates_df = class_counts(examples, by, label).select(
        *by,
        F.col("n").alias("group_rows"),
        F.when(denominator > n_pos, n_pos / denominator)
        .otherwise(1.0)
        .alias("keep_chance"),
    )
    if by:
        with_rates_df = join_group_stats(examples, rates_df, by, size="group_rows")
    else:
        with_rates_df = examples.withColumn(
            "keep_chance", F.lit(rates_df.first().keep_chance)
        )
    is_sampled = uniform(key, resolve_seed(seed), "rebalance") < F.col("keep_chance")
    is_retained = F.when(F.col(label) == 0, is_sampled).otherwise(
        F.col(label).eqNullSafe(1)
    )
    return with_rates_df.withColumn("kept", is_retained).drop(
        "group_rows", "keep_chance"
    )


def rebalance(
    examples: DataFrame,
    key: str,
    seed: int | None = DEFAULT_SEED,
    by: Sequence[str] = (),
    even: bool = False,
) -> DataFrame:
    """Downsample negatives, returning only the rows flagged by ``mark_rebalanced``."""
    return (
        mark_rebalanced(examples, key, seed, by, even=even).filter("kept").drop("kept")
    )


def split_rebalanced(
    examples: DataFrame,
    key: str,
    train_fraction: float = RARE_CLASS_TRAIN_FRACTION,
    seed: int | None = None,
    even: bool = False,
) -> DataFrame:
    """Split into training and test sets, then rebalance each using its own class counts.

    Adds ``side``, ``label_class`` and ``kept``. Training uses the raw labels, so it only learns
    from exact 0s and 1s. Test labels are truncated, so a row labelled 1.7 counts as a positive.
    """
    label = F.col("label")
    split_df = split(examples, key, train_fraction, seed).withColumn(
        "label_class", F.when(F.col("side") == TEST, truncate("label")).otherwise(label)
    )
    return mark_rebalanced(
        split_df, key, seed, by=["side"], label="label_class", even=even
    )


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie from 0 to 1, not {fraction}")
    return fraction
