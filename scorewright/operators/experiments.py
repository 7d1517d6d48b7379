"""Holdout experiments: split the data, fit one or more models, and evaluate them on the test set.

Each experiment takes valid examples (finite features and a ``label`` of 0 or 1) and the ``key``
column that is hashed for splitting and sampling. Logistic models in the same experiment are fitted
in shared scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.draws import resolve_seed
from scorewright.model import FitResult, Model, weight_schema_ddl
from scorewright.operators import sampling
from scorewright.operators.curves import ThresholdSweep
from scorewright.operators.logistic import fit_logistic, fit_subsets
from scorewright.operators.network import NetworkSettings, fit_network
from scorewright.operators.predictions import binary_confusion, error_rates
from scorewright.operators.sampling import (
    DEFAULT_SEED,
    RARE_CLASS_TRAIN_FRACTION,
    TRAIN_FRACTION,
)
from scorewright.operators.scoring import apply_model, score_logistic
from scorewright.workspace import cached, scratch_released, create_local_df


def split_and_score(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the training set and return all rows with ``side``, ``score`` and ``prediction``."""
    split_df = sampling.split(examples, key, train_fraction, seed)
    train_df, _ = sampling.sides(split_df)
    with cached(train_df.select("label", *features)) as cached_df:
        fit = fit_logistic(cached_df, features)
    return score_logistic(split_df, features, [fit.model])


def compute_learning_curve(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    percents: Sequence[int] = (25, 50, 75, 100),
    train_fraction: float = TRAIN_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Fit on increasing fractions of the training set and evaluate on the full test set."""
    seed = resolve_seed(seed)
    sample_filters = {
        str(pct): sampling.is_in_sample(key, pct / 100, seed) for pct in percents
    }
    with cached(examples.select(key, "label", *features)) as cached_df:
        n_examples = cached_df.count()
        train_df, test_df = sampling.sides(
            sampling.split(cached_df, key, train_fraction, seed)
        )
        fits = fit_subsets(train_df, features, sample_filters)
        metrics_df = error_rates(
            score_logistic(test_df, features, _models(fits)), ["model_name"]
        )
        rows = _build_report_rows(
            fits, metrics_df.withColumnRenamed("n_judged", "n_test"), n_test=0
        )
    return create_local_df(
        examples.sparkSession,
        (
            {"train_percent": int(name), "n_examples": n_examples, **rows[name]}
            for name in rows
        ),
        "train_percent int, n_examples bigint, n_fitted bigint, n_test bigint, "
        f"{weight_schema_ddl(len(features))}, error_rate double",
    )


@scratch_released()
def repeat_holdout(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    repeats: int = 5,
    train_fraction: float = RARE_CLASS_TRAIN_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Run repeated holdout validation to show how weights and metrics vary across splits."""
    seed = resolve_seed(seed)
    train_filters = {
        str(repeat): sampling.is_in_train_split(key, train_fraction, seed + repeat)
        for repeat in range(1, repeats + 1)
    }
    repeat_seed = seed + F.col("model_name").cast("bigint")
    with cached(examples.select(key, "label", *features)) as cached_df:
        n_examples = cached_df.count()
        fits = fit_subsets(cached_df, features, train_filters)
        holdout_df = score_logistic(cached_df, features, _models(fits)).filter(
            ~sampling.is_in_train_split(key, train_fraction, repeat_seed)
        )
        metrics_df = ThresholdSweep.exact(
            holdout_df, ["model_name"], store=True
        ).summary()
        rows = _build_report_rows(
            fits, metrics_df.withColumnRenamed("n_examples", "n_test"), n_test=0
        )
    return create_local_df(
        examples.sparkSession,
        (
            {"repeat_no": int(name), "n_examples": n_examples, **row}
            for name, row in rows.items()
        ),
        f"repeat_no int, n_examples bigint, n_test bigint, {weight_schema_ddl(len(features))}, "
        "error_rate double, area_under_roc double",
    )


def compare_rebalancing(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    train_fraction: float = RARE_CLASS_TRAIN_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Fit with and without negative downsampling; evaluate on the original class distribution."""
    with cached(examples.select(key, "label", *features)) as cached_df:
        n_examples = cached_df.count()
        train_df, test_df = sampling.sides(
            sampling.split(cached_df, key, train_fraction, seed)
        )
        variants = {"plain": F.lit(True), "rebalanced": F.col("kept")}
        fits = fit_subsets(
            sampling.mark_rebalanced(train_df, key, seed), features, variants
        )
        confusion_df = binary_confusion(
            score_logistic(test_df, features, _models(fits)), ["model_name"]
        )
        rows = _build_report_rows(fits, confusion_df, tp=0, fp=0, fn=0, tn=0)
    return create_local_df(
        examples.sparkSession,
        (
            {"variant": name, "n_examples": n_examples, **row}
            for name, row in rows.items()
        ),
        f"variant string, n_examples bigint, n_fitted bigint, {weight_schema_ddl(len(features))}, "
        "tp bigint, fp bigint, fn bigint, tn bigint",
    )


def compare_with_network(
    examples: DataFrame,
    key: str,
    settings: NetworkSettings,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Compare logistic regression and a two-class network on one split, using ``settings.seed``."""
    features = settings.features
    with cached(examples.select(key, "label", *features)) as cached_df:
        n_examples = cached_df.count()
        train_df, test_df = sampling.sides(
            sampling.split(cached_df, key, train_fraction, settings.seed)
        )
        models = (
            fit_logistic(train_df, features).model,
            fit_network(train_df, key, settings).model,
        )
        metrics = {
            model.kind: error_rates(apply_model(test_df, model)).first()
            for model in models
        }
    return create_local_df(
        examples.sparkSession,
        (
            {
                "model": name,
                "n_examples": n_examples,
                "n_test": row.n_judged,
                **row.asDict(),
            }
            for name, row in metrics.items()
        ),
        "model string, n_examples bigint, n_test bigint, n_correct bigint, accuracy double",
    )


def _models(fits: Mapping[str, FitResult]) -> list[Model]:
    return [fit.model for fit in fits.values()]


def _build_report_rows(
    fits: Mapping[str, FitResult], metrics_df: DataFrame, **defaults: int
) -> dict[str, dict]:
    """Return each model's training row count, weights and metrics (``defaults`` if missing)."""
    metrics = {row.model_name: row.asDict() for row in metrics_df.collect()}
    return {
        name: {"n_fitted": fit.n_fitted}
        | fit.model.named_weights()
        | metrics.get(name, defaults)
        for name, fit in fits.items()
    }
