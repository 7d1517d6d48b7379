"""Binary logistic regression on a few dense features, without intercept or regularisation.

Examples have a ``label`` of 0 or 1 and finite feature columns. Each Newton step needs only a few
dozen sums, computed in one aggregation. A fit takes about seven scans, compared with over twenty
for L-BFGS, and is invariant to feature scaling. Multiple models can share each scan.

This module does not persist its input, so cache it first if it is expensive to recompute.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.formulas import quoted
from scorewright.functions.newton import FitResults, LossAggregates, minimise_log_loss
from scorewright.functions.numbers import all_finite, nested_literal
from scorewright.functions.vectors import dense_vector
from scorewright.model import DEFAULT_THRESHOLD, LOGISTIC, FitResult, Model
from scorewright.workspace import checkpoint_df, scratch_released

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# The number of aggregates is quadratic in the feature count; above this limit, L-BFGS is cheaper.
MAX_NEWTON_WIDTH = 12


def filter_trainable(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return rows with finite features and a label of exactly 0 or 1."""
    return examples.filter(all_finite(*features) & F.col("label").isin(0.0, -0.0, 1.0))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], max_iterations: int = MAX_ITERATIONS
) -> FitResult:
    """Fit a maximum-likelihood model on all examples."""
    return fit_subsets(examples, features, {LOGISTIC: F.lit(True)}, max_iterations)[
        LOGISTIC
    ]


@scratch_released()
def fit_coded(
    examples: DataFrame, features: Sequence[str], max_iterations: int = MAX_ITERATIONS
) -> FitResult:
    """Fit the same model as ``fit_logistic`` in a single scan, for low-cardinality features.

    Duplicate examples are pre-aggregated into counts, and the solver iterates over those. Six
    features with four values each produce at most 8,192 rows, regardless of input size.
    """
    counts_df = checkpoint_df(examples.groupBy("label", *features).count())
    fits = fit_subsets(
        counts_df, features, {LOGISTIC: F.lit(True)}, max_iterations, copies="count"
    )
    return fits[LOGISTIC]


def fit_subsets(
    examples: DataFrame,
    features: Sequence[str],
    filters: Mapping[str, Column],
    max_iterations: int = MAX_ITERATIONS,
    copies: str | None = None,
) -> dict[str, FitResult]:
    """Fit one model per named filter on the rows that match it. Subsets may overlap.

    ``copies`` names a frequency weight column: the number of identical examples a row represents.
    """
    memberships = F.posexplode(F.array(*filters.values())).alias("model_no", "member")
    frequency = (F.col(copies) if copies else F.lit(1)).alias("copies")
    exploded_df = examples.select("label", *features, frequency, memberships).filter(
        "member"
    )
    if len(features) <= MAX_NEWTON_WIDTH:
        fits = fit_indexed_models(exploded_df, features, len(filters), max_iterations)
        results = zip(fits.weights, fits.count)
    else:
        subset_dfs = (
            exploded_df.filter(F.col("model_no") == i) for i in range(len(filters))
        )
        results = (_fit_with_lbfgs(df, features, max_iterations) for df in subset_dfs)
    return {
        name: FitResult(
            Model(name, LOGISTIC, weights.tolist(), threshold=DEFAULT_THRESHOLD),
            int(count),
        )
        for name, (weights, count) in zip(filters, results)
    }


def fit_indexed_models(
    examples: DataFrame, features: Sequence[str], n_models: int, max_iterations: int
) -> FitResults:
    """Fit one model for each ``model_no`` below ``n_models``, weighting rows by ``copies``.

    The models share each scan, and tasks shuffle only one row of partial aggregates per model, so
    data skew between models does not cause a bottleneck.
    """
    loss_fn = partial(_compute_loss_and_derivatives, examples, features)
    fits = minimise_log_loss(loss_fn, n_models, len(features), max_iterations)
    if n_unconverged := np.count_nonzero(~fits.converged):
        log.warning(
            "%d of %d logistic fits ran out of iterations", n_unconverged, n_models
        )
    return fits


def fit_vectors(
    examples: DataFrame,
    max_iterations: int,
    copies: str | None = None,
    ridge: float = 0.0,
) -> np.ndarray:
    """Fit on ``label`` and a ``features`` vector with MLlib's L-BFGS and return the weights.

    The objective is the mean log loss plus ``ridge`` times half the sum of squared weights.
    """
    estimator = LogisticRegression(
        family="binomial",
        fitIntercept=False,
        regParam=ridge,
        standardization=not ridge,
        maxIter=max_iterations,
    )
    # At the default depth of 2, one task would merge a thousand partial gradients on a large input.
    estimator.setAggregationDepth(3)
    if copies:
        estimator.setWeightCol(copies)
    return estimator.fit(examples).coefficients.toArray()


def _fit_with_lbfgs(
    df: DataFrame, features: Sequence[str], max_iterations: int
) -> tuple[np.ndarray, int]:
    n_examples = df.agg(F.sum("copies")).first()[0]
    if not n_examples:
        return np.zeros(len(features)), 0
    vectors_df = df.select("label", "copies", dense_vector(features).alias("features"))
    return fit_vectors(vectors_df, max_iterations, "copies"), n_examples


def _compute_loss_and_derivatives(
    examples: DataFrame, features: Sequence[str], weights: np.ndarray
) -> LossAggregates:
    """Compute the loss and its first and second derivatives per row of ``weights`` in one scan."""
    n_models, n_features = weights.shape
    triu = np.triu_indices(n_features)
    feature_cols = [quoted(name) for name in features]
    margin_sql = " + ".join(
        f"weights[model_no * {n_features} + {i}] * {col}"
        for i, col in enumerate(feature_cols)
    )

    # A single array literal indexed by a column lets every iteration reuse the same generated code.
    with_weights_df = examples.withColumn(
        "weights", nested_literal(weights.ravel().tolist(), "array<double>")
    )
    terms_df = with_weights_df.selectExpr(
        "*",
        f"(2 * label - 1) * ({margin_sql}) AS margin",
        "exp(-abs(margin)) AS odds",
        "copies * (log1p(odds) + greatest(-margin, 0D)) AS loss",
        "copies * (2 * label - 1) * if(margin > 0, odds, 1D) / (1 + odds) AS residual",
        "copies * odds / ((1 + odds) * (1 + odds)) AS variance",
    )
    term_exprs = [
        "copies",
        "loss",
        *(f"residual * {col}" for col in feature_cols),
        *(f"variance * {feature_cols[i]} * {feature_cols[j]}" for i, j in zip(*triu)),
    ]
    agg_expr = F.expr(f"array({', '.join(f'sum({term})' for term in term_exprs)})")

    sums = np.zeros((n_models, len(term_exprs)))
    for model_no, model_sums in terms_df.groupBy("model_no").agg(agg_expr).collect():
        sums[model_no] = model_sums
    hessian = np.zeros((n_models, n_features, n_features))
    hessian[:, triu[0], triu[1]] = hessian[:, triu[1], triu[0]] = sums[
        :, 2 + n_features :
    ]
    return LossAggregates(sums[:, 0], sums[:, 1], sums[:, 2 : 2 + n_features], hessian)
