"""Binary classifier evaluation across thresholds: ROC and PR curves, AUC and the best threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numbers import all_finite
from scorewright.model import DEFAULT_THRESHOLD
from scorewright.operators.running_totals import (
    accumulate_ranges,
    running_totals,
    aggregate_by_keys,
    with_range_no,
)
from scorewright.workspace import materialize_as_parquet, create_local_df

# With beta below 1, the F-measure favours precision over recall.
DEFAULT_BETA = 0.5

# Per-threshold aggregates, and the column aliases for their running and grand totals.
_AGGREGATES = {
    "pos": "count_if(positive)",
    "neg": "count_if(NOT positive)",
    "step": "1",
}
_TOTAL_ALIASES = {
    "running_pos": "tp",
    "running_neg": "fp",
    "running_step": "place",
    "total_pos": "n_pos",
    "total_neg": "n_neg",
    "total_step": "n_thresholds",
}

_PRECISION = "tp / (tp + fp)"
_RECALL = "if(n_pos = 0, 0, tp / n_pos)"
_FALSE_POSITIVE_RATE = "if(n_neg = 0, 0, fp / n_neg)"


@dataclass(frozen=True)
class ThresholdSweep:
    """Confusion matrix counts at each threshold, used to derive all curves and AUC metrics.

    Build one with ``exact`` or ``binned`` from rows with a ``score`` and a ``label``. Rows where
    either is not finite are dropped, and a label above 0.5 is positive.

    ``counts`` has a row per group and ``threshold``: ``pos`` and ``neg`` at that threshold, ``tp``
    and ``fp`` at or above it, the totals ``n_pos`` and ``n_neg``, and ``place``, its descending rank
    out of ``n_thresholds``. Cache it to avoid recomputation when deriving several results.
    """

    cases: DataFrame
    counts: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def exact(
        cls, scored: DataFrame, by: Sequence[str] = (), store: bool = False
    ) -> ThresholdSweep:
        """Build a sweep that uses every distinct score in each group as a threshold.

        The scores are scanned more than once, and Spark shuffles them twice if they are cached.
        Unless they are read directly from files, set ``store`` to materialize them in the shared
        directory first.
        """
        valid_scores = _filter_valid_scores(scored, by)
        if store:
            valid_scores = materialize_as_parquet(valid_scores, "cases")
        totals = running_totals(valid_scores, "threshold", _AGGREGATES, by)
        return cls(
            valid_scores, totals.drop("step").withColumnsRenamed(_TOTAL_ALIASES), by
        )

    @classmethod
    def binned(cls, scored: DataFrame, steps: int) -> ThresholdSweep:
        """Use fewer than ``4 * steps`` of the scores as thresholds, without shuffling the scores.

        Bin edges are at ``steps`` quantiles of each class, and a score equal to an edge gets its own
        bin, so heavy ties do not reduce accuracy. The counts at the chosen thresholds are exact. At
        most ``1.5 / steps`` of either class falls between adjacent thresholds, which bounds the
        ROC AUC error by ``0.75 / steps``.
        """
        valid_scores = _filter_valid_scores(scored, ())
        scores_by_class = valid_scores.selectExpr(
            "if(positive, threshold, NULL) AS pos",
            "if(positive, NULL, threshold) AS neg",
        )
        probabilities = [step / steps for step in range(1, steps)]
        pos_quantiles, neg_quantiles = scores_by_class.approxQuantile(
            ["pos", "neg"], probabilities, 0.25 / steps
        )
        bin_edges = {*pos_quantiles, *neg_quantiles}
        bin_edges |= {math.nextafter(edge, math.inf) for edge in bin_edges}
        binned_scores = with_range_no(valid_scores, "threshold", bin_edges)
        bins = aggregate_by_keys(
            binned_scores, ["range_no"], {"threshold": "min(threshold)", **_AGGREGATES}
        )
        totals = accumulate_ranges(bins, _AGGREGATES)
        return cls(
            valid_scores,
            totals.drop("step", "range_no").withColumnsRenamed(_TOTAL_ALIASES),
        )

    def confusion(self) -> DataFrame:
        """Return ``tp``, ``fp``, ``fn`` and ``tn`` at each threshold."""
        return self._select(
            "threshold", "tp", "fp", "n_pos - tp AS fn", "n_neg - fp AS tn"
        )

    def thresholds(self) -> DataFrame:
        """Return each threshold with its rank ``place`` (1 is highest) and example count ``n``."""
        return self._select("threshold", "place", "pos + neg AS n")

    def measures(self, beta: float = DEFAULT_BETA) -> DataFrame:
        """Return ``precision``, ``recall``, ``fpr``, ``f1`` and ``f_beta`` at each threshold."""
        return self._select(
            "threshold",
            f"{_PRECISION} AS precision",
            f"{_RECALL} AS recall",
            f"{_FALSE_POSITIVE_RATE} AS fpr",
            f"{_f_measure_sql(1.0)} AS f1",
            f"{_f_measure_sql(beta)} AS f_beta",
        )

    def roc_curve(self) -> DataFrame:
        """Return ``fpr`` and ``tpr`` by ``point_no``: (0, 0), a point per threshold, and (1, 1)."""
        if not self.by and self.cases.isEmpty():
            endpoints = [
                {"point_no": i, "fpr": float(i), "tpr": float(i)} for i in (0, 1)
            ]
            schema = "point_no bigint, fpr double, tpr double"
            return create_local_df(self.cases.sparkSession, endpoints, schema)
        return self._points(
            "fpr, tpr",
            {
                "place = 1": "0L, 0D, 0D",
                "true": f"place, {_FALSE_POSITIVE_RATE}, {_RECALL}",
                "place = n_thresholds": "place + 1, 1D, 1D",
            },
        )

    def pr_curve(self) -> DataFrame:
        """Return ``recall`` and ``precision`` by ``point_no``.

        The curve starts at recall 0 with the precision of the highest threshold.
        """
        return self._points(
            "recall, precision",
            {
                "place = 1": f"0L, 0D, {_PRECISION}",
                "true": f"place, {_RECALL}, {_PRECISION}",
            },
        )

    def summary(self, cutoff: float | Column = DEFAULT_THRESHOLD) -> DataFrame:
        """Return per-group class counts, AUCs, and errors when predicting 1 above ``cutoff``.

        The columns are ``n_examples``, ``n_pos``, ``n_neg``, ``n_wrong``, ``error_rate``,
        ``area_under_roc`` and ``area_under_pr``. Both AUCs are 0 with only negatives and 1 with only
        positives. The error rate and AUCs are null when there are no examples.
        """
        # The previous point is (tp - pos, fp - neg), so the trapezoidal rule needs only this row.
        prev_precision = (
            f"coalesce(try_divide(tp - pos, tp + fp - pos - neg), {_PRECISION})"
        )
        aggregates = {
            "n_pos": "zeroifnull(sum(pos))",
            "n_neg": "zeroifnull(sum(neg))",
            "n_wrong": "zeroifnull(sum(if(answers_one, neg, pos)))",
            "ordered_pairs": "sum(neg * (tp - pos / 2))",
            "precision_mass": f"sum(pos * ({_PRECISION} + {prev_precision}) / 2)",
        }
        predictions = self.counts.withColumn("answers_one", F.col("threshold") > cutoff)
        metric_exprs = (
            "n_pos + n_neg AS n_examples",
            "n_pos",
            "n_neg",
            "n_wrong",
            "try_divide(n_wrong, n_pos + n_neg) AS error_rate",
            f"{_area_sql('ordered_pairs / n_pos / n_neg')} AS area_under_roc",
            f"{_area_sql('precision_mass / n_pos')} AS area_under_pr",
        )
        return aggregate_by_keys(predictions, self.by, aggregates).select(
            *self.by, *map(F.expr, metric_exprs)
        )

    def best_threshold(self) -> DataFrame:
        """Return the ``threshold`` with the best ``f1`` per group, and its precision and recall.

        Ties are broken by the highest threshold.
        """
        best = aggregate_by_keys(
            self.measures(),
            self.by,
            {"best": "max((f1, threshold, precision, recall))"},
        )
        return best.select(
            *self.by, "best.threshold", "best.f1", "best.precision", "best.recall"
        )

    def _select(self, *exprs: str) -> DataFrame:
        return self.counts.select(*self.by, *map(F.expr, exprs))

    def _points(self, axes: str, points: dict[str, str]) -> DataFrame:
        """Emit curve points from a mapping of SQL condition to point number and coordinates.

        Endpoints are emitted from the first and last threshold rows, which avoids a second pass.
        """
        row_exprs = (f"{condition}, {point}" for condition, point in points.items())
        stack_expr = f"stack({len(points)}, {', '.join(row_exprs)}) AS (applies, point_no, {axes})"
        return self._select(stack_expr).filter("applies").drop("applies")


def _filter_valid_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    # Adding zero turns -0.0 into 0.0, so that both fall into the same range.
    columns = F.expr("double(score) + 0 AS threshold"), F.expr(
        "label > 0.5 AS positive"
    )
    return scored.filter(all_finite("score", "label")).select(*by, *columns)


def _f_measure_sql(beta: float) -> str:
    """Build F-beta SQL from counts, using one division so equal fractions give equal doubles."""
    beta_squared = f"{float(beta) ** 2}D"
    return f"(1 + {beta_squared}) * tp / ({beta_squared} * n_pos + tp + fp)"


def _area_sql(area_expr: str) -> str:
    return f"""CASE
        WHEN n_pos > 0 AND n_neg > 0 THEN {area_expr}
        WHEN n_pos > 0 THEN 1
        WHEN n_neg > 0 THEN 0
    END"""
