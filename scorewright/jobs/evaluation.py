"""Evaluate a binary classifier from its scores and export its metric curves as text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from scorewright.model import DEFAULT_THRESHOLD
from scorewright.operators.curves import DEFAULT_BETA, ThresholdSweep
from scorewright.sources import exports
from scorewright.sources.exports import ExportSpec
from scorewright.workspace import cached, run_concurrently, scratch_released

ALL_CURVES = (exports.READABLE_ROC, exports.PRECISION_RECALL, *exports.BY_THRESHOLD)


@scratch_released()
def evaluate_scores(
    scored: DataFrame,
    output: str,
    curves: Sequence[ExportSpec] = ALL_CURVES,
    *,
    cutoff: float = DEFAULT_THRESHOLD,
    beta: float = DEFAULT_BETA,
    single_file: bool = True,
) -> Row:
    """Compute ``curves`` from the ``score`` and ``label`` columns and write them under ``output``.

    Returns the ``ThresholdSweep.summary`` row. The threshold sweep runs once, so the summary and
    all exported files are based on the same counts.
    """
    sweep = ThresholdSweep.exact(scored, store=True)

    def write_curve(curve: ExportSpec) -> None:
        curve.write(_get_curve_df(curve, sweep, beta), output, single_file)

    with cached(sweep.counts):
        summary = sweep.summary(cutoff).first()
        run_concurrently(
            scored.sparkSession, (partial(write_curve, curve) for curve in curves)
        )
    return summary


def _get_curve_df(curve: ExportSpec, sweep: ThresholdSweep, beta: float) -> DataFrame:
    if curve in exports.BY_THRESHOLD:
        return sweep.measures(beta)
    return sweep.pr_curve() if curve == exports.PRECISION_RECALL else sweep.roc_curve()
