"""Neural network jobs for sparse input: validation, training and architecture selection."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewright.jobs.settings import Metrics, JobSettings, JobReport
from scorewright.operators.inspection import network_compatibility_report
from scorewright.operators.network import NETWORK_SEED, NetworkSettings, fit_network
from scorewright.operators.predictions import error_rates
from scorewright.operators.sampling import TEST, TRAIN, VALIDATION
from scorewright.operators.scoring import apply_model, predict_network
from scorewright.sources.models import save_models
from scorewright.sources.screening import (
    BadInputError,
    get_valid_lines,
    read_quarantine,
    require_no_rejects,
    screened,
)
from scorewright.sources.sparse import (
    infer_width,
    parse_fixed_width,
    parse_sparse,
    restrict_classes,
)
from scorewright.sources.text import scan_text
from scorewright.workspace import (
    materialize_as_parquet,
    run_concurrently,
    scratch_released,
)

log = logging.getLogger(__name__)

NETWORK_JOB_SETTINGS = JobSettings(seed=NETWORK_SEED)


@scratch_released()
def train_network(
    spark: SparkSession,
    source: str,
    output: str,
    network: NetworkSettings,
    settings: JobSettings = NETWORK_JOB_SETTINGS,
) -> JobReport:
    """Train a network on a text file, directory tree or line table and report test accuracy.

    The feature width is inferred first and included in the report. A mismatch with the input layer
    logs a warning, or raises in strict mode. Narrower lines are zero-padded. Wider lines and lines
    with a label outside the output layer's classes are quarantined in ``output/rejected`` along
    with other invalid lines.
    """
    with _validated_examples(spark, source, output, network, settings) as (
        valid_df,
        input_metrics,
    ):
        train_df, test_df = settings.sides(valid_df)
        fit = fit_network(train_df, "line_id", network)
        test_summary = error_rates(apply_model(test_df, fit.model)).first()
    metrics = {
        "n_train": fit.n_fitted,
        "n_test": test_summary.n_judged,
        "n_correct": test_summary.n_correct,
        "accuracy": test_summary.accuracy,
    }
    return JobReport(input_metrics | metrics, fit.model)


@scratch_released()
def select_network(
    spark: SparkSession,
    source: str,
    output: str,
    candidates: Sequence[NetworkSettings],
    settings: JobSettings = NETWORK_JOB_SETTINGS,
) -> list[JobReport]:
    """Train all candidates on the same training set and save the best to ``output/model``.

    The best model has the highest validation accuracy, with ties broken by fewest weights. The test
    set is not used for selection, so it gives an unbiased estimate. Each report contains the row
    count and correct prediction count of all three splits, a ``chosen`` flag, and a model named
    after its layer sizes. Input is validated as in ``train_network``.
    """
    io_sizes = {(candidate.layers[0], candidate.n_classes) for candidate in candidates}
    if len(io_sizes) != 1 or len({candidate.layers for candidate in candidates}) < len(
        candidates
    ):
        raise ValueError(
            "Candidates need different layers between the same inputs and classes"
        )
    with _validated_examples(spark, source, output, candidates[0], settings) as (
        valid_df,
        input_metrics,
    ):
        split_df = settings.split_in_three(valid_df)
        fit_candidate = partial(
            fit_network, split_df.filter(F.col("side") == TRAIN), "line_id"
        )
        fits = run_concurrently(
            spark, (partial(fit_candidate, candidate) for candidate in candidates)
        )
        models = [
            replace(fit.model, model_name="-".join(map(str, fit.model.layers)))
            for fit in fits
        ]
        predictions_df = predict_network(split_df, candidates[0].features, models)
        counts = error_rates(predictions_df, ["model_name", "side"]).collect()

    metrics = {
        model.model_name: input_metrics | _split_counts(counts, model.model_name)
        for model in models
    }
    best_model = max(
        models,
        key=lambda m: (metrics[m.model_name]["validation_correct"], -len(m.weights)),
    )
    if fits[0].n_fitted:
        save_models(spark, [best_model], output)
    return [
        JobReport(metrics[model.model_name] | {"chosen": model is best_model}, model)
        for model in models
    ]


def check_inputs(
    spark: SparkSession, source: str, layers: Sequence[int], pattern: str | None = None
) -> DataFrame:
    """Return the ``network_compatibility_report`` for a text file, directory tree or line table.

    Use this to validate input before training. Adds ``source_width``, the maximum feature index
    across all files, and warns if it differs from the input layer size.
    """
    parsed_df = parse_sparse(scan_text(spark, source, pattern))
    report_df = materialize_as_parquet(
        network_compatibility_report(parsed_df, layers[0], layers[-1]), "input-check"
    )
    width = report_df.agg(F.max("file_width")).first()[0] or 0
    _check_width(source, width, layers[0], strict=False)
    return report_df.withColumn("source_width", F.lit(width))


@contextmanager
def _validated_examples(
    spark: SparkSession,
    source: str,
    output: str,
    network: NetworkSettings,
    settings: JobSettings,
) -> Iterator[tuple[DataFrame, Metrics]]:
    """Yield the cached examples valid for the network, with line counts and the inferred width."""
    parsed_df = parse_fixed_width(settings.lines(spark, source), network.layers[0])
    with screened(restrict_classes(parsed_df, network.n_classes), output) as (
        valid_df,
        line_counts,
    ):
        rejected_df = read_quarantine(spark, output)
        # Only rejected lines can be wider than the input layer, so only those are reparsed.
        incompatible_df = get_valid_lines(parse_sparse(rejected_df.drop("reason")))
        width = infer_width(
            valid_df.select("max_index").union(incompatible_df.select("max_index"))
        )
        _check_width(source, width, network.layers[0], settings.strict)
        if settings.strict:
            require_no_rejects(rejected_df)
        yield valid_df, {
            "n_examples": line_counts.n_good,
            "n_rejected": line_counts.n_bad,
            "width": width,
        }


def _check_width(source: str, width: int, n_inputs: int, strict: bool) -> None:
    if width != n_inputs:
        message = f"{source} has {width} features, but the input layer takes {n_inputs}"
        if strict:
            raise BadInputError(message)
        log.warning(message)


def _split_counts(counts: Sequence[Row], model_name: str) -> Metrics:
    counts_by_split = {row.side: row for row in counts if row.model_name == model_name}
    metrics = {}
    for split in (TRAIN, VALIDATION, TEST):
        metrics[f"n_{split}"] = (
            counts_by_split[split].n_judged if split in counts_by_split else 0
        )
        metrics[f"{split}_correct"] = (
            counts_by_split[split].n_correct if split in counts_by_split else 0
        )
    return metrics
