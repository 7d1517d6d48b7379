"""Tests comparing deterministic queries with reference SQL on typical, edge-case and empty tables."""

import pytest

from scorewright.plans import (
    curves,
    curves_sql,
    exports,
    exports_sql,
    predictions,
    predictions_sql,
    reading,
    reading_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    reading.scan_text_files: reading_sql.FILE_SIZES,
    reading.scan_glob: reading_sql.SELECTED_LINES,
    reading.preview_file_selection: reading_sql.SELECTION_BY_FOLDER,
    reading.check_network_inputs: reading_sql.NETWORK_COMPATIBILITY_REPORT,
    reading.scan_numeric_csv: reading_sql.NUMERIC_EXAMPLES,
    reading.scan_categorical_csv: reading_sql.RATING_EXAMPLES,
    reading.scan_libsvm: reading_sql.WIDE_ENTRIES,
    reading.scan_libsvm_fixed_width: reading_sql.FIXED_WIDTH_EXAMPLES,
    reading.preview_rows: reading_sql.FIRST_RATINGS,
    reading.rejected_numeric_lines: reading_sql.BAD_NUMERIC_LINES,
    reading.validate_libsvm_files: reading_sql.SPARSE_FILE_REPORT,
    reading.rejected_sparse_lines: reading_sql.BAD_SPARSE_LINES,
    reading.unknown_rating_tokens: reading_sql.UNKNOWN_TOKENS,
    sampling.count_by_class: sampling_sql.CLASS_DISTRIBUTION,
    sampling.rebalance_fractions: sampling_sql.DOWNSAMPLING_RATES,
    scoring.logistic_score: scoring_sql.POINT_SCORES,
    scoring.logistic_score_sparse: scoring_sql.WIDE_SCORES,
    scoring.mlp_predict_binary: scoring_sql.TWO_CLASS_PREDICTIONS,
    scoring.mlp_predict_multiclass: scoring_sql.THREE_CLASS_PREDICTIONS,
    scoring.evaluate_saved_models: scoring_sql.MODEL_QUALITY,
    scoring.evaluate_wide_models: scoring_sql.WIDE_MODEL_QUALITY,
    scoring.evaluate_saved_networks: scoring_sql.NETWORK_ACCURACY,
    scoring.error_by_file: scoring_sql.ERRORS_BY_FILE,
    curves.threshold_sweep: curves_sql.CONFUSION_BY_THRESHOLD,
    curves.thresholds: curves_sql.THRESHOLDS,
    curves.roc_curve: curves_sql.ROC_CURVE,
    curves.pr_curve: curves_sql.PR_CURVE,
    curves.area_under_roc: curves_sql.AREA_UNDER_ROC,
    curves.area_under_pr: curves_sql.AREA_UNDER_PR,
    curves.precision_by_threshold: curves_sql.PRECISION_BY_THRESHOLD,
    curves.recall_by_threshold: curves_sql.RECALL_BY_THRESHOLD,
    curves.fpr_by_threshold: curves_sql.FPR_BY_THRESHOLD,
    curves.f1_by_threshold: curves_sql.F1_BY_THRESHOLD,
    curves.fbeta_by_threshold: curves_sql.F_HALF_BY_THRESHOLD,
    curves.roc_curve_by_cohort: curves_sql.ROC_CURVE_BY_COHORT,
    curves.areas_by_cohort: curves_sql.AREAS_BY_COHORT,
    curves.best_threshold_by_cohort: curves_sql.BEST_THRESHOLD_BY_COHORT,
    predictions.error_and_accuracy: predictions_sql.ERRORS_BY_RUN,
    predictions.misclassified_rows: predictions_sql.MISCLASSIFIED_PREDICTIONS,
    predictions.confusion_counts: predictions_sql.CONFUSION_BY_RUN,
    exports.export_predictions_text: exports_sql.LINE_COUNTS_BY_PAIR,
    exports.export_roc_text: exports_sql.ROC_POINTS,
    exports.write_append: exports_sql.LINE_COUNTS_BY_PAIR,
    exports.convert_csv_to_libsvm: exports_sql.CONVERTED_EXAMPLES,
    words.count_words: words_sql.WORD_COUNTS,
    streams.job_stream_word_count: streams_sql.WORDS_BY_BATCH,
    streams.stream_new_files: streams_sql.NEW_LINES,
    streams.stream_micro_batches: streams_sql.BATCH_SIZES,
    streams.stream_top_words: streams_sql.TOP_WORDS_BY_BATCH,
    streams.stream_word_totals: streams_sql.WORD_TOTALS,
    streams.stream_score_lines: streams_sql.SCORED_LINES,
    streams.stream_error_by_hour: streams_sql.ERRORS_BY_HOUR,
}


@pytest.mark.parametrize("source", ["tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, source):
    tables_dir = request.getfixturevalue(source)
    assert_same_table(
        query(spark, tables_dir).toArrow(),
        run_sql(tables_dir, REFERENCE_SQL_BY_QUERY[query]),
    )
