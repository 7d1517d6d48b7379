"""Tests for the numeric, ratings and sparse parsers and for invalid line handling."""

import random

import pytest
from pyspark.ml.functions import vector_to_array

from scorewright.functions.vectors import sparse_vector
from scorewright.model import feature_names
from scorewright.plans import reading
from scorewright.sources.numeric import parse_numeric
from scorewright.sources.ratings import parse_ratings
from scorewright.sources.screening import (
    BadInputError,
    LineCounts,
    get_rejected_lines,
    get_valid_lines,
    read_quarantine,
    screened,
)
from scorewright.sources.sparse import (
    infer_width,
    parse_fixed_width,
    parse_sparse,
    restrict_classes,
    write_sparse,
)
from scorewright.sources.tables import read_table
from tests.odd_tables import SPARSE_LINES
from tests.support import (
    make_examples_df,
    get_executed_plan,
    make_lines_df,
    generate_logistic_examples,
    write_files,
)


def test_numeric_features_are_reversed_and_extra_fields_ignored(spark):
    example = get_valid_lines(
        parse_numeric(make_lines_df(spark, ["1,2,3,4,5,1,extra"]))
    ).first()
    assert [example[name] for name in ["label", *feature_names(5)]] == [
        1,
        5,
        4,
        3,
        2,
        1,
    ]


def test_invalid_numeric_line_reports_first_rejection_reason(spark):
    cases = {"1,x,": "too_few_fields", "1,x,y": "bad_feature", "1,2,1.0": "bad_label"}
    cases |= {"1,2,-1": "unknown_class", "1,2,01": None}
    parsed_rows = parse_numeric(make_lines_df(spark, cases), width=2).collect()
    assert {row.line_text: row.reason for row in parsed_rows} == cases


def test_rating_tokens_are_encoded_by_exact_match(spark):
    example = get_valid_lines(
        parse_ratings(make_lines_df(spark, ["P,A,N,p, P,B,NB"]))
    ).first()
    assert [example[name] for name in [*feature_names(6), "label"]] == [
        3,
        2,
        1,
        0,
        0,
        0,
        1,
    ]


def test_known_only_rejects_unknown_rating_tokens(spark):
    cases = {"P,A,NB,extra": None, "P,a,NB": "unknown_token", "P,A,?": "unknown_token"}
    parsed_rows = parse_ratings(
        make_lines_df(spark, cases), width=2, known_only=True
    ).collect()
    assert {row.line_text: row.reason for row in parsed_rows} == cases


@pytest.mark.parametrize("width", [1, 5, 12])
def test_sparse_and_fixed_width_parsers_agree(spark, width):
    # Generate synthetic lines by randomly concatenating valid and malformed fragments.
    rng = random.Random(width)
    prefixes = ["0", "1", "-1.5", " 1e2", "x", "#", ""]
    fragments = [f" {index}:{index / 4}" for index in range(14)]
    fragments += [" +01:0", " 2:1e999", " ", "\t", ":"]
    random_lines = [
        rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randrange(4)))
        for _ in range(3000)
    ]
    lines_df = make_lines_df(spark, SPARSE_LINES + random_lines)
    sparse_rows = parse_sparse(lines_df, width).orderBy("line_id").collect()
    fixed_width_rows = parse_fixed_width(lines_df, width).orderBy("line_id").collect()

    assert len({row.reason for row in sparse_rows}) == 6
    for sparse_row, fixed_width_row in zip(sparse_rows, fixed_width_rows, strict=True):
        assert sparse_row.reason == fixed_width_row.reason, sparse_row.line_text
        if sparse_row.reason is None:
            values_by_index = dict(zip(sparse_row.indices, sparse_row["values"]))
            dense_values = [
                values_by_index.get(index, 0.0) for index in range(1, width + 1)
            ]
            assert [
                fixed_width_row[name] for name in feature_names(width)
            ] == dense_values
            assert (sparse_row.label, sparse_row.max_index) == (
                fixed_width_row.label,
                fixed_width_row.max_index,
            )


@pytest.mark.parametrize(
    "parse", [parse_numeric, parse_ratings, parse_sparse, parse_fixed_width]
)
def test_rejects_null_line(spark, parse):
    assert get_rejected_lines(parse(make_lines_df(spark, [None]), 2)).count() == 1


def test_width_is_inferred_from_valid_lines_only(spark):
    lines_df = make_lines_df(spark, ["1 1:0.5 3:0", "0", "1 9:1 8:1"])
    assert infer_width(get_valid_lines(parse_sparse(lines_df))) == 3


def test_write_sparse_round_trips_through_libsvm_reader(spark, tmp_path):
    features, labels = generate_logistic_examples(50, [1, -1, 1])
    features[::3, 1] = features[0] = 0
    output_dir = write_sparse(
        make_examples_df(spark, features, labels), feature_names(3), str(tmp_path)
    )
    loaded_df = spark.read.format("libsvm").option("numFeatures", 3).load(output_dir)
    assert sorted(
        (row.label, *row.features.toArray()) for row in loaded_df.collect()
    ) == sorted(zip(labels, *features.T))


def test_sparse_vectors_match_libsvm_reader(spark, tmp_path):
    lines = ["1 1:0.30000000000000004 4:-5e-324", "0", "# a remark", "-1 2:0  3:1e300"]
    input_dir = write_files(tmp_path, {"a.txt": "\n".join(lines)})
    expected_df = spark.read.format("libsvm").option("numFeatures", 5).load(input_dir)
    examples_df = get_valid_lines(parse_sparse(make_lines_df(spark, lines)))
    broadcast_indices = spark.sparkContext.broadcast([1, 2, 3, 4, 5])
    actual_df = examples_df.select(
        "label", vector_to_array(sparse_vector(broadcast_indices))
    )
    assert (
        actual_df.collect()
        == expected_df.select("label", vector_to_array("features")).collect()
    )


def test_validation_counts_lines_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path
):
    lines_df = make_lines_df(spark, ["1 1:1", "# remark", " 1 0:1 ", "3 1:1"])
    with screened(restrict_classes(parse_sparse(lines_df), 2), str(tmp_path)) as (
        examples_df,
        counts,
    ):
        assert [row.line_no for row in examples_df.collect()] == [1]
    assert counts == LineCounts(n_files=1, n_lines=4, n_good=1, n_bad=2)
    rejected_df = read_quarantine(spark, str(tmp_path)).select(
        "line_no", "line_text", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (3, " 1 0:1 ", "index_out_of_range"),
        (4, "3 1:1", "unknown_class"),
    ]


def test_strict_mode_error_identifies_first_invalid_line(spark, tmp_path):
    valid_df = parse_sparse(make_lines_df(spark, ["1", ""]))
    invalid_df = parse_sparse(make_lines_df(spark, ["1", "x", "y"]))
    with screened(valid_df, str(tmp_path), strict=True) as (_, counts):
        assert counts.n_good == 1
    with pytest.raises(
        BadInputError, match=r"2 bad lines, the first at a.txt:2 \(malformed\)"
    ):
        with screened(invalid_df, str(tmp_path), strict=True):
            pytest.fail("A strict load must not hand out examples")


@pytest.mark.parametrize(
    "query", [reading.rejected_numeric_lines, reading.validate_libsvm_files]
)
def test_validation_queries_support_strict_mode(
    spark, small_tables, empty_tables, query
):
    assert query(spark, empty_tables, strict=True).count() == 0
    with pytest.raises(BadInputError):
        query(spark, small_tables, strict=True)


def test_filters_do_not_duplicate_parsing_in_plan(spark, small_tables):
    examples_df = get_valid_lines(
        parse_numeric(read_table(spark, small_tables, "numeric_lines"))
    )
    assert (
        get_executed_plan(examples_df.filter("label = 1 AND f0 > f1")).count("split(")
        == 1
    )
