"""Tests for reading directories of text files."""

import gzip
from collections import Counter

import pytest

from scorewright.plans import reading, reading_sql
from scorewright.sources.folders import FileSystemPath
from scorewright.sources.screening import BadInputError
from scorewright.sources.tables import LINES_SCHEMA
from scorewright.sources.text import read_lines, scan_text
from tests.odd_tables import write_table
from tests.support import assert_same_table, get_executed_plan, run_sql, write_files

FILE_PATHS = [
    "data1/5_6a_2b",
    "data2/12_70_40",
    "data1/16_6_2",
    "data1/4_6_2",
    "5_6_2",
    "data1/old/5_6_2",
    "data3/7_7_4/inside",
    "a b+c%20/9_6é_3.txt",
]


def collect_sorted_lines(lines_df):
    return sorted((row.path, row.line_no, row.line_text) for row in lines_df.collect())


def test_read_lines_returns_relative_paths_and_line_numbers(spark, tmp_path):
    files = {
        "top.txt": "one\n\n three \n",
        "a b/c+d%/é.txt": "x\r\ny\rz",
        "empty.txt": "",
    }
    input_dir = write_files(tmp_path / "in [1] {x}", files)
    assert collect_sorted_lines(read_lines(spark, input_dir)) == [
        ("a b/c+d%/é.txt", 1, "x"),
        ("a b/c+d%/é.txt", 2, "y"),
        ("a b/c+d%/é.txt", 3, "z"),
        ("top.txt", 1, "one"),
        ("top.txt", 2, ""),
        ("top.txt", 3, " three "),
    ]


def test_read_lines_accepts_single_compressed_file(spark, tmp_path):
    (tmp_path / "only.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    lines_df = read_lines(spark, (tmp_path / "only.txt.gz").as_uri())
    assert collect_sorted_lines(lines_df) == [
        ("only.txt.gz", 1, "a"),
        ("only.txt.gz", 2, "b"),
    ]


def test_line_numbers_and_ids_are_independent_of_input_splits(spark, tmp_path):
    lines = [
        f"line {line_no}" + "x" * (line_no % 700 == 0) * 9000
        for line_no in range(1, 3001)
    ]
    input_dir = write_files(
        tmp_path, {"long.txt": "\n".join(lines), "short.txt": "a\n"}
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    split_df = read_lines(small_split_session, input_dir)

    assert split_df.rdd.getNumPartitions() > 10
    assert collect_sorted_lines(split_df)[:-1] == [
        ("long.txt", *line) for line in enumerate(lines, start=1)
    ]
    assert sorted(split_df.collect()) == sorted(read_lines(spark, input_dir).collect())
    assert "Exchange hashpartitioning" not in get_executed_plan(split_df)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "*/{[5-9],1[0-5]}_[6-7]*_[2-4]*",
            [FILE_PATHS[0], FILE_PATHS[1], FILE_PATHS[7]],
        ),
        ("data?/[!5]_6_2", ["data1/4_6_2"]),
        ("{data1/old/*,5*}", ["5_6_2", "data1/old/5_6_2"]),
        ("data{1,{2,3}}/1*", ["data2/12_70_40", "data1/16_6_2"]),
        ("5_6_2", ["5_6_2"]),
        ("data1", []),
        ("nothing/*", []),
    ],
)
def test_glob_matches_same_files_in_directory_and_table(
    spark, tmp_path, pattern, expected
):
    input_dir = write_files(tmp_path / "tree", dict.fromkeys(FILE_PATHS, "text\n"))
    table_path = tmp_path / "lines.parquet"
    write_table(
        table_path,
        LINES_SCHEMA,
        [(i, path, 1, "text") for i, path in enumerate(FILE_PATHS)],
    )
    for source in (input_dir, str(table_path)):
        matched_rows = read_lines(spark, source, pattern).collect()
        assert Counter(row.path for row in matched_rows) == Counter(expected)


def test_files_not_matching_glob_are_not_opened(spark, tmp_path):
    # These files are deliberately invalid gzip, so any attempt to read them fails.
    corrupt_files = dict.fromkeys(
        ["a/other.gz", "a/wanted-folder/inner.gz"], "not gzip"
    )
    input_dir = write_files(tmp_path, {"a/wanted.txt": "kept\n", **corrupt_files})
    assert [
        row.line_text for row in scan_text(spark, input_dir, "*/wanted*").collect()
    ] == ["kept"]


def test_listing_prunes_directories_that_cannot_match_glob(
    spark, tmp_path, monkeypatch
):
    listed_dirs = []
    original_entries = FileSystemPath.entries

    def spy_entries(directory, relative_path):
        listed_dirs.append(relative_path)
        return original_entries(directory, relative_path)

    monkeypatch.setattr(FileSystemPath, "entries", spy_entries)
    matched_df = scan_text(
        spark, write_files(tmp_path, dict.fromkeys(FILE_PATHS, "x")), "data[13]/*_[24]"
    )
    assert sorted(row.path for row in matched_df.collect()) == [
        "data1/16_6_2",
        "data1/4_6_2",
    ]
    assert sorted(listed_dirs) == ["", "data1", "data3"]


@pytest.mark.parametrize(
    ("source", "pattern", "expected"),
    [
        ("data[23]", None, ["data2/12_70_40", "data3/7_7_4/inside"]),
        ("d*/o?d", None, ["data1/old/5_6_2"]),
        ("data1/*_2", None, ["16_6_2", "4_6_2"]),
        ("data*", "1*", ["data1/16_6_2", "data2/12_70_40"]),
    ],
)
def test_wildcards_match_at_any_level_of_source_path(
    spark, tmp_path, source, pattern, expected
):
    input_dir = write_files(tmp_path, dict.fromkeys(FILE_PATHS, "text\n"))
    matched_df = scan_text(spark, f"{input_dir}/{source}", pattern)
    assert sorted(row.path for row in matched_df.collect()) == expected


def test_hidden_paths_skipped_by_spark_are_reported(spark, tmp_path, caplog):
    paths = ["a.txt", "_b.txt", "_old/c.txt", "new/.d.txt", "_SUCCESS"]
    input_dir = write_files(tmp_path, dict.fromkeys(paths, "text\n"))
    assert [row.path for row in scan_text(spark, input_dir).collect()] == ["a.txt"]
    assert "3 hidden names" in caplog.text and "_b.txt, _old, new/.d.txt" in caplog.text
    with pytest.raises(BadInputError, match="3 hidden names"):
        read_lines(spark, input_dir, strict=True)
    assert scan_text(spark, input_dir, "a*", strict=True).count() == 1


def test_colon_in_local_filename_raises_clear_error(spark, tmp_path):
    input_dir = write_files(tmp_path, {"08:00.txt": "early\n", "a.txt": "text\n"})
    with pytest.raises(BadInputError, match="rename 08:00.txt"):
        scan_text(spark, input_dir)
    assert scan_text(spark, input_dir, "a*").count() == 1


def test_read_lines_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_lines(session, write_files(tmp_path, {"a.txt": "text\n"})).collect()
    assert session.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reading.scan_text_files, reading_sql.FILE_SIZES),
        (reading.scan_glob, reading_sql.SELECTED_LINES),
        (reading.preview_file_selection, reading_sql.SELECTION_BY_FOLDER),
    ],
    ids=["sizes", "lines", "preview"],
)
def test_text_files_and_equivalent_table_give_same_result(
    spark, small_tables, tmp_path, query, sql
):
    text_sql = "SELECT path, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM numeric_lines"
    file_columns = (
        run_sql(small_tables, f"{text_sql} GROUP BY path").to_pydict().values()
    )
    result_df = query(
        spark, small_tables, write_files(tmp_path, dict(zip(*file_columns)))
    )
    assert_same_table(result_df.toArrow(), run_sql(small_tables, sql))
