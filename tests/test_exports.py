"""Test the contents and write behavior of text file exports."""

import pytest

from scorewright.sources import exports, parts
from scorewright.sources.folders import COPY_BUFFER_BYTES, FileSystemPath
from tests.support import make_df, part_files, write_files


def make_predictions_df(spark, *pairs):
    return make_df(spark, pairs, "label double, prediction double")


def test_single_file_export_overwrites_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    exports.PREDICTIONS.write(
        make_predictions_df(spark, *[(2, 2)] * 20), str(tmp_path), single_file=False
    )
    exports.PREDICTIONS.write(
        make_predictions_df(spark, (1, 0), (1, 0), (0, 0)), str(tmp_path)
    )
    [file] = part_files(tmp_path / "res")
    assert sorted(file.read_text().splitlines()) == ["0.0, 0.0", "1.0, 0.0", "1.0, 0.0"]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("name", ["res", "res/thesis.txt", "res/drafts/part-1.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    output_dir = write_files(tmp_path, {name: "precious"})
    with pytest.raises(FileExistsError):
        exports.PREDICTIONS.write(make_predictions_df(spark, (1, 0)), output_dir)
    assert (tmp_path / name).read_text() == "precious"


@pytest.mark.parametrize("single_file", [True, False])
def test_curves_are_written_in_order(spark, tmp_path, single_file):
    curve = spark.range(500).selectExpr(
        "id AS point_no", "id / 500 AS fpr", "0.5D AS tpr"
    )
    exports.READABLE_ROC.write(curve.repartition(5), str(tmp_path), single_file)
    text = "".join(file.read_text() for file in part_files(tmp_path / "ROC"))
    assert text.splitlines() == [
        f"FPR: {point / 500}, TPR: 0.5" for point in range(500)
    ]


@pytest.fixture(params=["copying", "concatenating"])
def storage(request, spark):
    """Return a session that writes multiple local part files, with or without concat support."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    if request.param == "concatenating":
        # Without its checksum layer, the local file system supports concat like HDFS.
        session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        session.conf.set("fs.file.impl.disable.cache", True)
    assert FileSystemPath(session, "/").can_concatenate() == (
        request.param == "concatenating"
    )
    return session


@pytest.mark.parametrize("n_points", [500, 1, 0])
def test_export_writes_single_ordered_file_on_each_file_system(
    storage, tmp_path, n_points
):
    points = storage.range(n_points, numPartitions=5)
    output_dir = tmp_path / "run [1] 100%"
    curve = points.selectExpr("id AS point_no", "id / 500 AS fpr", "0.5D AS tpr")
    exports.ROC.write(curve.repartition(3), str(output_dir))
    exports.PREDICTIONS.write(
        points.selectExpr("id AS label", "0 AS prediction"), str(output_dir)
    )

    [roc_file], [_] = part_files(output_dir / "ROC"), part_files(output_dir / "res")
    assert roc_file.read_text().splitlines() == [
        f"{point / 500}, 0.5" for point in range(n_points)
    ]
    predictions = exports.PREDICTIONS.read(storage, str(output_dir))
    assert sorted(predictions.collect()) == [(point, 0) for point in range(n_points)]


def test_merges_part_files_in_numeric_order_regardless_of_size(spark, tmp_path):
    part_contents = {
        "part-99999-a": "x" * 3 * COPY_BUFFER_BYTES + "\n",
        "part-100000-a": "last\n",
    }
    parts.merge_part_files(FileSystemPath(spark, write_files(tmp_path, part_contents)))
    [merged_file] = part_files(tmp_path)
    assert merged_file.read_text() == "".join(part_contents.values())


@pytest.mark.parametrize("failing_step", ["concatenate", "rename"])
def test_failed_merge_leaves_no_success_marker_and_can_be_retried(
    storage, tmp_path, monkeypatch, failing_step
):
    def fail(*_):
        raise OSError("A failure made up for the test")

    curve = storage.range(500).selectExpr(
        "id AS point_no", "id / 500 AS fpr", "0.5D AS tpr"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(FileSystemPath, failing_step, fail)
        exports.ROC.write(curve.repartition(3), str(tmp_path))
    assert not (tmp_path / "ROC/_SUCCESS").exists()
    if failing_step == "concatenate":
        assert len(part_files(tmp_path / "ROC")) > 1

    exports.ROC.write(curve, str(tmp_path))
    assert (tmp_path / "ROC/_SUCCESS").exists()
    assert exports.ROC.read(storage, str(tmp_path)).count() == 500


def test_append_preserves_existing_files(spark, tmp_path):
    exports.PREDICTION_LOG.append(make_predictions_df(spark, (1, 0)), str(tmp_path))
    original_contents = {
        file: file.read_text() for file in part_files(tmp_path / "log")
    }
    exports.PREDICTION_LOG.append(
        make_predictions_df(spark, (1, 0), (2, 1)), str(tmp_path)
    )

    assert "".join(original_contents.values()) == "1.0 0.0\n"
    assert {file: file.read_text() for file in original_contents} == original_contents
    log_df = exports.PREDICTION_LOG.read(spark, str(tmp_path))
    assert sorted(log_df.collect()) == [(1, 0), (1, 0), (2, 1)]


def test_doubles_round_trip_without_precision_loss(spark, tmp_path):
    pairs = [(0.1 + 0.2, 5e-324), (-1.7976931348623157e308, 1e-7), (2e23, 1 / 3)]
    exports.PREDICTIONS.write(make_predictions_df(spark, *pairs), str(tmp_path))
    assert sorted(exports.PREDICTIONS.read(spark, str(tmp_path)).collect()) == sorted(
        pairs
    )
