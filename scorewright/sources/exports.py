"""Text exports of numeric pairs: predictions and curve points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.folders import FileSystemPath, escape_glob, write_result
from scorewright.sources.parts import merge_part_files


@dataclass(frozen=True)
class ExportSpec:
    """Specification of a two-column text export in a subdirectory of a job's output.

    ``layout`` is a line template with a ``{}`` placeholder per value; doubles round-trip exactly.
    ``order`` is the optional sort column.
    """

    folder: str
    first: str
    second: str
    layout: str = "{}, {}"
    order: str | None = None
    descending: bool = False

    def write(self, df: DataFrame, output: str, single_file: bool = True) -> None:
        """Overwrite the export with ``df``, as one file or as part files named in sort order.

        Tasks sort and write their partitions in parallel. HDFS concatenates the part files without
        moving data; other file systems copy them through a single stream, so use
        ``single_file=False`` for large exports there. ``_SUCCESS`` is written last.
        """
        path = f"{output}/{self.folder}"
        if self.order:
            df = df.orderBy(self.order, ascending=not self.descending)
        write_result(df.select(self._line()), path, "text", complete=not single_file)
        if single_file:
            export_dir = FileSystemPath(df.sparkSession, path)
            merge_part_files(export_dir)
            export_dir.mark_complete()

    def append(self, df: DataFrame, output: str) -> None:
        """Append ``df`` as new part files, leaving existing files unchanged."""
        df.select(self._line()).write.mode("append").text(f"{output}/{self.folder}")

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the exported pairs, one row per line."""
        prefix, separator, _ = self.layout.split("{}")
        pair_text = F.substr("value", F.lit(len(prefix) + 1))
        return spark.read.text(escape_glob(f"{output}/{self.folder}")).select(
            F.substring_index(pair_text, separator, 1).cast("double").alias(self.first),
            F.substring_index(pair_text, separator, -1)
            .cast("double")
            .alias(self.second),
        )

    def _line(self) -> Column:
        prefix, separator, _ = self.layout.split("{}")
        first, second = (
            F.col(name).cast("double") for name in (self.first, self.second)
        )
        return F.concat(F.lit(prefix), first, F.lit(separator), second)


# The directory name, columns and line format of each export.
PREDICTIONS = ExportSpec("res", "label", "prediction")
PREDICTION_LOG = ExportSpec("log", "label", "prediction", layout="{} {}")
READABLE_ROC = ExportSpec(
    "ROC", "fpr", "tpr", layout="FPR: {}, TPR: {}", order="point_no"
)
ROC = ExportSpec("ROC", "fpr", "tpr", order="point_no")
PRECISION_RECALL = ExportSpec("PR", "recall", "precision", order="point_no")
PRECISION = ExportSpec(
    "ACC", "threshold", "precision", order="threshold", descending=True
)
RECALL = ExportSpec("recall", "threshold", "recall", order="threshold", descending=True)
FALSE_POSITIVE_RATE = ExportSpec(
    "fpr", "threshold", "fpr", order="threshold", descending=True
)
F1 = ExportSpec("fmeasure", "threshold", "f1", order="threshold", descending=True)
F_BETA = ExportSpec("fbeta", "threshold", "f_beta", order="threshold", descending=True)
BY_THRESHOLD = (PRECISION, RECALL, FALSE_POSITIVE_RATE, F1, F_BETA)
