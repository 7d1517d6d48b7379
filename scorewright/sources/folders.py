"""Safe output overwrites and file system operations that Spark does not expose.

These use the Hadoop FileSystem API, so they work on any file system the session can read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

COPY_BUFFER_BYTES = 2**20
# Readers skip names that start with an underscore, so they never see a partially merged file.
MERGED_NAME = "_joined"

_SPARK_OUTPUT_GLOB = f"{{_SUCCESS,_temporary,{MERGED_NAME},part-*}}"


def write_result(
    df: DataFrame, path: str, file_format: str = "parquet", complete: bool = True
) -> None:
    """Write ``df`` to ``path``, overwriting any previous complete or partial Spark output.

    Raises ``FileExistsError`` without modifying ``path`` if it is a file or a non-empty directory
    that Spark did not write. Complete output has a ``_SUCCESS`` marker, even on clusters that
    disable markers. To post-process the files, pass ``complete=False`` and call
    ``FileSystemPath.mark_complete`` afterwards.
    """
    target = FileSystemPath(df.sparkSession, path)
    if target.is_file() or (target.holds("*") and not target.holds(_SPARK_OUTPUT_GLOB)):
        raise FileExistsError(
            f"{path} is not an earlier result, so it will not be replaced"
        )
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", complete
    )
    writer.save(path, file_format, mode="overwrite")


class FileSystemPath:
    """A file or directory on a Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._make_path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def exists(self) -> bool:
        """Return whether this exact path exists, without glob expansion."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def folder_path(self) -> str:
        """Return the fully qualified path of this directory, or of the parent if this is a file."""
        return (self._path.getParent() if self.is_file() else self._path).toString()

    def folder_uri(self) -> str:
        """Return ``folder_path`` in the URI format used by file scans, with a trailing slash."""
        return self._make_path(self.folder_path()).toUri().toString().rstrip("/") + "/"

    def entries(self, subdir: str = "") -> list[tuple[str, bool]]:
        """List the entries of this directory, or of ``subdir``, as ``(name, is_dir)`` pairs."""
        statuses = self._files.listStatus(
            self._make_path(f"{self._path.toString()}/{subdir}")
        )
        return [
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        ]

    def holds(self, glob: str) -> bool:
        """Return whether any relative path under this directory matches ``glob``."""
        return len(self._matching(glob)) > 0

    def file_sizes(self, glob: str) -> dict[str, int]:
        """Return the size in bytes of each file matching ``glob``, keyed by relative path."""
        root = f"{self._path.toString()}/"
        statuses = self._matching(glob)
        return {
            status.getPath().toString().removeprefix(root): status.getLen()
            for status in statuses
        }

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concat, which moves no data on HDFS."""
        return self._files.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, names: Sequence[str], target_name: str) -> None:
        """Concatenate files in this directory into a new file. The source files may be deleted.

        Falls back to a buffered stream copy if the file system has no native concat.
        """
        if self.can_concatenate():
            sources = self._gateway.new_array(self._make_path, len(names))
            for i, name in enumerate(names):
                sources[i] = self._child(name)
            self._files.create(self._child(target_name)).close()
            self._files.concat(self._child(target_name), sources)
            return
        copy_bytes = getattr(
            self._gateway.jvm, "org.apache.hadoop.io.IOUtils"
        ).copyBytes
        with closing(self._files.create(self._child(target_name))) as target:
            for name in names:
                with closing(self._files.open(self._child(name))) as source:
                    copy_bytes(source, target, COPY_BUFFER_BYTES)

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker to this directory."""
        self._files.create(self._child("_SUCCESS")).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this directory. ``new_name`` must not already exist."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self._path.toString()}"
            )

    def remove(self, names: Sequence[str]) -> None:
        """Recursively delete the named entries. Use only on paths the caller wrote in this run."""
        for name in names:
            self._files.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._make_path(self._path, name)

    def _matching(self, glob: str) -> Sequence[JavaObject]:
        pattern = self._make_path(f"{escape_glob(self._path.toString())}/{glob}")
        return self._files.globStatus(pattern) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
