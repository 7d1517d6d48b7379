"""File discovery for text sources, pruning directories that cannot contain a match."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from scorewright.functions.globs import split_glob, glob_to_regex
from scorewright.sources.folders import FileSystemPath

# Metadata and temporary files that Spark and Hadoop write alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_"
)
_FIRST_WILDCARD_LEVEL = re.compile(r"[^/]*[*?\[{]")


@dataclass
class FileListing:
    """Paths relative to ``root``: readable ``files`` and ``hidden`` paths that Spark ignores."""

    root: str
    files: list[str] = field(default_factory=list)
    hidden: list[str] = field(default_factory=list)


def split_root_and_pattern(
    spark: SparkSession, source: str, pattern: str | None
) -> tuple[str, str | None]:
    """Move any wildcards in ``source`` into the pattern. An existing path is treated as literal."""
    wildcard = _FIRST_WILDCARD_LEVEL.search(source)
    if not wildcard or FileSystemPath(spark, source).exists():
        return source, pattern
    root = source[: wildcard.start()] or "."
    source_glob = source[wildcard.start() :].rstrip("/")
    return root, source_glob if pattern is None else f"{source_glob}/{pattern}"


def list_files(
    spark: SparkSession, source: str, pattern: str | None = None
) -> FileListing:
    """List the files under ``source``, optionally filtering their relative paths by ``pattern``."""
    root, full_pattern = split_root_and_pattern(spark, source, pattern)
    root_dir = FileSystemPath(spark, root)
    alternatives = [
        [re.compile(glob_to_regex(segment)) for segment in segments]
        for segments in (split_glob(full_pattern) if full_pattern is not None else [[]])
    ]

    def should_include(parts: list[str], is_dir: bool) -> bool:
        depths = [
            len(regexes)
            for regexes in alternatives
            if all(map(re.Pattern.fullmatch, regexes, parts))
        ]
        if pattern is None:
            return any(is_dir or len(parts) >= depth for depth in depths)
        return any(
            len(parts) < depth if is_dir else len(parts) == depth for depth in depths
        )

    listing = FileListing(root_dir.folder_path())
    pending_dirs = [[]]
    while pending_dirs:
        dir_parts = pending_dirs.pop()
        for name, is_dir in root_dir.entries("/".join(dir_parts)):
            parts = [*dir_parts, name]
            if _METADATA_FILE_PATTERN.fullmatch(name) or not should_include(
                parts, is_dir
            ):
                continue
            if name.startswith(".") or name.startswith("_") and "=" not in name:
                listing.hidden.append("/".join(parts))
            elif is_dir:
                pending_dirs.append(parts)
            else:
                listing.files.append("/".join(parts))
    return listing
