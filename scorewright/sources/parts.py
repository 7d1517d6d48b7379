"""Merge a directory's part files into one file on any file system that Hadoop can write to."""

from __future__ import annotations

from scorewright.sources.folders import MERGED_NAME, FileSystemPath


def merge_part_files(directory: FileSystemPath) -> None:
    """Replace the part files that the caller has just written with a single merged file."""
    sizes = directory.file_sizes("part-*")
    part_names = sorted(sizes, key=lambda name: (int(name.split("-")[1]), name))
    non_empty_parts = [name for name in part_names if sizes[name]]
    if len(non_empty_parts) < 2:
        directory.remove(
            [
                name
                for name in part_names
                if name not in (non_empty_parts or part_names[:1])
            ]
        )
        return
    directory.concatenate(non_empty_parts, MERGED_NAME)
    directory.remove(part_names)
    directory.rename(MERGED_NAME, part_names[0])
