"""Column expressions for splitting text into lines and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CR or CRLF. A trailing terminator adds no empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)\r?+\n?+"), 1)


def split_words(line: Column) -> Column:
    """Split a line into words on each space character.

    Leading and interior empty tokens are kept, and trailing ones are dropped. An empty line yields
    one empty token, while a line containing only spaces yields none.
    """
    trimmed = F.rtrim(line)
    is_only_spaces = (trimmed == "") & (line != "")
    return F.when(is_only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )
