"""Helpers for Hadoop glob patterns.

``*`` and ``?`` match within one path segment, ``[a-c]`` and ``[!a-c]`` match one character,
``{a,b}`` lists alternatives, and a backslash escapes the next character.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column

_GLOB_TOKEN = re.compile(r"\\.|\[[^\]]+\]|.", re.DOTALL)


def matches_glob(path: Column, glob: str) -> Column:
    """Test whether the entire path matches the glob."""
    return path.rlike(rf"\A(?:{glob_to_regex(glob)})\z")


def glob_to_regex(glob: str) -> str:
    """Convert a glob to a regex that behaves the same in Java and Python."""
    regex, depth = "", 0
    for token in _GLOB_TOKEN.findall(glob):
        if token in ("*", "?"):
            regex += "[^/]*" if token == "*" else "[^/]"
        elif token == "{":
            regex, depth = regex + "(?:", depth + 1
        elif token == "}" and depth:
            regex, depth = regex + ")", depth - 1
        elif token == "," and depth:
            regex += "|"
        elif token == "[":
            raise ValueError(f"Unclosed bracket in file pattern {glob!r}")
        elif token[0] == "[":
            char_class = re.sub(r"[\[&]", r"\\\g<0>", re.sub("^!", "^", token[1:-1]))
            regex += f"(?!/)[{char_class}]"
        else:
            regex += re.escape(token[-1])
    if depth:
        raise ValueError(f"Unclosed brace in file pattern {glob!r}")
    return regex


def split_glob(glob: str) -> list[list[str]]:
    """Expand brace groups containing a slash, then split each resulting glob into path segments."""
    tokens, depth, boundaries = _GLOB_TOKEN.findall(glob), 0, []
    for i, token in enumerate(tokens):
        depth += token == "{"
        if depth == 1 and token in ("{", ",", "}"):
            boundaries = [i] if token == "{" else [*boundaries, i]
        if token == "}" and depth == 1 and "/" in tokens[boundaries[0] : i]:
            prefix, suffix = tokens[: boundaries[0]], tokens[i + 1 :]
            expansions = (
                prefix + tokens[start + 1 : end] + suffix
                for start, end in pairwise(boundaries)
            )
            return [
                segments
                for expansion in expansions
                for segments in split_glob("".join(expansion))
            ]
        depth -= token == "}" and depth > 0
    segments = [""]
    for token in tokens:
        if token == "/":
            segments.append("")
        else:
            segments[-1] += token
    return [segments]


def sibling_files_glob(glob: str) -> str:
    """Return a glob for all files in the directories where ``glob`` could match."""
    alternatives = ("/".join([*segments[:-1], "*"]) for segments in split_glob(glob))
    first, *others = dict.fromkeys(alternatives)
    return "{" + ",".join([first, *others]) + "}" if others else first
