"""Parse and write the sparse LIBSVM text format: ``label index:value index:value ...``.

Spark's built-in ``libsvm`` reader fails on the first invalid line and does not report the source
of a row, so this module parses lines with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import derive_columns
from scorewright.functions.formulas import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_finite_array,
    full_match,
    quoted,
)
from scorewright.model import feature_names
from scorewright.sources.folders import write_result
from scorewright.sources.screening import SKIPPED

MAX_FEATURE_INDEX = 2**31 - 1

_BODY = "btrim(line_text, ' \t')"
_IS_SKIPPED = "(body = '' OR startswith(body, '#'))"
_IS_WELL_FORMED = full_match(
    "body", f"{NUMBER_PATTERN}(?: ++{INTEGER_PATTERN}:{NUMBER_PATTERN})*+"
)


def parse_sparse(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Parse lines, adding ``reason``, ``label``, ``max_index``, ``indices`` and ``values``.

    Indices must be 1-based, strictly increasing and at most ``width``, if given. Blank lines and
    ``#`` comments are skipped. For an invalid line, ``reason`` is the first failed check:
    ``malformed``, ``index_out_of_range``, ``unordered_indices`` or ``not_finite``.
    """
    intermediate_exprs = {
        "body": _BODY,
        "numbers": f"if({_IS_WELL_FORMED}, cast(split(body, '[ :]+') AS array<double>), NULL)",
        "written": "filter(numbers, (number, place) -> place % 2 = 1)",
    }
    out_of_order = "filter(written, (index, place) -> index <= get(written, place - 1))"
    reason = f"""CASE
        WHEN {_IS_SKIPPED} THEN '{SKIPPED}'
        WHEN numbers IS NULL THEN 'malformed'
        WHEN array_min(written) < 1 OR array_max(written) > {width or MAX_FEATURE_INDEX}
            THEN 'index_out_of_range'
        WHEN size({out_of_order}) > 0 THEN 'unordered_indices'
        WHEN NOT {is_finite_array("numbers")} THEN 'not_finite'
    END"""
    output_exprs = {
        "reason": reason,
        "label": "numbers[0]",
        "max_index": "coalesce(try_cast(array_max(written) AS int), 0)",
        "indices": "try_cast(written AS array<int>)",
        "values": "filter(numbers, (number, place) -> place > 0 AND place % 2 = 0)",
    }
    return derive_columns(lines, intermediate_exprs, output_exprs)


def parse_fixed_width(lines: DataFrame, width: int) -> DataFrame:
    """Parse lines like ``parse_sparse``, into dense features ``f0``, ``f1``, ... (0 if absent).

    Intended for small widths. One regex with a capture group per index validates index range and
    order and aligns the values, which takes less than half the time of array-based parsing.
    """
    indices = range(1, width + 1)
    pattern = f"({NUMBER_PATTERN})" + "".join(
        rf"(?: ++\+?+0*+{index}:({NUMBER_PATTERN}))?+" for index in indices
    )
    replacement = ",".join(f"${group}" for group in range(1, width + 2))
    field_exprs = (
        f"double(nullif(fields[{position}], ''))" for position in range(width + 1)
    )
    intermediate_exprs = {
        "body": _BODY,
        "lined_up": rf"regexp_replace(body, r'\A{pattern}\z', '{replacement}')",
        "fields": "if(lined_up != body, split(lined_up, ','), NULL)",
        "numbers": f"if(fields IS NOT NULL, array({', '.join(field_exprs)}), NULL)",
    }
    out_of_range_pattern = rf" (?! |\+?+0*+(?:{'|'.join(map(str, indices))}):)"
    reason = f"""CASE
        WHEN {is_finite_array("numbers")} THEN NULL
        WHEN numbers IS NOT NULL THEN 'not_finite'
        WHEN {_IS_SKIPPED} THEN '{SKIPPED}'
        WHEN NOT {_IS_WELL_FORMED} THEN 'malformed'
        WHEN body RLIKE r'{out_of_range_pattern}' THEN 'index_out_of_range'
        ELSE 'unordered_indices'
    END"""
    present_indices = (f"if(numbers[{index}] IS NULL, 0, {index})" for index in indices)
    output_exprs = {
        "reason": reason,
        "label": "numbers[0]",
        "max_index": f"greatest(0, {', '.join(present_indices)})",
    }
    feature_exprs = {
        name: f"coalesce(numbers[{index}], 0D)"
        for index, name in zip(indices, feature_names(width))
    }
    return derive_columns(lines, intermediate_exprs, output_exprs | feature_exprs)


def restrict_classes(parsed: DataFrame, n_classes: int) -> DataFrame:
    """Reject valid lines as ``unknown_class`` unless their label is in ``range(n_classes)``."""
    unknown_class_reason = F.when(
        ~F.col("label").isin(*range(n_classes)), "unknown_class"
    )
    return parsed.withColumn("reason", F.coalesce("reason", unknown_class_reason))


def infer_width(examples: DataFrame) -> int:
    """Return the largest feature index in the examples, or 0 if there are no entries."""
    return examples.agg(F.max("max_index")).first()[0] or 0


def entries() -> Column:
    """Return a sparse example's entries as an array of ``(feature_index, feature_value)``."""
    return F.arrays_zip(
        F.col("indices").alias("feature_index"), F.col("values").alias("feature_value")
    )


def write_sparse(examples: DataFrame, features: Sequence[str], output: str) -> str:
    """Write dense examples to ``output/libsvm``, omitting zeros, and return that path.

    Overwrites the output of any previous run.
    """
    entry_exprs = (
        f"if({column} != 0, '{index}:' || string({column}), NULL)"
        for index, column in enumerate(map(quoted, features), start=1)
    )
    output_dir = f"{output}/libsvm"
    lines = examples.selectExpr(
        f"concat_ws(' ', string(label), {', '.join(entry_exprs)})"
    )
    write_result(lines, output_dir, "text")
    return output_dir
