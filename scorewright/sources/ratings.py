"""Parser for rating CSV lines: categorical ratings followed by a label. No header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import derive_columns
from scorewright.functions.formulas import split_csv_fields
from scorewright.model import feature_names
from scorewright.sources.screening import is_valid_line

RATING_WIDTH = 6
RATING_FEATURES = feature_names(RATING_WIDTH)

# Ordinal encoding of the three ratings and the two labels. Any other token is encoded as 0.
RATING_CODES = {"P": 3.0, "A": 2.0, "N": 1.0, "NB": 1.0, "B": 0.0}


def parse_ratings(
    lines: DataFrame, width: int = RATING_WIDTH, known_only: bool = False
) -> DataFrame:
    """Parse lines, adding ``reason``, ``label`` and the feature columns ``f0``, ``f1``, etc.

    The first ``width`` fields are encoded as features and the next as the label, by exact match.
    Extra fields are ignored. A line is rejected as ``too_few_fields`` if it is too short, or as
    ``unknown_class`` if its encoded label exceeds 1. With ``known_only``, a line with a token
    missing from ``RATING_CODES`` is also rejected, as ``unknown_token``.
    """
    *rating_exprs, label_expr = (
        _encode_token_sql(f"get(fields, {i})") for i in range(width + 1)
    )
    intermediate_exprs = {
        "fields": split_csv_fields("line_text", width + 1),
        "outcome": label_expr,
    }
    known_tokens = ", ".join(f"'{token}'" for token in RATING_CODES)
    reason_expr = f"""CASE
        WHEN size(fields) <= {width} THEN 'too_few_fields'
        WHEN outcome > 1 THEN 'unknown_class'
        WHEN {known_only} AND size(array_except(fields, array({known_tokens}))) > 0 THEN 'unknown_token'
    END"""
    feature_exprs = dict(zip(feature_names(width), rating_exprs))
    return derive_columns(
        lines,
        intermediate_exprs,
        {"reason": reason_expr, "label": "outcome", **feature_exprs},
    )


def count_unknown_tokens(lines: DataFrame, width: int = RATING_WIDTH) -> DataFrame:
    """Count unrecognized tokens on valid lines, grouped by ``field_no`` and ``token``."""
    tokens_expr = split_csv_fields("line_text", width + 1)
    return (
        parse_ratings(lines, width)
        .filter(is_valid_line())
        .selectExpr(f"posexplode({tokens_expr}) AS (field_no, token)")
        .filter(~F.col("token").isin(*RATING_CODES))
        .groupBy("field_no", "token")
        .agg(F.count("*").alias("n"))
    )


def _encode_token_sql(token_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{token}' THEN {code}D" for token, code in RATING_CODES.items()
    )
    return f"CASE {token_expr} {when_clauses} ELSE 0D END"
