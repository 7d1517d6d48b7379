"""Helpers for deriving columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scorewright.functions.formulas import quoted


def derive_columns(
    df: DataFrame, intermediates: Mapping[str, str], outputs: Mapping[str, str]
) -> DataFrame:
    """Add the columns in ``outputs``, evaluating each SQL expression once per row.

    ``intermediates`` are temporary columns that later expressions can reference by name.

    Predicate pushdown inlines a projection's expressions into a downstream filter, re-evaluating
    them for every column reference. Spark cannot push such a filter through a generator, so the
    output columns are produced by one.
    """
    conflicting_columns = [
        name for name in df.columns if name.lower() in {*intermediates, *outputs}
    ]
    if conflicting_columns:
        raise ValueError(
            f"Rename or drop these columns first, as their names are needed: {conflicting_columns}"
        )
    struct_expr = f"struct({', '.join(_aliased_exprs(outputs))})"
    staged_df = df.selectExpr("*", *_aliased_exprs(intermediates))
    return staged_df.selectExpr(
        *map(quoted, df.columns), f"inline(array({struct_expr}))"
    )


def _aliased_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
