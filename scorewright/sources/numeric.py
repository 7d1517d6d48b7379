"""Parser for numeric CSV lines: features followed by a 0/1 label. No header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.functions.columns import derive_columns
from scorewright.functions.formulas import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    split_csv_fields,
    is_finite_array,
    full_match,
)
from scorewright.model import feature_names

NUMERIC_WIDTH = 5
NUMERIC_FEATURES = feature_names(NUMERIC_WIDTH)


def parse_numeric(lines: DataFrame, width: int = NUMERIC_WIDTH) -> DataFrame:
    """Parse lines, adding ``reason``, ``label`` and the feature columns ``f0``, ``f1``, etc.

    The features are the first ``width`` fields in reverse order and may be padded with spaces and
    tabs. The label is the next field, an unpadded integer. Extra fields are ignored. An invalid
    line gets the first applicable reason: ``too_few_fields``, ``bad_feature``, ``bad_label``
    or ``unknown_class``.
    """
    # Validate with a regex because a cast alone would also accept NaN, 0x1p3 or 1d.
    has_numeric_features = (
        rf"line_text RLIKE r'\A(?:[ \t]*+{NUMBER_PATTERN}[ \t]*+,){{{width}}}+'"
    )
    intermediate_exprs = {
        "fields": split_csv_fields("line_text", width + 1),
        "numbers": f"if({has_numeric_features}, cast(slice(fields, 1, {width}) AS array<double>), NULL)",
        "class_text": f"get(fields, {width})",
        "class_no": f"""CASE
            WHEN class_text = '1' THEN 1D
            WHEN class_text = '0' OR {full_match("class_text", "[+-]?+0++")} THEN 0D
            WHEN {full_match("class_text", "[+]?+0*+1")} THEN 1D
        END""",
    }
    reason_expr = f"""CASE
        WHEN size(fields) <= {width} THEN 'too_few_fields'
        WHEN NOT {is_finite_array("numbers")} THEN 'bad_feature'
        WHEN class_no IS NOT NULL THEN NULL
        WHEN {full_match("class_text", INTEGER_PATTERN)} THEN 'unknown_class'
        ELSE 'bad_label'
    END"""
    feature_exprs = {
        name: f"get(numbers, {width - 1 - i})"
        for i, name in enumerate(feature_names(width))
    }
    return derive_columns(
        lines,
        intermediate_exprs,
        {"reason": reason_expr, "label": "class_no", **feature_exprs},
    )
