"""Builders for Spark SQL expression strings.

Each ``Column`` operator makes about a dozen JVM calls, so building a parser or a sum over all
feature pairs that way takes seconds. A SQL string needs only one call.
"""

from __future__ import annotations

from collections.abc import Sequence

# Java regexes. Possessive quantifiers keep matching time linear on very long lines.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"

# A power of two, so scaling is exact; dividing by it brings any double well below overflow.
OVERFLOW_SCALE = "power(2, 512)"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def full_match(text: str, pattern: str) -> str:
    """Test whether the entire text matches. Unlike ``$``, reject a trailing line terminator."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def split_csv_fields(line: str, max_fields: int) -> str:
    """Drop trailing empty CSV fields, then return at most the first ``max_fields`` fields."""
    trimmed = f"if(endswith({line}, ','), trim(TRAILING ',' FROM {line}), coalesce({line}, ''))"
    return f"slice(split({trimmed}, ',', {max_fields + 1}), 1, {max_fields})"


def is_finite(value: str) -> str:
    """Build a null-safe finiteness check. Spark sorts NaN above infinity, so two bounds suffice."""
    return f"({value} > double('-inf') AND {value} < double('inf') AND {value} IS NOT NULL)"


def is_finite_array(values: str) -> str:
    """Test whether an array's min and max are finite. False for a null or empty array."""
    return (
        f"({is_finite(f'array_min({values})')} AND {is_finite(f'array_max({values})')})"
    )


def sigmoid(margin: str) -> str:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return f"(1 / (1 + exp(-({margin}))))"


def dot(weights: str, feature_cols: Sequence[str]) -> str:
    """The sum of an array of weights times the feature columns, first feature first.

    Terms that overflow in both directions would give NaN; those rows are summed scaled down.
    """
    terms = [
        (f"{weights}[{position}]", quoted(name))
        for position, name in enumerate(feature_cols)
    ]
    raw_sum = " + ".join(f"{weight} * {value}" for weight, value in terms)
    scaled_sum = " + ".join(
        f"{weight} * ({value} / {OVERFLOW_SCALE})" for weight, value in terms
    )
    return f"nanvl({raw_sum}, ({scaled_sum}) * {OVERFLOW_SCALE})"
