"""Query discovery and lookup by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from scorewright.plans import (
    curves,
    experiments,
    exports,
    jobs,
    predictions,
    reading,
    sampling,
    scoring,
    streams,
    training,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reading,
    sampling,
    training,
    scoring,
    curves,
    predictions,
    exports,
    experiments,
    jobs,
    words,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
