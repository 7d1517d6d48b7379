"""Convert feature columns to MLlib vectors for use with ``pyspark.ml`` estimators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def dense_vector(feature_cols: Iterable[str | Column]) -> Column:
    """Assemble feature columns into a dense vector, in the given order."""
    return array_to_vector(F.array(*feature_cols))


def sparse_vector(active_indices: Broadcast) -> Column:
    """Build a sparse vector from ``indices`` and ``values``, with one dimension per active index.

    ``active_indices`` holds a sorted array of every index with a non-zero value. No SQL function or
    cast creates a sparse vector, so Arrow batches are mapped to the ``VectorUDT`` schema instead.
    """
    vector_fields = list(to_arrow_type(VectorUDT()))

    @F.arrow_udf(VectorUDT())
    def vectors(indices: pa.Array, values: pa.Array) -> pa.Array:
        flat_values = values.flatten().to_numpy()
        nonzero_positions = np.flatnonzero(flat_values)
        offsets = np.searchsorted(
            nonzero_positions, values.offsets.to_numpy() - values.offsets[0].as_py()
        )
        vector_indices = np.searchsorted(
            active_indices.value, indices.flatten().to_numpy()[nonzero_positions]
        )
        field_arrays = [
            np.zeros(len(values), np.int8),
            np.full(len(values), len(active_indices.value), np.int32),
            pa.ListArray.from_arrays(
                offsets, vector_indices.astype(np.int32), vector_fields[2].type
            ),
            pa.ListArray.from_arrays(
                offsets, flat_values[nonzero_positions], vector_fields[3].type
            ),
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=vector_fields)

    return vectors("indices", "values")
