"""An inverted-file (IVF) index of randomly rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import to_binary_array
from scorewright.llm.frames import bounded_sample
from scorewright.workspace import materialize_as_parquet

SAMPLE_VALUES = 2**23
SAMPLE_ROWS_PER_LIST = 64
CLUSTERING_STEPS = 8
ROWS_PER_BATCH = 1024


class VectorIndex(NamedTuple):
    """An IVF index that assigns each vector to the inverted list of its nearest centroid.

    ``entries`` has the columns ``vec_id``, ``vector``, ``list_no``, ``norm`` and ``rotated`` (the
    unit vector multiplied by ``rotation``, as float32).
    """

    entries: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray


def select_valid_vectors(embeddings: DataFrame, dim: int | None = None) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (doubles) for rows with an id and a finite, non-zero vector.

    If ``dim`` is given, filter to that dimension and deduplicate by id, keeping the
    lexicographically smallest vector.
    """
    # NaN sorts above infinity, and a null element makes the NaN check null, which drops the row.
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    vector_col = F.col("embedding").cast("array<double>").alias("vector")
    vectors = (
        embeddings.select(F.col("vec_id").cast("long"), vector_col)
        .filter("vec_id IS NOT NULL AND NOT array_contains(vector, double('nan'))")
        .filter(f"{max_abs} > 0 AND {max_abs} < double('inf')")
    )
    if dim is None:
        return vectors
    matching_vectors = vectors.filter(F.size("vector") == dim)
    return matching_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    embeddings: DataFrame, max_sample_values: int = SAMPLE_VALUES, seed: int = 0
) -> VectorIndex | None:
    """Index all valid vectors of the most common dimension, or return ``None`` if there are none.

    Fits about sqrt(n) centroids with spherical k-means on a hash-based sample of at most
    ``max_sample_values`` scalar values.
    """
    by_dim = select_valid_vectors(embeddings).groupBy(F.size("vector").alias("width"))
    dim_counts = by_dim.agg(F.count_distinct("vec_id").alias("n"))
    dim, n_rows = dim_counts.orderBy(F.desc("n"), "width").first() or (None, 0)
    if not n_rows:
        return None
    vectors = select_valid_vectors(embeddings, dim)
    n_lists = max(
        1, min(math.isqrt(n_rows), max_sample_values // (dim * SAMPLE_ROWS_PER_LIST))
    )
    sample = bounded_sample(
        vectors, "vec_id", n_lists * SAMPLE_ROWS_PER_LIST, n_rows, seed
    )
    centroids = _spherical_kmeans(
        normalize_vectors(to_matrix(sample.toArrow()["vector"], dim))[0], n_lists
    )
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unit_vectors, norms = normalize_vectors(to_matrix(batch["vector"], dim))
            rotated = (unit_vectors @ rotation).astype(np.float32)
            index_columns = {
                "list_no": (unit_vectors @ centroids.T).argmax(axis=1).astype(np.int32),
                "norm": norms,
                "rotated": to_binary_array(
                    rotated.ravel(), np.arange(len(batch) + 1) * 4 * dim
                ),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **index_columns}
            )

    schema = (
        "vec_id long, vector array<double>, list_no int, norm double, rotated binary"
    )
    entries = materialize_as_parquet(
        vectors.mapInArrow(assign_to_lists, schema), "vector-index"
    )
    size_by_list = dict(entries.groupBy("list_no").count().collect())
    list_sizes = np.array(
        [size_by_list.get(list_no, 0) for list_no in range(len(centroids))]
    )
    return VectorIndex(entries, centroids, list_sizes, rotation)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each row-by-centroid similarity matrix fits in memory."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms, rescaling first to avoid overflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / scales
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / scaled_norms, (scales * scaled_norms).ravel()


def _spherical_kmeans(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = unit_vectors[:n_clusters].copy()
    batches = np.array_split(unit_vectors, len(unit_vectors) // ROWS_PER_BATCH + 1)
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches]),
            unit_vectors,
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids
