"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.draws import uniform
from scorewright.functions.joins import join_stored_facts
from scorewright.llm.arrays import SLICE_BYTES, slice_by_bytes

DIGEST_BYTES = 16
MAX_ARRAY_OF_COPIES = 2**16


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def raw_text() -> Column:
    """Return the document text as binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return the document text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(raw_text().cast("string"))


def text_digest() -> Column:
    """Return the text's content hash: the first 128 bits of its SHA-256."""
    return F.unhex(F.substring(F.sha2(raw_text(), 256), 1, 2 * DIGEST_BYTES))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"spare_{uuid.uuid4().hex}"


def map_texts(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to the text column in chunks of ``max_bytes`` bytes.

    ``make_transform`` runs once per task and returns a function that maps strings to output values.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[chunk]) for chunk in slice_by_bytes(texts, max_bytes)]
            )

    return F.arrow_udf(transform_batches, schema)(valid_text())


def join_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    size: str,
    **limits: int,
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a struct column, and return the result and that column's name.

    ``lookup_df`` is a materialised table, and ``join_keys`` maps its key columns to expressions on
    ``df``. Unmatched rows get a null struct. ``size`` names the lookup column holding the row count
    per key, which is used to keep hot keys out of the shuffle. Every hot key must therefore appear
    in ``lookup_df``, even if it has no values to add. ``limits`` is passed to ``join_stored_facts``.
    """
    struct_col = temp_column_name()
    temp_keys = {key: temp_column_name() for key in join_keys}
    keyed = df.withColumns({temp_keys[key]: value for key, value in join_keys.items()})
    packed = lookup_df.select(
        *(F.col(key).alias(temp_key) for key, temp_key in temp_keys.items()),
        F.struct(
            *(column for column in lookup_df.columns if column not in join_keys)
        ).alias(struct_col),
    )
    joined = join_stored_facts(
        keyed, packed, list(temp_keys.values()), f"{struct_col}.{size}", **limits
    )
    return joined.drop(*temp_keys.values()), struct_col


def bounded_sample(
    df: DataFrame, key: str, size: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``key``. ``n_rows`` is the approximate input count.

    Rows are prefiltered, as every task would otherwise send ``size`` rows to the final limit task.
    """
    sample_key = uniform(key, seed, "bounded sample")
    return (
        df.filter(sample_key * n_rows < 1.1 * size + 100)
        .orderBy(sample_key)
        .limit(size)
    )


def replicate_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in column ``copies``, then drop it. Counts may be in the billions."""
    offset_col = temp_column_name()
    replica_col = temp_column_name()
    chunk_size = F.lit(MAX_ARRAY_OF_COPIES)
    remaining = F.col(copies) - F.col(offset_col)
    return (
        df.withColumn(
            offset_col, F.explode(F.sequence(F.lit(0), F.col(copies) - 1, chunk_size))
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(1), F.least(remaining, chunk_size)))
        )
        .drop(copies, offset_col, replica_col)
    )
