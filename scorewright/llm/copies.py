"""Exact deduplication, used as a first pass by the more expensive deduplication methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.frames import doc_id, join_lookup, temp_column_name, text_digest


def distinct_texts(df: DataFrame, *derived_cols: str) -> DataFrame:
    """Return one row per ``digest``, keeping ``derived_cols``, which must depend only on the text.

    Each row has the minimum ``doc_id`` (null only if all ids are null), the number of rows with
    that id (``n_firsts``) and the total row count for the digest (``n_rows``).
    """
    counts_by_id = df.groupBy("digest", *derived_cols, "doc_id").count()
    return counts_by_id.groupBy("digest", *derived_cols).agg(
        F.min("doc_id").alias("doc_id"),
        F.coalesce(F.min_by("count", "doc_id"), F.sum("count")).alias("n_firsts"),
        F.sum("count").alias("n_rows"),
    )


def select_representative_rows(
    docs: DataFrame, distinct_df: DataFrame
) -> tuple[DataFrame, str]:
    """Return one row with ``text`` per entry in ``distinct_df``, and the lookup struct's column name.

    ``distinct_df`` is a materialised table with the output schema of ``distinct_texts``.
    """
    df = docs.select(doc_id(), "text")
    joined, struct_col = join_lookup(
        df, {"digest": text_digest(), "doc_id": doc_id()}, distinct_df, "n_firsts"
    )
    lookup = F.col(struct_col)
    representatives = joined.filter(lookup.isNotNull())
    if distinct_df.filter("n_firsts > 1").isEmpty():
        return representatives, struct_col
    return deduplicate_by_text(representatives, lookup["n_firsts"] > 1), struct_col


def deduplicate_by_text(docs: DataFrame, is_candidate: Column) -> DataFrame:
    """Deduplicate the rows matching ``is_candidate`` by text. Only those rows are shuffled."""
    rank_col = temp_column_name()
    row_number = F.row_number().over(
        Window.partitionBy(text_digest()).orderBy("doc_id")
    )
    deduplicated = (
        docs.filter(is_candidate)
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
    )
    return docs.filter(~is_candidate).union(deduplicated.drop(rank_col))
