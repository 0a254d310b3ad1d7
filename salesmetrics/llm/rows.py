"""Joining results back to whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_rows(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``found(doc_id, text_hash, ...)`` to the rows of ``docs`` with that id, which may be null, and text.

    Each row of ``docs`` is held whole in a column ``row``, so that its columns may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    return rows.join(found, rows["_id"].eqNullSafe(found["doc_id"]) & (rows["_hash"] == found["text_hash"]), how)
