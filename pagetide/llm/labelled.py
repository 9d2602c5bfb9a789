"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 6000


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, set apart for measuring a model: CRC-32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Texts with their label as (text, label), for at most ``max_rows`` labelled ids.

    Held-out ids are never taken, nor ids whose label is null or stated both
    ways.  The ids with the smallest hashes are taken, so the same tables give
    the same sample however they are partitioned.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    # At most max_rows narrow rows, so this side can always be broadcast.
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
