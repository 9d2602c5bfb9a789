"""Incremental selection: state filter, lookback, cursor bounds, newest first.

All are plain predicates on a DataFrame, so on Parquet Catalyst pushes them
into the scan; on a REST source the same bounds are sent as request
parameters (``state``, ``since``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.timestamps import utc_literal


def filter_state(df: DataFrame, state: str, column: str = "state") -> DataFrame:
    """Rows whose state equals ``state`` exactly (case-sensitive; nulls dropped)."""
    return df.where(F.col(column) == F.lit(state))


def since(df: DataFrame, cursor: str, start: dt.datetime) -> DataFrame:
    """Rows with ``cursor`` at or after ``start`` (inclusive, no upper bound)."""
    return df.where(F.col(cursor) >= utc_literal(start))


def since_each(df: DataFrame, starts: DataFrame, key: str, cursor: str, start_col: str) -> DataFrame:
    """Rows at or after the start of their own ``key`` (e.g. per repository).

    ``starts`` has one row per key; keys without a start contribute nothing.
    It is a small dimension, so adaptive execution broadcasts it.
    """
    return df.join(starts, key, "inner").where(F.col(cursor) >= F.col(start_col))


def high_watermark(df: DataFrame, by: list[str], cursor: str, saved: DataFrame | None = None, saved_col: str = "saved") -> DataFrame:
    """Next cursor per ``by``: the greatest of the saved value and the records read.

    Never moves a cursor back: ``greatest`` ignores nulls, so a saved cursor
    with no new records stays, and new records never lower it.
    """
    highs = df.groupBy(*by).agg(F.max(cursor).alias("_high"))
    if saved is None:
        return highs.withColumnRenamed("_high", "cursor_value")
    both = saved.join(highs, by, "full_outer")
    return both.select(*by, F.greatest(F.col(saved_col), F.col("_high")).alias("cursor_value"))


def newest_first(df: DataFrame, cursor: str, key: str, n: int | None = None) -> DataFrame:
    """Order by ``cursor`` then ``key``, both descending; first ``n`` rows if given.

    With ``n`` this plans as a distributed top-k (each task keeps its best
    ``n``), never a global sort of the table.
    """
    ordered = df.orderBy(F.col(cursor).desc(), F.col(key).desc())
    return ordered.limit(n) if n is not None else ordered


def ranked_page(df: DataFrame, cursor: str, key: str, n: int, rank: str = "rank") -> DataFrame:
    """The first page of ``n`` rows newest first, with a 1-based rank."""
    top = newest_first(df, cursor, key, n)
    w = Window.orderBy(F.col(cursor).desc(), F.col(key).desc())
    return top.withColumn(rank, F.row_number().over(w)).orderBy(rank)


def newest_first_per(df: DataFrame, group: str, cursor: str, key: str, n: int, rank: str = "rank") -> DataFrame:
    """Per ``group``, the first ``n`` rows newest first with a rank."""
    w = Window.partitionBy(group).orderBy(F.col(cursor).desc(), F.col(key).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
