"""Counting and top-k ranking shared by the reports.

Rankings sort by count descending, then by key ascending by code point with
NULL last, so ties are broken the same way on every run and partitioning.
``orderBy`` followed by ``limit`` plans as a single TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked(df: DataFrame, count_col: str, key: str | Column, k: int | None = None) -> DataFrame:
    """Order by ``count_col`` descending, then ``key`` ascending (NULL last); keep ``k`` rows."""
    key_col = F.col(key) if isinstance(key, str) else key
    out = df.orderBy(F.col(count_col).desc(), key_col.asc_nulls_last())
    return out.limit(k) if k is not None else out


def count_by(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Rows per value of ``key``; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def top_counts(df: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their row counts."""
    return ranked(count_by(df, key, count_col), count_col, key, k)
