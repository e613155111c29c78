"""Ordering, top-k and paging.

Top-k is a sort followed by a limit, which Spark plans as a per-partition
bounded heap and a final merge of at most k rows per partition
(TakeOrderedAndProject); the full input is never sorted. Rank numbers are
attached only after the cut, so the window that numbers them sees at most k
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.position import positioned


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in the given order."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered 1..k in that order."""
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def page(df: DataFrame, order: list[Column], page_no: int, page_size: int, position_col: str = "position") -> DataFrame:
    """Rows (page_no-1)*page_size+1 .. page_no*page_size of the ordering, numbered by position.

    Positions come from the sizes of sorted ranges, so a page far behind costs
    what the first one does.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    last = page_no * page_size
    return positioned(df, order, position_col).where(F.col(position_col).between(last - page_size + 1, last))


def ranked_within(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each partition group, numbered 1..k.

    A rank filter over a window is planned with a partial group limit before
    the shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
