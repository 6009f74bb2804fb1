"""Top-k per group, the one ranking every leaderboard uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` by ``order``, numbered from 1.

    ``row_number() <= k`` straight on the window lets Spark plan a partial
    ``WindowGroupLimit`` before the exchange, so each task ships at most
    ``k`` rows per group however large or skewed a group is.  With no keys
    the limit is global and Spark plans ``TakeOrderedAndProject``; the rank
    is numbered after the limit, over ``k`` rows only.  ``order`` should end
    in a unique tie-break so that results do not depend on partitioning.
    """
    if not keys:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
