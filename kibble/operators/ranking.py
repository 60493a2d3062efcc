"""Top-k, top-k per group, and rows at an extreme value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (ties broken by the later sort columns).

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition keeps its own
    best ``k`` rows and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Up to ``k`` rows per ``group`` in ``order``, numbered 1..k in ``rank`` without gaps.

    A ``row_number() <= k`` filter is planned with a WindowGroupLimit before the shuffle,
    so each partition forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rows_at_extreme(df: DataFrame, column: str, highest: bool = True) -> DataFrame:
    """Every row whose ``column`` equals its maximum (or minimum) over non-NULL values.

    Rows tied at the extreme are all kept, with their multiplicity. The extreme is a one-row
    aggregate joined back with a broadcast semi join, so nothing is collected to the driver.
    Empty when every value is NULL.
    """
    agg = F.max(column) if highest else F.min(column)
    extreme = df.agg(agg.alias("_extreme"))
    return df.join(F.broadcast(extreme), F.col(column) == F.col("_extreme"), "left_semi")
