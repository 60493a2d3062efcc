"""Change from the previous period present in a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.numbers import percent_change


def change_from_previous(df: DataFrame, order: Sequence[str], measure: str, out: str,
                         partition: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: percent change of ``measure`` from the previous row in ``order``.

    Gaps are not filled: the previous row is the nearest earlier one present. NULL for the
    first row of each partition, when either value is NULL, or when the previous value is 0.
    Callers aggregate to periods first, so each window partition holds one row per period.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(out, percent_change(F.col(measure), F.lag(measure).over(w)))
