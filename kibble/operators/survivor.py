"""Keep one whole row per key: the first in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL equal to NULL): the row smallest in ``order``.

    Ordering is ascending with NULLs first, column by column. Columns not named in ``keys``
    or ``order`` are appended to the ordering so that ties resolve deterministically to the
    smallest whole row.

    This is a ``min`` over a struct rather than ``row_number`` over a window: the aggregate
    runs a partial (map-side) step, so a key that holds a large share of the rows is reduced
    on every input partition before the shuffle instead of being sorted in a single task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_first")[c].alias(c) for c in ordered]) \
        .select(*df.columns)
