"""Running sums over ordered rows, split into chunks so no group has to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_sum(
    df: DataFrame,
    partition: Sequence[str],
    position: str,
    value: str,
    out: str,
    inclusive: bool = True,
    chunk: int = 65536,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``partition`` up to ``position``.

    ``position`` is an integer column (such as a line number). A plain window partitioned by
    ``partition`` would hold a whole file in one task; instead positions are cut into chunks
    of ``chunk`` values. Chunk totals get their own running sum (one row per chunk), and each
    chunk adds its rows' running sum on top, so the largest group any task sorts is one chunk.
    """
    part = list(partition)
    tagged = df.withColumn("_chunk", F.floor(F.col(position) / F.lit(chunk)))
    totals = tagged.groupBy(*part, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_chunk_start", F.coalesce(F.sum("_chunk_total").over(before), F.lit(0))) \
        .drop("_chunk_total")
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*part, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, end)
    return (
        tagged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [*part, "_chunk"])
        .withColumn(out, F.col("_chunk_start") + F.col("_inside"))
        .drop("_chunk", "_chunk_start", "_inside")
    )
