"""Dense surrogate keys that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.sources.tables import ensure_checkpoint_dir

DEFAULT_BUCKETS = 4096


def assign_dense_keys(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    offset: Column | int = 0,
    buckets: int = DEFAULT_BUCKETS,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``key`` numbering the rows ``offset + 1 .. offset + n``, each value once.

    ``order`` must identify rows uniquely (NULL equal to NULL), as the deduplicated members
    of a dimension do. The numbering is a pure function of the rows and ``buckets``, so the
    same input always gets the same keys whatever its partitioning, and a lost partition is
    recomputed with identical keys.

    How it scales: rows are spread over ``buckets`` content-hash buckets; each bucket is
    numbered by a window partitioned on the bucket (no global sort, no single partition), and
    a bucket's starting offset is the running total of the bucket sizes before it. Only the
    ``buckets``-row table of sizes is ordered in one place, and it is broadcast back. The rows
    are stored once they are numbered within their buckets, so that ``df`` is computed once.
    ``offset`` may be a column expression, such as a scalar subquery on the existing maximum
    key, so appended members continue after existing ones.

    With ``groups`` (columns without NULLs), all rows of a smaller group come before those of a larger
    one. They get the keys that numbering one group after the other would give them.
    """
    order, place = list(order), [*groups, "_bucket"]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*place).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ensure_checkpoint_dir(df.sparkSession)
    numbered = tagged.withColumn("_pos", F.row_number().over(within)).checkpoint()
    sizes = numbered.groupBy(*place).agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a bounded table, ordered in a single partition and broadcast.
    # With groups it holds as many rows for each of them, and how it is joined is left to Spark.
    starts = _sizes_before(sizes, ["_bucket"], "_start", groups)
    starts = starts if groups else F.broadcast(starts)
    numbered = numbered.join(starts, place)
    base = offset if isinstance(offset, Column) else F.lit(offset)
    if groups:
        totals = sizes.groupBy(*groups).agg(F.sum("_size").alias("_size"))
        numbered = numbered.join(_sizes_before(totals, groups, "_group_start"), list(groups))
        base = base + F.col("_group_start")
    return numbered.withColumn(key, (base + F.col("_start") + F.col("_pos")).cast("bigint")) \
        .drop("_bucket", "_pos", "_start", "_group_start")


def _sizes_before(sizes: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()) -> DataFrame:
    """Replace ``_size`` by ``name``: the total of the sizes before it, in ``order``."""
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(name, F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
