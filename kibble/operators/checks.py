"""Integrity checks that return counts of violations instead of failing mid-write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, key: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """One row: ``violating_keys``, the number of distinct ``key`` values held by several rows.

    As in SQL, a key with any NULL part never conflicts when ``skip_nulls`` is set. The
    grouping aggregates partially on each partition, so a repeated key costs one row per
    partition in the shuffle.
    """
    rows = df
    if skip_nulls:
        for c in key:
            rows = rows.where(F.col(c).isNotNull())
    dup = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violating_keys"))


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_keys``, the rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("null_keys"))


def orphan_report(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: ``null_keys``, ``orphan_rows`` and ``orphan_keys`` of a foreign key.

    The child is first reduced to one row per key value with its row count (a partial
    aggregate), and only those distinct values are joined with the parent keys; a
    fact-sized child therefore never meets the parent row by row.
    """
    per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    marked = per_key.join(parents, "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    )
