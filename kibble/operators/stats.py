"""Correlation and least-squares fits as plain aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAN = float("nan")


def _varies(column: str) -> Column:
    """Whether a column holds different values. A merged variance can't tell: partial sums of equal
    values leave a rounding residue above zero."""
    return F.coalesce(F.min(column) < F.max(column), F.lit(False)).alias(f"{column}_varies")


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` pairs and their population Pearson correlation ``r``.

    Pairs with a NULL are dropped first (``stddev_pop`` alone would keep half-empty pairs).
    ``r`` is NaN for fewer than two pairs or a zero variance, instead of a division error.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    s = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"),
                  F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), _varies("x"), _varies("y"))
    ok = F.col("x_varies") & F.col("y_varies")
    return s.select("n", F.when(ok, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
                    .otherwise(F.lit(NAN)).alias("r"))


def least_squares(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n``, ``slope``, ``intercept`` and ``r_squared`` of y = intercept + slope * x.

    Uses pairs with both values present; the three fitted values are NaN for fewer than two
    pairs or a constant x. r_squared is 1.0 when y is constant but x varies (a perfect fit).
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    s = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"),
                  F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                  F.avg("x").alias("mx"), F.avg("y").alias("my"), _varies("x"), _varies("y"))
    ok = F.col("x_varies")
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("y_varies"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0))
    return s.select(
        "n",
        F.when(ok, slope).otherwise(F.lit(NAN)).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).otherwise(F.lit(NAN)).alias("intercept"),
        F.when(ok, r2).otherwise(F.lit(NAN)).alias("r_squared"),
    )
