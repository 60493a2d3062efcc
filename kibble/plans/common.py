"""Shared report steps and reference-SQL helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.numbers import decimal_mean
from kibble.sources.tables import Warehouse


def sales_totals(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate sales by ``keys`` before any dimension join.

    Spark does not push aggregates below joins, so reports total the fact by foreign key
    first: the join then sees one row per key instead of one per sale, and a hot key (one
    store with a large share of sales) is reduced map-side instead of skewing a join task.
    Columns: revenue (sum of totals), units (sum of quantities), priced (non-NULL totals),
    orders (rows). Means are rebuilt later from revenue and priced, never from means.
    """
    return fact.groupBy(*keys).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("units"),
        F.count("sale_total_price").alias("priced"),
        F.count(F.lit(1)).alias("orders"),
    )


MEASURES = {"revenue": "decimal(20,2)", "units": "bigint", "priced": "bigint", "orders": "bigint"}


def with_month(fact: DataFrame) -> DataFrame:
    """Sales with calendar year and month, both NULL for undated ones."""
    return fact.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))


def warehouse_totals(w: Warehouse, keys: Sequence[str]) -> DataFrame:
    """:func:`sales_totals` of the warehouse's fact, taken from its stored totals where it has them."""
    stored = w.totals.get(tuple(keys))
    return sales_totals(with_month(w.fact_sales) if "year" in keys else w.fact_sales, keys) if stored is None else stored


def merge_totals(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Totals of several sets of sales as those of all of them together."""
    rows = parts[0].select(*keys, *MEASURES)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*keys, *MEASURES))
    return rows.groupBy(*keys).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()])


def combine_totals(df: DataFrame, keys: Sequence[str], revenue: str = "total_revenue",
                   units: str | None = None, mean: str | None = None,
                   orders: str | None = None) -> DataFrame:
    """Group pre-aggregated totals by ``keys`` and name the combined measures."""
    aggs = [F.sum("revenue").cast("decimal(20,2)").alias(revenue)]
    if units:
        aggs.append(F.sum("units").cast("bigint").alias(units))
    if mean:
        aggs.append(F.sum("priced").alias("_priced"))
    if orders:
        aggs.append(F.sum("orders").cast("bigint").alias(orders))
    out = df.groupBy(*keys).agg(*aggs)
    if mean:
        out = out.withColumn(mean, decimal_mean(revenue, "_priced")).drop("_priced")
    return out


def dated(fact: DataFrame) -> DataFrame:
    """Sales with a date, with calendar year and month."""
    return with_month(fact.where(F.col("sale_date").isNotNull()))


def sql_mean(column: str, scale: int, source_scale: int, out_type: str) -> str:
    """Reference-SQL mean of a decimal column rounded half up to ``scale``, in exact integers."""
    s = f"CAST(SUM({column} * {10 ** source_scale}) AS HUGEINT)"
    n = f"COUNT({column})"
    factor = 10 ** (scale - source_scale)
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) * {factor} + {n}) // (2 * {n}))"
            f" AS DOUBLE) / {10 ** scale} AS {out_type}) END")


def sql_sum_mean(sum_expr: str, count_expr: str, out_type: str = "DECIMAL(14,6)") -> str:
    """Reference-SQL mean from an integer sum of cents and a count, rounded half up to 6 places."""
    return (f"CASE WHEN {count_expr} > 0 THEN CAST(CAST(sign({sum_expr}) * ((2 * abs({sum_expr}) * 10000 + "
            f"{count_expr}) // (2 * {count_expr})) AS DOUBLE) / 1000000 AS {out_type}) END")


MONEY_MEAN_SQL = sql_mean("sale_total_price", 6, 2, "DECIMAL(14,6)")
REVENUE_SQL = "CAST(SUM(sale_total_price) AS DECIMAL(20,2))"
UNITS_SQL = "CAST(SUM(sale_quantity) AS BIGINT)"


def sql_change(cur: str, prev: str) -> str:
    """Reference-SQL percent change in doubles, matching kibble.functions.percent_change."""
    return (f"CASE WHEN CAST({prev} AS DOUBLE) <> 0 THEN (CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE))"
            f" / CAST({prev} AS DOUBLE) * 100.0 END")
