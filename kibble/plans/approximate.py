"""Approximate reports (distinct counts, quantiles, sampled totals) and the heaviest products.

The approximate ones answer questions whose exact form needs a large shuffle (every distinct
customer per store, every sale total per month) with a bounded summary per task instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.common import dated
from kibble.sources.tables import Warehouse, read_staging

# HyperLogLog++ relative standard deviation; 5% error is then five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of each month's sales.
QUANTILE_ACCURACY = 10_000
# A product is heavy above this share of all units.
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
# Hashed ids are dealt over this many steps, of which the sample takes its fraction.
SAMPLE_STEPS = 1_000_000


def approx_distinct_customers_per_store(staging: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customer e-mails per store e-mail (NULL one group).

    HyperLogLog++ registers are combined map-side, so even the store holding a large share
    of the rows sends one small sketch per task to the final merge.
    """
    return staging.groupBy("store_email").agg(
        F.approx_count_distinct("customer_email", DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_sale_total_quantiles_by_month(w: Warehouse) -> DataFrame:
    """Per calendar month: priced dated sales, and approximate 50th, 90th and 99th
    percentile sale totals, each a total that occurs in that month."""
    sales = dated(w.fact_sales.select("sale_date", "sale_total_price")) \
        .where(F.col("sale_total_price").isNotNull())
    q = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = sales.groupBy("year", "month").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("sales").cast("bigint"),
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_products(w: Warehouse) -> DataFrame:
    """Products whose units exceed ``HEAVY_SHARE`` of all units, with their units.

    Units are totalled map-side, so the shuffle carries one row per product and task. The
    total is a one-row scalar subquery, not a value pulled to the driver.
    """
    fact = w.fact_sales.select("sale_product_id", "sale_quantity").where(F.col("sale_quantity").isNotNull())
    total = fact.select(F.sum("sale_quantity").cast("double")).scalar()
    units = fact.groupBy("sale_product_id").agg(F.sum("sale_quantity").cast("double").alias("approx_units"))
    return units.where(F.col("approx_units") > total * F.lit(HEAVY_SHARE))


def sampled_store_revenue(w: Warehouse, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per store, revenue estimated from a sample of sales: the kept totals' sum divided by
    ``fraction``. A sale is kept when a seeded hash of its id falls below the fraction, so the
    sample depends on the ids alone, not on how files are split into tasks."""
    place = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(SAMPLE_STEPS))
    kept = w.fact_sales.where(place < int(fraction * SAMPLE_STEPS)).select("sale_store_id", "sale_total_price")
    return kept.groupBy("sale_store_id").agg(
        (F.sum(F.col("sale_total_price").cast("double")) / F.lit(fraction)).alias("est_revenue"))


def approx_distinct_customers_per_store_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_customers_per_store(read_staging(spark, base))


def approx_sale_total_quantiles_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_sale_total_quantiles_by_month(Warehouse.read(spark, base))


def approx_heavy_products_job(spark: SparkSession, base: str) -> DataFrame:
    return heavy_products(Warehouse.read(spark, base))


def sampled_store_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return sampled_store_revenue(Warehouse.read(spark, base))
