"""Products that customers buy together: how often two names share a basket, and how much more often than chance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.sources.tables import Warehouse

BASKET = ["sale_customer_id", "sale_date"]
#: Names of one basket that are paired in one place; a more crowded basket is cut into blocks of about so many.
BLOCK_NAMES = 512


def basket_names(w: Warehouse) -> DataFrame:
    """The distinct product names of each basket, which is all that a customer bought on one day."""
    sales = w.fact_sales.where("sale_date is not null").select(*BASKET, "sale_product_id").distinct()
    return sales.join(w.dim_product.select("sale_product_id", "product_name"), "sale_product_id").select(*BASKET, "product_name").distinct()


def pairs_in_baskets(names: DataFrame, block_names: int = BLOCK_NAMES, basket: Sequence[str] = BASKET) -> DataFrame:
    """Every pair of names of each basket once: ``product_a`` < ``product_b``. The columns ``basket`` tell baskets apart.

    The names of a crowded basket are dealt to blocks, and every two blocks meet under a key of their own, so
    the pairs of one basket are made in many tasks.
    """
    sizes = names.groupBy(*basket).agg(F.ceil(F.count("*") / block_names).cast("int").alias("blocks"))
    dealt = names.join(sizes, list(basket)).withColumn("block", F.pmod(F.xxhash64("product_name"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(*basket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "product_name")
    cell = [*basket, "low", "high"]
    both = met.withColumnsRenamed({"product_name": "product_a", "block": "block_a"}).join(
        met.withColumnsRenamed({"product_name": "product_b", "block": "block_b"}), cell)
    here = (F.least("block_a", "block_b") == F.col("low")) & (F.greatest("block_a", "block_b") == F.col("high"))
    return both.where((F.col("product_a") < F.col("product_b")) & here).select("product_a", "product_b")


def products_bought_together(w: Warehouse, block_names: int = BLOCK_NAMES) -> DataFrame:
    """One row for each pair of names that share a basket, with baskets of both and of each, and the lift.

    Lift is how many times more baskets hold both than if customers chose them independently.
    """
    names = basket_names(w)
    each = names.groupBy("product_name").agg(F.count("*").alias("n"))
    total = names.select(*BASKET).distinct().agg(F.count("*").cast("double").alias("all_baskets"))
    pairs = pairs_in_baskets(names, block_names).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    pairs = pairs.join(each.toDF("product_a", "baskets_a"), "product_a").join(each.toDF("product_b", "baskets_b"), "product_b")
    lift = F.col("baskets") * total.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH names AS (
    SELECT DISTINCT sale_customer_id, sale_date, product_name FROM fact_sales JOIN dim_product USING (sale_product_id)
    WHERE sale_date IS NOT NULL
), each AS (SELECT product_name, COUNT(*) AS n FROM names GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS baskets
    FROM names a JOIN names b USING (sale_customer_id, sale_date) WHERE a.product_name < b.product_name GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT sale_customer_id, sale_date FROM names)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each a ON a.product_name = product_a JOIN each b ON b.product_name = product_b
"""


def products_bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    return products_bought_together(Warehouse.read(spark, base))
