"""Store and seller reports: top stores, city and country sales, checks and revenue shares.

Sales are totalled per store key before meeting the store dimension, so a flagship store
with a large share of all sales is reduced map-side and never skews a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.ranking import top_k, top_k_per_group
from kibble.plans.common import MONEY_MEAN_SQL, REVENUE_SQL, UNITS_SQL, combine_totals, warehouse_totals
from kibble.sources.tables import Warehouse


def _store_totals(w: Warehouse, *columns: str) -> DataFrame:
    per_store = warehouse_totals(w, ["sale_store_id"])
    return per_store.join(w.dim_store.select("sale_store_id", *columns), "sale_store_id")


def top_stores_by_revenue(w: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` (name, e-mail) stores with the highest revenue; ties to the smaller name,
    then e-mail (NULL first); NULL revenue last."""
    groups = combine_totals(_store_totals(w, "store_name", "store_email"), ["store_name", "store_email"])
    return top_k(groups, [F.col("total_revenue").desc_nulls_last(), F.col("store_name").asc_nulls_first(),
                          F.col("store_email").asc_nulls_first()], k) \
        .select("store_name", "store_email", "total_revenue")


TOP_STORES_BY_REVENUE_SQL = f"""
SELECT s.store_name, s.store_email, {REVENUE_SQL} AS total_revenue
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
GROUP BY s.store_name, s.store_email
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS FIRST, store_email ASC NULLS FIRST
LIMIT 5
"""


def sales_by_city(w: Warehouse) -> DataFrame:
    """Revenue and units per store city; same-named cities merge. Descending by both."""
    out = combine_totals(_store_totals(w, "store_city"), ["store_city"], revenue="total_sales",
                         units="total_quantity")
    return out.select(F.col("store_city").alias("city"), "total_sales", "total_quantity") \
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("total_quantity").desc_nulls_last())


SALES_BY_CITY_SQL = f"""
SELECT s.store_city AS city, {REVENUE_SQL} AS total_sales, {UNITS_SQL} AS total_quantity
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
GROUP BY s.store_city
"""


def sales_by_store_country(w: Warehouse) -> DataFrame:
    """Revenue and units per store country, descending by both."""
    out = combine_totals(_store_totals(w, "store_country"), ["store_country"], revenue="total_sales",
                         units="total_quantity")
    return out.select(F.col("store_country").alias("country"), "total_sales", "total_quantity") \
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("total_quantity").desc_nulls_last())


SALES_BY_STORE_COUNTRY_SQL = f"""
SELECT s.store_country AS country, {REVENUE_SQL} AS total_sales, {UNITS_SQL} AS total_quantity
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
GROUP BY s.store_country
"""


def avg_check_per_store(w: Warehouse) -> DataFrame:
    """Mean sale total per (name, e-mail) store with sales, descending."""
    out = combine_totals(_store_totals(w, "store_name", "store_email"), ["store_name", "store_email"],
                         mean="avg_check_amount")
    return out.select("store_name", "store_email", "avg_check_amount") \
        .orderBy(F.col("avg_check_amount").desc_nulls_last())


AVG_CHECK_PER_STORE_SQL = f"""
SELECT s.store_name, s.store_email, {MONEY_MEAN_SQL} AS avg_check_amount
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
GROUP BY s.store_name, s.store_email
"""


def store_check_orders(w: Warehouse) -> DataFrame:
    """Mean sale total and number of sales (NULL totals included) per (name, e-mail) store."""
    out = combine_totals(_store_totals(w, "store_name", "store_email"), ["store_name", "store_email"],
                         mean="avg_check_amount", orders="total_orders")
    return out.select("store_name", "store_email", "avg_check_amount", "total_orders") \
        .orderBy(F.col("avg_check_amount").desc_nulls_last())


STORE_CHECK_ORDERS_SQL = f"""
SELECT s.store_name, s.store_email, {MONEY_MEAN_SQL} AS avg_check_amount, CAST(COUNT(*) AS BIGINT) AS total_orders
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
GROUP BY s.store_name, s.store_email
"""


def top_3_stores_per_country(w: Warehouse, k: int = 3) -> DataFrame:
    """Within each store country (NULL one group), the ``k`` stores with the highest revenue;
    ties to the smaller store key. Stores without sales are absent."""
    per_store = _store_totals(w, "store_country", "store_name")
    per_store = per_store.select("sale_store_id", "store_country", "store_name",
                                 F.col("revenue").cast("decimal(20,2)").alias("total_revenue"))
    best = top_k_per_group(per_store, ["store_country"], [F.col("total_revenue").desc_nulls_last(),
                                                          F.col("sale_store_id").asc()], k)
    return best.select("store_country", F.col("rank").cast("int"), "sale_store_id", "store_name", "total_revenue")


TOP_3_STORES_PER_COUNTRY_SQL = f"""
SELECT store_country, CAST(rn AS INTEGER) AS rank, sale_store_id, store_name, total_revenue
FROM (SELECT store_country, sale_store_id, store_name, total_revenue,
             row_number() OVER (PARTITION BY store_country ORDER BY total_revenue DESC NULLS LAST, sale_store_id) AS rn
      FROM (SELECT s.store_country, s.sale_store_id, s.store_name, {REVENUE_SQL} AS total_revenue
            FROM fact_sales f JOIN dim_store s USING (sale_store_id)
            GROUP BY 1, 2, 3))
WHERE rn <= 3
"""


def store_revenue_share(w: Warehouse) -> DataFrame:
    """Each store row's revenue (0.00 without sales) and its share of all store revenue.

    The grand total is a scalar subquery over the per-store totals, computed once and
    embedded in the projection; no cross join and no collect.
    """
    per_store = warehouse_totals(w, ["sale_store_id"]).select("sale_store_id", "revenue")
    stores = w.dim_store.select("sale_store_id", "store_name").join(per_store, "sale_store_id", "left") \
        .withColumn("total_revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)"))
    grand = stores.select(F.sum("total_revenue")).scalar()
    share = F.when(grand != 0, F.col("total_revenue").cast("double") / grand.cast("double"))
    return stores.select("sale_store_id", "store_name", "total_revenue", share.alias("share"))


STORE_REVENUE_SHARE_SQL = """
WITH per_store AS (
  SELECT s.sale_store_id, s.store_name, CAST(COALESCE(SUM(f.sale_total_price), 0) AS DECIMAL(20,2)) AS total_revenue
  FROM dim_store s LEFT JOIN fact_sales f USING (sale_store_id)
  GROUP BY s.sale_store_id, s.store_name)
SELECT sale_store_id, store_name, total_revenue,
       CASE WHEN (SELECT SUM(total_revenue) FROM per_store) <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST((SELECT SUM(total_revenue) FROM per_store) AS DOUBLE) END AS share
FROM per_store
"""


def sales_by_seller(w: Warehouse) -> DataFrame:
    """Sales, revenue and units per seller row with at least one sale."""
    per_seller = warehouse_totals(w, ["sale_seller_id"])
    sellers = w.dim_seller.select("sale_seller_id", "seller_email", "seller_country")
    return per_seller.join(sellers, "sale_seller_id").select(
        "sale_seller_id", "seller_email", "seller_country", F.col("orders").cast("bigint"),
        F.col("revenue").cast("decimal(20,2)").alias("total_sales"),
        F.col("units").cast("bigint").alias("total_quantity"))


SALES_BY_SELLER_SQL = f"""
SELECT s.sale_seller_id, s.seller_email, s.seller_country, CAST(COUNT(*) AS BIGINT) AS orders,
       {REVENUE_SQL} AS total_sales, {UNITS_SQL} AS total_quantity
FROM fact_sales f JOIN dim_seller s USING (sale_seller_id)
GROUP BY s.sale_seller_id, s.seller_email, s.seller_country
"""


def top_stores_by_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return top_stores_by_revenue(Warehouse.read(spark, base))


def sales_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_city(Warehouse.read(spark, base))


def sales_by_store_country_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_store_country(Warehouse.read(spark, base))


def avg_check_per_store_job(spark: SparkSession, base: str) -> DataFrame:
    return avg_check_per_store(Warehouse.read(spark, base))


def store_check_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return store_check_orders(Warehouse.read(spark, base))


def top_3_stores_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return top_3_stores_per_country(Warehouse.read(spark, base))


def store_revenue_share_job(spark: SparkSession, base: str) -> DataFrame:
    return store_revenue_share(Warehouse.read(spark, base))


def sales_by_seller_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_seller(Warehouse.read(spark, base))


def store_category_mix(w: Warehouse) -> DataFrame:
    """Per store and product category sold there: revenue and its share of the store's revenue.

    The fact is totalled by (store, product) before the product join, so the join sees one
    row per pair; the store totals come from the same small per-(store, category) table.
    The share is NULL when the store's revenue is 0 or NULL; a NULL category is one group.
    """
    per_pair = warehouse_totals(w, ["sale_store_id", "sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_category")
    mix = combine_totals(per_pair.join(products, "sale_product_id"), ["sale_store_id", "product_category"])
    store_totals = mix.groupBy("sale_store_id").agg(F.sum("total_revenue").alias("store_revenue"))
    stores = w.dim_store.select("sale_store_id", "store_name")
    share = F.when(F.col("store_revenue") != 0,
                   F.col("total_revenue").cast("double") / F.col("store_revenue").cast("double"))
    return mix.join(store_totals, "sale_store_id").join(stores, "sale_store_id", "left").select(
        "sale_store_id", "store_name", "product_category", "total_revenue", share.alias("revenue_share"))


STORE_CATEGORY_MIX_SQL = f"""
WITH mix AS (
  SELECT f.sale_store_id, p.product_category, {REVENUE_SQL} AS total_revenue
  FROM fact_sales f JOIN dim_product p USING (sale_product_id)
  GROUP BY 1, 2)
SELECT m.sale_store_id, s.store_name, m.product_category, m.total_revenue,
       CASE WHEN SUM(m.total_revenue) OVER (PARTITION BY m.sale_store_id) <> 0
            THEN CAST(m.total_revenue AS DOUBLE)
                 / CAST(SUM(m.total_revenue) OVER (PARTITION BY m.sale_store_id) AS DOUBLE) END AS revenue_share
FROM mix m LEFT JOIN dim_store s USING (sale_store_id)
"""


def store_category_mix_job(spark: SparkSession, base: str) -> DataFrame:
    return store_category_mix(Warehouse.read(spark, base))
