"""Product reports: best sellers, category revenue, reviews and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date
from kibble.plans.common import REVENUE_SQL, UNITS_SQL, combine_totals, dated, sales_totals, sql_mean, \
    warehouse_totals
from kibble.operators.ranking import top_k, top_k_per_group
from kibble.plans.loads import StoredWarehouse, load_warehouse
from kibble.sources.tables import Warehouse, read_staging, work_dir


def top_10_products(w: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` (name, price) groups with the highest revenue; equal-named variants merge.

    Ties at the cut go to the smaller name, then the smaller price; NULL revenue ranks last.
    """
    per_product = warehouse_totals(w, ["sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_name", "product_price")
    groups = combine_totals(per_product.join(products, "sale_product_id"), ["product_name", "product_price"],
                            units="total_quantity_sold")
    ranked = top_k(groups, [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
                            F.col("product_price").asc_nulls_first()], k)
    return ranked.select("product_name", "product_price", "total_quantity_sold", "total_revenue")


TOP_10_PRODUCTS_SQL = f"""
SELECT p.product_name, p.product_price, {UNITS_SQL} AS total_quantity_sold, {REVENUE_SQL} AS total_revenue
FROM fact_sales f JOIN dim_product p USING (sale_product_id)
GROUP BY p.product_name, p.product_price
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST, product_price ASC NULLS FIRST
LIMIT 10
"""


def revenue_by_category(w: Warehouse) -> DataFrame:
    """Revenue per product category (NULL one group); the totals sum to fact revenue."""
    per_product = warehouse_totals(w, ["sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_category")
    out = combine_totals(per_product.join(products, "sale_product_id"), ["product_category"])
    return out.select(F.col("product_category").alias("category_name"), "total_revenue")


REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.product_category AS category_name, {REVENUE_SQL} AS total_revenue
FROM fact_sales f JOIN dim_product p USING (sale_product_id)
GROUP BY p.product_category
"""


def product_reviews(w: Warehouse) -> DataFrame:
    """Plain mean rating and summed reviews per (name, price), sold or not."""
    return w.dim_product.groupBy("product_name", "product_price").agg(
        F.avg("product_rating").cast("decimal(7,5)").alias("avg_rating"),
        F.sum("product_reviews").cast("bigint").alias("total_reviews"),
    )


PRODUCT_REVIEWS_SQL = f"""
SELECT product_name, product_price,
       {sql_mean("product_rating", 5, 1, "DECIMAL(7,5)")} AS avg_rating,
       CAST(SUM(product_reviews) AS BIGINT) AS total_reviews
FROM dim_product
GROUP BY product_name, product_price
"""


def top_product_per_category(w: Warehouse) -> DataFrame:
    """Per category (NULL one group), the product name with the highest revenue in it."""
    per_product = warehouse_totals(w, ["sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_category", "product_name")
    named = combine_totals(per_product.join(products, "sale_product_id"), ["product_category", "product_name"])
    best = top_k_per_group(named, ["product_category"],
                           [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], 1)
    return best.select("product_category", "product_name", "total_revenue")


TOP_PRODUCT_PER_CATEGORY_SQL = f"""
SELECT product_category, product_name, total_revenue FROM (
  SELECT product_category, product_name, total_revenue,
         row_number() OVER (PARTITION BY product_category
                            ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS rn
  FROM (SELECT p.product_category, p.product_name, {REVENUE_SQL} AS total_revenue
        FROM fact_sales f JOIN dim_product p USING (sale_product_id)
        GROUP BY p.product_category, p.product_name))
WHERE rn = 1
"""


def unsold_products(w: Warehouse) -> DataFrame:
    """Product rows whose key occurs in no sale.

    The fact is reduced to its distinct product keys (partial aggregation) before the anti
    join, so the join sees one row per sold product rather than one per sale.
    """
    sold = w.fact_sales.select("sale_product_id").distinct()
    return w.dim_product.join(sold, "sale_product_id", "left_anti") \
        .select("sale_product_id", "product_name", "product_price", "product_category")


UNSOLD_PRODUCTS_SQL = """
SELECT sale_product_id, product_name, product_price, product_category
FROM dim_product p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_product_id = p.sale_product_id)
"""


def sales_by_rating(w: Warehouse) -> DataFrame:
    """Units, revenue and number of distinct sold products per rating value (NULL one group)."""
    per_product = warehouse_totals(w, ["sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_rating")
    return per_product.join(products, "sale_product_id").groupBy("product_rating").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("products"),
    )


SALES_BY_RATING_SQL = f"""
SELECT p.product_rating, {UNITS_SQL} AS units, {REVENUE_SQL} AS total_revenue,
       CAST(COUNT(DISTINCT f.sale_product_id) AS BIGINT) AS products
FROM fact_sales f JOIN dim_product p USING (sale_product_id)
GROUP BY p.product_rating
"""


def category_revenue_rank_by_year(w: Warehouse) -> DataFrame:
    """Per calendar year, categories ranked by revenue: 1, 2, 3... without gaps or repeats.

    Ties go to the smaller category, NULL first; NULL revenue ranks last.
    """
    per_product_year = sales_totals(dated(w.fact_sales), ["sale_product_id", "year"])
    products = w.dim_product.select("sale_product_id", "product_category")
    yearly = combine_totals(per_product_year.join(products, "sale_product_id"), ["year", "product_category"])
    # One row per (year, category): each window partition holds one year's categories.
    order = Window.partitionBy("year").orderBy(F.col("total_revenue").desc_nulls_last(),
                                               F.col("product_category").asc_nulls_first())
    return yearly.select("year", "product_category", "total_revenue",
                         F.row_number().over(order).cast("int").alias("rank"))


CATEGORY_REVENUE_RANK_BY_YEAR_SQL = f"""
SELECT year, product_category, total_revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST,
                                                   product_category ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT CAST(year(f.sale_date) AS INTEGER) AS year, p.product_category, {REVENUE_SQL} AS total_revenue
      FROM fact_sales f JOIN dim_product p USING (sale_product_id)
      WHERE f.sale_date IS NOT NULL
      GROUP BY 1, 2)
"""


def revenue_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_category(Warehouse.read(spark, base))


def product_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    return product_reviews(Warehouse.read(spark, base))


def top_product_per_category_job(spark: SparkSession, base: str) -> DataFrame:
    return top_product_per_category(Warehouse.read(spark, base))


def unsold_products_job(spark: SparkSession, base: str) -> DataFrame:
    return unsold_products(Warehouse.read(spark, base))


def sales_by_rating_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_rating(Warehouse.read(spark, base))


def category_revenue_rank_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return category_revenue_rank_by_year(Warehouse.read(spark, base))


def sales_outside_shelf_life(w: Warehouse) -> DataFrame:
    """Products sold before their release date or after their expiry date, with those sales.

    A date that is missing or does not parse rules out no sale; a sale on the day itself is
    fine. Sales are totalled per product and day before they meet the product's dates.
    """
    daily = w.fact_sales.where(F.col("sale_date").isNotNull()).groupBy("sale_product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("revenue"))
    products = w.dim_product.select(
        "sale_product_id", "product_name", parse_sale_date("product_release_date").alias("release_date"),
        parse_sale_date("product_expiry_date").alias("expiry_date"))
    early = F.coalesce(F.col("sale_date") < F.col("release_date"), F.lit(False))
    expired = F.coalesce(F.col("sale_date") > F.col("expiry_date"), F.lit(False))
    return daily.join(products, "sale_product_id").where(early | expired) \
        .groupBy("sale_product_id", "product_name", "release_date", "expiry_date").agg(
            F.sum(F.when(early, F.col("n")).otherwise(0)).alias("early_sales"),
            F.sum(F.when(expired, F.col("n")).otherwise(0)).alias("expired_sales"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue_outside"))


SALES_OUTSIDE_SHELF_LIFE_SQL = r"""
WITH p AS (
  SELECT sale_product_id, product_name,
         CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS release_date,
         CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS expiry_date
  FROM dim_product)
SELECT sale_product_id, product_name, release_date, expiry_date,
       COUNT(*) FILTER (f.sale_date < release_date) AS early_sales,
       COUNT(*) FILTER (f.sale_date > expiry_date) AS expired_sales,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue_outside
FROM fact_sales f JOIN p USING (sale_product_id)
WHERE f.sale_date < release_date OR f.sale_date > expiry_date
GROUP BY ALL
"""


def sales_outside_shelf_life_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_outside_shelf_life(Warehouse.read(spark, base))


def staging_top_10_products(spark: SparkSession, staging: DataFrame, base: str, k: int = 10) -> DataFrame:
    """From raw staging alone: load the warehouse under ``base``, then its ten best-earning products."""
    load_warehouse(spark, staging, base)
    return top_10_products(StoredWarehouse(spark, base).tables(), k)


def staging_top_10_products_job(spark: SparkSession, base: str) -> DataFrame:
    return staging_top_10_products(spark, read_staging(spark, base), work_dir(spark, "staging_top_10_products"))
