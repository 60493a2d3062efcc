"""Product quality reports: extreme ratings, reviews, and how ratings relate to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.ranking import rows_at_extreme, top_k
from kibble.operators.stats import least_squares, pearson
from kibble.plans.common import warehouse_totals
from kibble.sources.tables import Warehouse

CORRELATION_CAPTION = "Pearson correlation between product_rating and total_sales_volume"


def highest_rated_products(w: Warehouse) -> DataFrame:
    """Every product row at the highest rating; identical output rows are all kept."""
    return rows_at_extreme(w.dim_product, "product_rating", highest=True) \
        .select("product_name", "product_price", "product_rating")


HIGHEST_RATED_PRODUCTS_SQL = """
SELECT product_name, product_price, product_rating FROM dim_product
WHERE product_rating = (SELECT MAX(product_rating) FROM dim_product)
"""


def lowest_rated_products(w: Warehouse) -> DataFrame:
    """Every product row at the lowest rating; identical output rows are all kept."""
    return rows_at_extreme(w.dim_product, "product_rating", highest=False) \
        .select("product_name", "product_price", "product_rating")


LOWEST_RATED_PRODUCTS_SQL = """
SELECT product_name, product_price, product_rating FROM dim_product
WHERE product_rating = (SELECT MIN(product_rating) FROM dim_product)
"""


def most_reviewed_products(w: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` product rows with the most reviews (NULL reviews excluded); ties go to the
    higher rating (NULL lowest), then the smaller name, price and key."""
    rows = w.dim_product.where(F.col("product_reviews").isNotNull())
    best = top_k(rows, [F.col("product_reviews").desc(), F.col("product_rating").desc_nulls_last(),
                        F.col("product_name").asc_nulls_first(), F.col("product_price").asc_nulls_first(),
                        F.col("sale_product_id").asc()], k)
    return best.select("product_name", "product_reviews", "product_rating")


MOST_REVIEWED_PRODUCTS_SQL = """
SELECT product_name, product_reviews, product_rating FROM dim_product
WHERE product_reviews IS NOT NULL
ORDER BY product_reviews DESC, product_rating DESC NULLS LAST, product_name ASC NULLS FIRST,
         product_price ASC NULLS FIRST, sale_product_id ASC
LIMIT 5
"""


def product_volumes(w: Warehouse) -> DataFrame:
    """Per product row: its rating and units sold (0 when unsold or all quantities NULL)."""
    units = warehouse_totals(w, ["sale_product_id"]).select("sale_product_id", "units")
    return w.dim_product.select("sale_product_id", "product_rating").join(units, "sale_product_id", "left") \
        .select("sale_product_id", "product_rating", F.coalesce("units", F.lit(0)).alias("total_sales_volume"))


def rating_sales_correlation(w: Warehouse) -> DataFrame:
    """One row: population Pearson correlation of rating and units sold per product.

    Products without a rating are skipped; NaN for fewer than two products or a constant
    rating or volume. Computed as one lazy aggregate, never fetched to the driver.
    """
    return pearson(product_volumes(w), "product_rating", "total_sales_volume").select(
        F.col("r").alias("correlation_value"), F.lit(CORRELATION_CAPTION).alias("description"))


_VOLUMES_SQL = """
FROM (SELECT product_rating, COALESCE(SUM(sale_quantity), 0) AS volume FROM dim_product LEFT JOIN fact_sales USING (sale_product_id)
      GROUP BY sale_product_id, product_rating)
WHERE product_rating IS NOT NULL
"""

RATING_SALES_CORRELATION_SQL = f"""
SELECT COALESCE(corr(volume::DOUBLE, product_rating::DOUBLE), 'NaN'::DOUBLE) AS correlation_value, '{CORRELATION_CAPTION}' AS description
{_VOLUMES_SQL}
"""


def rating_quantity_regression(w: Warehouse) -> DataFrame:
    """One row: least-squares line volume = intercept + slope * rating over rated products."""
    fit = least_squares(product_volumes(w), "product_rating", "total_sales_volume")
    return fit.select(F.col("n").alias("products"), "slope", "intercept", "r_squared")


RATING_QUANTITY_REGRESSION_SQL = f"""
SELECT COUNT(*) AS products, regr_slope(volume::DOUBLE, product_rating::DOUBLE) AS slope,
       regr_intercept(volume::DOUBLE, product_rating::DOUBLE) AS intercept, regr_r2(volume::DOUBLE, product_rating::DOUBLE) AS r_squared
{_VOLUMES_SQL}
"""


def highest_rated_products_job(spark: SparkSession, base: str) -> DataFrame:
    return highest_rated_products(Warehouse.read(spark, base))


def lowest_rated_products_job(spark: SparkSession, base: str) -> DataFrame:
    return lowest_rated_products(Warehouse.read(spark, base))


def most_reviewed_products_job(spark: SparkSession, base: str) -> DataFrame:
    return most_reviewed_products(Warehouse.read(spark, base))


def rating_sales_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_sales_correlation(Warehouse.read(spark, base))


def rating_quantity_regression_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_quantity_regression(Warehouse.read(spark, base))
