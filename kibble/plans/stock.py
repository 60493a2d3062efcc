"""How long stock lasts, and who to order it from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.sources.tables import Warehouse

#: Length of the recent period that ends on the latest day with sales.
RECENT_DAYS = 90


def stock_cover(w: Warehouse, days: int = RECENT_DAYS) -> DataFrame:
    """Products that sold in the last ``days`` days, with the days their stock lasts at that pace and their supplier.

    Undated sales do not count. ``days_left`` is NULL for a product of unknown stock. A product without a
    supplier row stays, with NULLs.
    """
    latest = w.fact_sales.agg(F.max("sale_date")).scalar()
    recent = w.fact_sales.where(F.col("sale_date") > F.date_sub(latest, days))
    sold = recent.groupBy("sale_product_id").agg(F.sum("sale_quantity").alias("units_sold")).where("units_sold > 0")
    products = w.dim_product.select("sale_product_id", "product_name", "product_supplier_id", F.col("product_quantity").alias("stock"))
    suppliers = w.dim_supplier.select("product_supplier_id", "supplier_name", "supplier_email")
    return products.join(sold, "sale_product_id").join(suppliers, "product_supplier_id", "left").select(
        "sale_product_id", "product_name", "supplier_name", "supplier_email", "stock", "units_sold",
        (F.col("stock").cast("double") * days / F.col("units_sold")).alias("days_left"))


STOCK_COVER_SQL = f"""
WITH sold AS (
    SELECT sale_product_id, CAST(SUM(sale_quantity) AS BIGINT) AS units_sold FROM fact_sales
    WHERE sale_date > (SELECT MAX(sale_date) FROM fact_sales) - {RECENT_DAYS} GROUP BY sale_product_id
)
SELECT p.sale_product_id, p.product_name, s.supplier_name, s.supplier_email, p.product_quantity AS stock, units_sold,
       CAST(p.product_quantity AS DOUBLE) * {RECENT_DAYS} / units_sold AS days_left
FROM dim_product p JOIN sold USING (sale_product_id) LEFT JOIN dim_supplier s USING (product_supplier_id)
WHERE units_sold > 0
"""


def stock_cover_job(spark: SparkSession, base: str) -> DataFrame:
    return stock_cover(Warehouse.read(spark, base))
