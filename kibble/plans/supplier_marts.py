"""Supplier reports: top suppliers, list prices and sales by supplier country.

Sales reach suppliers through their product's supplier key; products without a matching
supplier drop out of these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.ranking import top_k
from kibble.plans.common import REVENUE_SQL, UNITS_SQL, combine_totals, sql_mean, warehouse_totals
from kibble.sources.tables import Warehouse


def _supplier_totals(w: Warehouse, *columns: str) -> DataFrame:
    per_product = warehouse_totals(w, ["sale_product_id"])
    products = w.dim_product.select("sale_product_id", "product_supplier_id")
    suppliers = w.dim_supplier.select("product_supplier_id", *columns)
    return per_product.join(products, "sale_product_id").join(suppliers, "product_supplier_id")


def top_suppliers_by_revenue(w: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` supplier names with the highest revenue; same-named suppliers merge."""
    groups = combine_totals(_supplier_totals(w, "supplier_name"), ["supplier_name"])
    return top_k(groups, [F.col("total_revenue").desc_nulls_last(), F.col("supplier_name").asc_nulls_first()], k) \
        .select("supplier_name", "total_revenue")


TOP_SUPPLIERS_BY_REVENUE_SQL = f"""
SELECT s.supplier_name, {REVENUE_SQL} AS total_revenue
FROM fact_sales f JOIN dim_product p USING (sale_product_id)
JOIN dim_supplier s ON s.product_supplier_id = p.product_supplier_id
GROUP BY s.supplier_name
ORDER BY total_revenue DESC NULLS LAST, supplier_name ASC NULLS FIRST
LIMIT 5
"""


def avg_price_by_supplier(w: Warehouse) -> DataFrame:
    """Mean list price of each (name, e-mail) supplier's product rows, not weighted by sales."""
    products = w.dim_product.select("product_supplier_id", "product_price")
    suppliers = w.dim_supplier.select("product_supplier_id", "supplier_name", "supplier_email")
    return products.join(suppliers, "product_supplier_id").groupBy("supplier_name", "supplier_email") \
        .agg(F.avg("product_price").alias("avg_product_price")) \
        .orderBy(F.col("avg_product_price").desc_nulls_last())


AVG_PRICE_BY_SUPPLIER_SQL = f"""
SELECT s.supplier_name, s.supplier_email, {sql_mean("p.product_price", 6, 2, "DECIMAL(14,6)")} AS avg_product_price
FROM dim_product p JOIN dim_supplier s ON s.product_supplier_id = p.product_supplier_id
GROUP BY s.supplier_name, s.supplier_email
"""


def sales_by_supplier_country(w: Warehouse) -> DataFrame:
    """Revenue and units per supplier country, descending by both."""
    out = combine_totals(_supplier_totals(w, "supplier_country"), ["supplier_country"], revenue="total_sales",
                         units="total_quantity")
    return out.select(F.col("supplier_country").alias("country"), "total_sales", "total_quantity") \
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("total_quantity").desc_nulls_last())


SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
SELECT s.supplier_country AS country, {REVENUE_SQL} AS total_sales, {UNITS_SQL} AS total_quantity
FROM fact_sales f JOIN dim_product p USING (sale_product_id)
JOIN dim_supplier s ON s.product_supplier_id = p.product_supplier_id
GROUP BY s.supplier_country
"""


def top_suppliers_by_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return top_suppliers_by_revenue(Warehouse.read(spark, base))


def avg_price_by_supplier_job(spark: SparkSession, base: str) -> DataFrame:
    return avg_price_by_supplier(Warehouse.read(spark, base))


def sales_by_supplier_country_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_supplier_country(Warehouse.read(spark, base))
