"""Warehouse tables registered as SQL views answer the same as the DataFrame reports."""

from __future__ import annotations

from kibble.model import WAREHOUSE_TABLES
from kibble.plans import product_marts
from kibble.sources.tables import Warehouse

from tests.oracle import differences


def test_views_match_dataframe_report(spark, small_dir):
    w = Warehouse.read(spark, small_dir)
    names = w.register_views()
    assert names == [t.name for t in WAREHOUSE_TABLES]
    via_sql = spark.sql("""
        SELECT p.product_category AS category_name, CAST(SUM(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue
        FROM fact_sales f JOIN dim_product p ON f.sale_product_id = p.sale_product_id
        GROUP BY p.product_category""").collect()
    via_frames = product_marts.revenue_by_category(w).collect()
    assert differences([tuple(r) for r in via_sql], [tuple(r) for r in via_frames]) is None
    assert spark.table("fact_sales").count() == w.fact_sales.count()
