"""Time reports: daily, monthly and yearly revenue, average order value and trends.

Only dated sales count (a sale whose date text did not parse has a NULL date). Trends
compare each period with the nearest earlier period present; gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.series import change_from_previous
from kibble.plans.common import MONEY_MEAN_SQL, REVENUE_SQL, UNITS_SQL, combine_totals, dated, sales_totals, \
    sql_change, warehouse_totals
from kibble.sources.tables import Warehouse


def _monthly(w: Warehouse) -> DataFrame:
    months = warehouse_totals(w, ["year", "month"]).where("year is not null")
    return combine_totals(months, ["year", "month"], mean="avg_order_value", orders="total_orders")


def monthly_revenue(w: Warehouse) -> DataFrame:
    """Revenue and mean sale total per calendar month, in chronological order."""
    return _monthly(w).select("year", "month", "total_revenue", "avg_order_value").orderBy("year", "month")


MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {REVENUE_SQL} AS total_revenue, {MONEY_MEAN_SQL} AS avg_order_value
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_revenue_orders(w: Warehouse) -> DataFrame:
    """As monthly_revenue, with the month's number of sales (NULL totals included)."""
    return _monthly(w).select("year", "month", "total_revenue", "total_orders", "avg_order_value") \
        .orderBy("year", "month")


MONTHLY_REVENUE_ORDERS_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {REVENUE_SQL} AS total_revenue, CAST(COUNT(*) AS BIGINT) AS total_orders, {MONEY_MEAN_SQL} AS avg_order_value
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_avg_order_value(w: Warehouse) -> DataFrame:
    """Mean sale total per calendar month."""
    return _monthly(w).select("year", "month", "avg_order_value").orderBy("year", "month")


MONTHLY_AVG_ORDER_VALUE_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {MONEY_MEAN_SQL} AS avg_order_value
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_revenue_trend(w: Warehouse) -> DataFrame:
    """Monthly revenue with percent change from the previous month present, across year ends.

    The window has no partition, but it runs after aggregation to one row per month.
    """
    months = _monthly(w).select("year", "month", "total_revenue")
    return change_from_previous(months, ["year", "month"], "total_revenue", "revenue_change_percent") \
        .orderBy("year", "month")


MONTHLY_REVENUE_TREND_SQL = f"""
SELECT year, month, total_revenue,
       {sql_change("total_revenue", "lag(total_revenue) OVER (ORDER BY year, month)")} AS revenue_change_percent
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             {REVENUE_SQL} AS total_revenue
      FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2)
"""


def yearly_revenue_trend(w: Warehouse) -> DataFrame:
    """Yearly revenue with percent change from the previous year present."""
    years = combine_totals(warehouse_totals(w, ["year", "month"]).where("year is not null"), ["year"])
    return change_from_previous(years, ["year"], "total_revenue", "revenue_change_percent").orderBy("year")


YEARLY_REVENUE_TREND_SQL = f"""
SELECT year, total_revenue,
       {sql_change("total_revenue", "lag(total_revenue) OVER (ORDER BY year)")} AS revenue_change_percent
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, {REVENUE_SQL} AS total_revenue
      FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1)
"""


def daily_revenue(w: Warehouse) -> DataFrame:
    """Revenue, units and number of sales per sale day; undated sales form one NULL row."""
    return w.fact_sales.groupBy("sale_date").agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


DAILY_REVENUE_SQL = f"""
SELECT sale_date, {REVENUE_SQL} AS total_revenue, {UNITS_SQL} AS units, CAST(COUNT(*) AS BIGINT) AS orders
FROM fact_sales GROUP BY sale_date
"""


def monthly_revenue_by_store_country(w: Warehouse) -> DataFrame:
    """Revenue and number of sales per (store country, year, month) present."""
    per_store_month = sales_totals(dated(w.fact_sales), ["sale_store_id", "year", "month"])
    stores = w.dim_store.select("sale_store_id", "store_country")
    return combine_totals(per_store_month.join(stores, "sale_store_id"), ["store_country", "year", "month"],
                          orders="orders").select("store_country", "year", "month", "total_revenue", "orders")


MONTHLY_REVENUE_BY_STORE_COUNTRY_SQL = f"""
SELECT s.store_country, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       {REVENUE_SQL} AS total_revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_store s USING (sale_store_id)
WHERE f.sale_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def store_monthly_revenue_change(w: Warehouse) -> DataFrame:
    """Per store and month present: revenue and percent change from the store's previous month.

    The window is partitioned by store after aggregation, so a partition holds one row per
    month of one store however many sales the store has.
    """
    months = dated(w.fact_sales).groupBy("sale_store_id", "year", "month").agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"))
    return change_from_previous(months, ["year", "month"], "total_revenue", "revenue_change_percent",
                                partition=["sale_store_id"])


STORE_MONTHLY_REVENUE_CHANGE_SQL = f"""
SELECT sale_store_id, year, month, total_revenue,
       {sql_change("total_revenue",
                   "lag(total_revenue) OVER (PARTITION BY sale_store_id ORDER BY year, month)")}
           AS revenue_change_percent
FROM (SELECT sale_store_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             {REVENUE_SQL} AS total_revenue
      FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3)
"""


def monthly_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue(Warehouse.read(spark, base))


def monthly_revenue_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_orders(Warehouse.read(spark, base))


def monthly_avg_order_value_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_avg_order_value(Warehouse.read(spark, base))


def monthly_revenue_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_trend(Warehouse.read(spark, base))


def yearly_revenue_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return yearly_revenue_trend(Warehouse.read(spark, base))


def daily_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue(Warehouse.read(spark, base))


def monthly_revenue_by_store_country_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_store_country(Warehouse.read(spark, base))


def store_monthly_revenue_change_job(spark: SparkSession, base: str) -> DataFrame:
    return store_monthly_revenue_change(Warehouse.read(spark, base))
