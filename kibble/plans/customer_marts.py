"""Customer reports: top spenders, countries, average checks, lifetimes and pets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.functions.text import full_name
from kibble.operators.ranking import top_k
from kibble.plans.common import MONEY_MEAN_SQL, REVENUE_SQL, UNITS_SQL, combine_totals, warehouse_totals
from kibble.sources.tables import Warehouse

CUSTOMER_NAME = ("customer_email", "customer_first_name", "customer_last_name")


def _customer_totals(w: Warehouse) -> DataFrame:
    per_customer = warehouse_totals(w, ["sale_customer_id"])
    customers = w.dim_customer.select("sale_customer_id", *CUSTOMER_NAME)
    return per_customer.join(customers, "sale_customer_id")


def top_10_customers(w: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` (e-mail, first, last name) groups with the highest spend; ties to the smaller
    e-mail, NULL spend last. customer_name is NULL when either name part is NULL."""
    groups = combine_totals(_customer_totals(w), list(CUSTOMER_NAME), revenue="total_spent")
    best = top_k(groups, [F.col("total_spent").desc_nulls_last(), F.col("customer_email").asc_nulls_first(),
                          F.col("customer_first_name").asc_nulls_first(),
                          F.col("customer_last_name").asc_nulls_first()], k)
    return best.select("customer_email", full_name("customer_first_name", "customer_last_name")
                       .alias("customer_name"), "total_spent")


TOP_10_CUSTOMERS_SQL = f"""
SELECT customer_email, customer_first_name || ' ' || customer_last_name AS customer_name, total_spent
FROM (SELECT c.customer_email, c.customer_first_name, c.customer_last_name, {REVENUE_SQL} AS total_spent
      FROM fact_sales f JOIN dim_customer c USING (sale_customer_id)
      GROUP BY 1, 2, 3)
ORDER BY total_spent DESC NULLS LAST, customer_email ASC NULLS FIRST, customer_first_name ASC NULLS FIRST,
         customer_last_name ASC NULLS FIRST
LIMIT 10
"""


def customers_by_country(w: Warehouse) -> DataFrame:
    """Customer rows per country (NULL one group), buyers or not; ordered by country."""
    return w.dim_customer.groupBy(F.col("customer_country").alias("country_name")) \
        .agg(F.count(F.lit(1)).alias("customer_count")).orderBy(F.col("country_name").asc_nulls_first())


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT customer_country AS country_name, CAST(COUNT(*) AS BIGINT) AS customer_count
FROM dim_customer GROUP BY customer_country
"""


def avg_check_per_customer(w: Warehouse) -> DataFrame:
    """Mean sale total per (e-mail, first, last name) group with at least one sale."""
    groups = combine_totals(_customer_totals(w), list(CUSTOMER_NAME), mean="avg_check")
    return groups.select("customer_email", full_name("customer_first_name", "customer_last_name")
                         .alias("customer_name"), "avg_check")


AVG_CHECK_PER_CUSTOMER_SQL = f"""
SELECT c.customer_email, c.customer_first_name || ' ' || c.customer_last_name AS customer_name,
       {MONEY_MEAN_SQL} AS avg_check
FROM fact_sales f JOIN dim_customer c USING (sale_customer_id)
GROUP BY c.customer_email, c.customer_first_name, c.customer_last_name
"""


def customer_country_revenue(w: Warehouse) -> DataFrame:
    """Revenue, distinct buyers and sales per customer country (NULL one group)."""
    per_customer = warehouse_totals(w, ["sale_customer_id"])
    joined = per_customer.join(w.dim_customer.select("sale_customer_id", "customer_country"), "sale_customer_id")
    # After pre-aggregation each buying customer is one row, so counting rows counts buyers.
    return joined.groupBy("customer_country").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


CUSTOMER_COUNTRY_REVENUE_SQL = f"""
SELECT c.customer_country, {REVENUE_SQL} AS total_revenue,
       CAST(COUNT(DISTINCT f.sale_customer_id) AS BIGINT) AS buyers, CAST(COUNT(*) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_customer c USING (sale_customer_id)
GROUP BY c.customer_country
"""


def customer_first_purchase(w: Warehouse) -> DataFrame:
    """Per customer with a dated sale: the earliest one (ties to the smaller sale id).

    The earliest sale is a ``min`` over a (date, id, ...) struct, an aggregate with a
    map-side step, so a customer with very many sales does not end up sorted in one task.
    """
    first = w.fact_sales.where(F.col("sale_date").isNotNull()).groupBy("sale_customer_id").agg(
        F.min(F.struct("sale_date", "id", "sale_product_id", "sale_total_price")).alias("s"))
    emails = w.dim_customer.select("sale_customer_id", "customer_email")
    return first.join(emails, "sale_customer_id", "left").select(
        "sale_customer_id", "customer_email", F.col("s.sale_date").alias("first_sale_date"),
        F.col("s.id").alias("sale_id"), F.col("s.sale_product_id").alias("sale_product_id"),
        F.col("s.sale_total_price").alias("sale_total_price"))


CUSTOMER_FIRST_PURCHASE_SQL = """
SELECT sale_customer_id, customer_email, first_sale_date, sale_id, sale_product_id, sale_total_price
FROM (SELECT f.sale_customer_id, c.customer_email, f.sale_date AS first_sale_date, f.id AS sale_id,
             f.sale_product_id, f.sale_total_price,
             row_number() OVER (PARTITION BY f.sale_customer_id ORDER BY f.sale_date, f.id) AS rn
      FROM fact_sales f LEFT JOIN dim_customer c USING (sale_customer_id)
      WHERE f.sale_date IS NOT NULL)
WHERE rn = 1
"""


def customer_lifetime_summary(w: Warehouse) -> DataFrame:
    """Per customer row, buyers or not: sales, spend, units, first and last sale date."""
    per_customer = w.fact_sales.groupBy("sale_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_spent"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return w.dim_customer.select("sale_customer_id", "customer_email") \
        .join(per_customer, "sale_customer_id", "left") \
        .select("sale_customer_id", "customer_email", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                "total_spent", "units", "first_sale", "last_sale")


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT c.sale_customer_id, c.customer_email, CAST(COUNT(f.sale_customer_id) AS BIGINT) AS orders,
       {REVENUE_SQL} AS total_spent, {UNITS_SQL} AS units,
       MIN(f.sale_date) AS first_sale, MAX(f.sale_date) AS last_sale
FROM dim_customer c LEFT JOIN fact_sales f USING (sale_customer_id)
GROUP BY c.sale_customer_id, c.customer_email
"""


def revenue_by_pet_type(w: Warehouse) -> DataFrame:
    """Revenue and distinct buying customers per pet type; customers without a pet row form
    the NULL group, so revenue sums to fact revenue."""
    per_customer = warehouse_totals(w, ["sale_customer_id"])
    customers = w.dim_customer.select("sale_customer_id", "customer_pet_id")
    pets = w.dim_customer_pet.select("customer_pet_id", "customer_pet_type")
    joined = per_customer.join(customers, "sale_customer_id").join(pets, "customer_pet_id", "left")
    return joined.groupBy("customer_pet_type").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


REVENUE_BY_PET_TYPE_SQL = f"""
SELECT p.customer_pet_type, {REVENUE_SQL} AS total_revenue,
       CAST(COUNT(DISTINCT f.sale_customer_id) AS BIGINT) AS customers
FROM fact_sales f JOIN dim_customer c USING (sale_customer_id)
LEFT JOIN dim_customer_pet p ON p.customer_pet_id = c.customer_pet_id
GROUP BY p.customer_pet_type
"""


def customer_store_country_matrix(w: Warehouse) -> DataFrame:
    """Revenue and sales per (customer country, store country) pair present."""
    per_pair = warehouse_totals(w, ["sale_customer_id", "sale_store_id"])
    customers = w.dim_customer.select("sale_customer_id", "customer_country")
    stores = w.dim_store.select("sale_store_id", "store_country")
    joined = per_pair.join(customers, "sale_customer_id").join(stores, "sale_store_id")
    return combine_totals(joined, ["customer_country", "store_country"], orders="orders") \
        .select("customer_country", "store_country", "total_revenue", "orders")


CUSTOMER_STORE_COUNTRY_MATRIX_SQL = f"""
SELECT c.customer_country, s.store_country, {REVENUE_SQL} AS total_revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_customer c USING (sale_customer_id) JOIN dim_store s USING (sale_store_id)
GROUP BY c.customer_country, s.store_country
"""


def top_10_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_10_customers(Warehouse.read(spark, base))


def customers_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return customers_by_country(Warehouse.read(spark, base))


def avg_check_per_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return avg_check_per_customer(Warehouse.read(spark, base))


def customer_country_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_country_revenue(Warehouse.read(spark, base))


def customer_first_purchase_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_first_purchase(Warehouse.read(spark, base))


def customer_lifetime_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_lifetime_summary(Warehouse.read(spark, base))


def revenue_by_pet_type_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_pet_type(Warehouse.read(spark, base))


def customer_store_country_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_store_country_matrix(Warehouse.read(spark, base))


def customer_repeat_interval(w: Warehouse) -> DataFrame:
    """Per customer with a dated sale: distinct purchase days, first and last, and the mean
    number of days between consecutive purchase days (NULL with a single purchase day).

    The mean of consecutive gaps telescopes to (last - first) / (days - 1), so it is an
    exact plain aggregate: no window sorts a customer's sales, and a customer holding a
    large share of all sales is reduced map-side like any other.
    """
    per_customer = w.fact_sales.where(F.col("sale_date").isNotNull()).groupBy("sale_customer_id").agg(
        F.count_distinct("sale_date").alias("purchase_days"),
        F.min("sale_date").alias("first_purchase_date"),
        F.max("sale_date").alias("last_purchase_date"),
    )
    span = F.datediff("last_purchase_date", "first_purchase_date")
    mean_gap = F.when(F.col("purchase_days") > 1, span / (F.col("purchase_days") - 1))
    return per_customer.select("sale_customer_id", "purchase_days", "first_purchase_date", "last_purchase_date",
                               mean_gap.cast("double").alias("mean_days_between"))


CUSTOMER_REPEAT_INTERVAL_SQL = """
SELECT sale_customer_id, COUNT(DISTINCT sale_date) AS purchase_days, MIN(sale_date) AS first_purchase_date,
       MAX(sale_date) AS last_purchase_date,
       CASE WHEN COUNT(DISTINCT sale_date) > 1
            THEN CAST(date_diff('day', MIN(sale_date), MAX(sale_date)) AS DOUBLE) / (COUNT(DISTINCT sale_date) - 1)
       END AS mean_days_between
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY sale_customer_id
"""


def customer_repeat_interval_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_repeat_interval(Warehouse.read(spark, base))
