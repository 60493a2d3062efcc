"""Customers over time: addresses as they changed, e-mails spelled several ways, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date
from kibble.plans.common import dated
from kibble.sources.tables import Warehouse, read_staging


def customer_address_history(staging: DataFrame) -> DataFrame:
    """Dated versions of each customer's country and postal code, which the customer dimension's
    one surviving row loses.

    A sale day has one address, the smallest of that day (NULL first). Successive days with the
    same address are one version, valid until the day before the next one begins. Repeated rows
    are folded into days map-side, so a window holds one row per customer and sale day.
    """
    rows = staging.where(F.col("customer_email").isNotNull()).select(
        "customer_email", parse_sale_date("sale_date").alias("day"),
        F.struct("customer_country", "customer_postal_code").alias("address"))
    days = rows.where(F.col("day").isNotNull()).groupBy("customer_email", "day").agg(F.min("address").alias("address"))
    by_day = Window.partitionBy("customer_email").orderBy("day")
    before = F.lag("address").over(by_day)
    begins = days.withColumn("begins", before.isNull() | ~before.eqNullSafe(F.col("address"))).where("begins")
    return begins.select(
        "customer_email", F.row_number().over(by_day).alias("version"), "address.customer_country",
        "address.customer_postal_code", F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"))


CUSTOMER_ADDRESS_HISTORY_SQL = r"""
WITH d AS (
  SELECT customer_email, customer_country AS c, customer_postal_code AS p,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM mock_data WHERE customer_email IS NOT NULL),
one AS (
  SELECT * FROM d WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_email, day ORDER BY c NULLS FIRST, p NULLS FIRST) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR c IS DISTINCT FROM lag(c) OVER w OR p IS DISTINCT FROM lag(p) OVER w AS begins
  FROM one WINDOW w AS (PARTITION BY customer_email ORDER BY day))
SELECT customer_email, CAST(row_number() OVER w AS INTEGER) AS version, c AS customer_country,
       p AS customer_postal_code, day AS valid_from, lead(day) OVER w - 1 AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY customer_email ORDER BY day)
"""


def customer_email_spellings(staging: DataFrame) -> DataFrame:
    """E-mails that differ from another one only in letter case (A-Z) or outer spaces, each with
    the plain form they share, how many share it, and its staging rows."""
    emails = staging.where(F.col("customer_email").isNotNull()).groupBy("customer_email") \
        .agg(F.count(F.lit(1)).alias("rows"))
    plain = F.translate(F.trim("customer_email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    emails = emails.withColumn("plain_email", plain)
    shared = emails.groupBy("plain_email").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return emails.join(shared, "plain_email").select("customer_email", "plain_email", "spellings", "rows")


CUSTOMER_EMAIL_SPELLINGS_SQL = """
WITH e AS (
  SELECT customer_email, COUNT(*) AS rows,
         translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_email
  FROM mock_data WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT customer_email, plain_email, COUNT(*) OVER (PARTITION BY plain_email) AS spellings, rows
FROM e QUALIFY spellings > 1
"""


def customer_retention_cohorts(w: Warehouse) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month,
    their share of the cohort, and what they spend.

    Sales are totalled per customer and month first; everything after works on those rows.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    active = dated(w.fact_sales).groupBy("sale_customer_id", month).agg(F.sum("sale_total_price").alias("revenue"))
    first = F.min("at").over(Window.partitionBy("sale_customer_id"))
    cohorts = active.withColumn("cohort", first).groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))
    # Every customer is active in its first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"), "cohort_size", "active_customers", "total_revenue",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH s AS (SELECT sale_customer_id AS id, date_trunc('month', sale_date) AS m, sale_total_price AS r
           FROM fact_sales WHERE sale_date IS NOT NULL),
c AS (SELECT id, MIN(m) AS cohort FROM s GROUP BY id),
n AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(datediff('month', cohort, m) AS INTEGER) AS months_since, cohort_size,
       COUNT(DISTINCT COALESCE(s.id, -1)) AS active_customers, CAST(SUM(r) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(DISTINCT COALESCE(s.id, -1)) / cohort_size AS retention
FROM s JOIN c ON s.id IS NOT DISTINCT FROM c.id JOIN n USING (cohort)
GROUP BY cohort, m, cohort_size
"""


def customer_address_history_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_address_history(read_staging(spark, base))


def customer_email_spellings_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_email_spellings(read_staging(spark, base))


def customer_retention_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention_cohorts(Warehouse.read(spark, base))
