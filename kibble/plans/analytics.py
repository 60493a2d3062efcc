"""Customer segments by recency, frequency and spend, and per-store monthly revenue forecasts.

Both jobs are built from mergeable aggregates so they scale with the fact table:

* Segments score every customer against quintile cut points of the whole customer base.
  The cut points come from ``percentile_approx`` (a mergeable sketch, one partial per task),
  read back as scalar subqueries, so no window ever spans all customers in one partition.
* Forecasts fit a least-squares line to each store's monthly revenue from five sums per
  store (n, sum x, sum y, sum xy, sum x squared); a store with a third of all sales is still
  reduced map-side to one row per month before the fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.common import dated
from kibble.sources.tables import Warehouse

# Quintile cut points used to score recency, frequency and spend from 1 to 5.
SEGMENT_QUANTILES = (0.2, 0.4, 0.6, 0.8)
# Accuracy of the approximate percentiles (relative rank error is about 1 / accuracy).
QUANTILE_ACCURACY = 10000
# Months forecast past each store's last month with sales.
FORECAST_HORIZON = 3


def _quintile_score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """Score 1..5: one plus the number of cut points strictly below ``value`` (reversed if lower is better)."""
    below = F.size(F.filter(cuts, lambda c: c < value))
    score = below + 1 if higher_is_better else F.lit(5) - below
    return F.when(value.isNotNull(), score.cast("int"))


def _segment(r: Column, f: Column, m: Column) -> Column:
    """Name the segment from the recency, frequency and spend scores."""
    return (
        F.when(r.isNull() & f.isNull(), "no purchases")
        .when(r.isNull(), "undated")
        .when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new or promising")
        .when((r <= 2) & (f >= 3), "at risk")
        .when((r <= 2) & (f <= 2), "lost")
        .otherwise("needs attention")
    )


def customer_segments(w: Warehouse) -> DataFrame:
    """Every customer with recency, order count, spend, 1..5 scores for each and a segment name.

    Recency is days from the customer's last dated sale to the last sale date in the fact.
    A customer with no sales is kept with NULL measures and segment "no purchases"; one whose
    sales all lack a date has NULL recency and segment "undated".
    """
    fact = w.fact_sales
    per_customer = fact.groupBy("sale_customer_id").agg(
        F.max("sale_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_spent"),
    )
    last_day = fact.select(F.max("sale_date")).scalar()
    measured = per_customer.withColumn("recency_days", F.datediff(last_day, F.col("last_purchase_date")))

    probs = F.array(*[F.lit(q) for q in SEGMENT_QUANTILES])
    cuts = measured.agg(
        F.percentile_approx("recency_days", probs, QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx("orders", probs, QUANTILE_ACCURACY).alias("f"),
        F.percentile_approx(F.col("total_spent").cast("double"), probs, QUANTILE_ACCURACY).alias("m"),
    )
    # All cut points arrive as one scalar subquery; they are columns before the
    # higher-order filter reads them because subqueries may not sit inside lambdas.
    scored = measured.select("*", cuts.select(F.struct("r", "f", "m")).scalar().alias("_cuts")).select(
        "*", F.col("_cuts.r").alias("_r"), F.col("_cuts.f").alias("_f"), F.col("_cuts.m").alias("_m"),
    ).select(
        *measured.columns,
        _quintile_score(F.col("recency_days"), F.col("_r"), higher_is_better=False).alias("recency_score"),
        _quintile_score(F.col("orders"), F.col("_f")).alias("frequency_score"),
        _quintile_score(F.col("total_spent").cast("double"), F.col("_m")).alias("monetary_score"),
    )
    customers = w.dim_customer.select("sale_customer_id", "customer_first_name", "customer_last_name",
                                      "customer_country")
    out = customers.join(scored, "sale_customer_id", "left")
    return out.select(
        "sale_customer_id", "customer_first_name", "customer_last_name", "customer_country",
        "last_purchase_date", "recency_days", F.coalesce("orders", F.lit(0)).alias("orders"),
        "total_spent", "recency_score", "frequency_score", "monetary_score",
        _segment(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")).alias("segment"),
    )


def monthly_revenue_forecast(w: Warehouse, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Per store, revenue forecast for the ``horizon`` months after its last month with sales.

    The forecast is an ordinary least-squares line through the store's monthly revenue
    (months without sales are absent, not zero), evaluated at each future month and floored
    at zero. A store with a single month of history forecasts that month's revenue flat.
    """
    months = dated(w.fact_sales).where(F.col("sale_total_price").isNotNull()) \
        .groupBy("sale_store_id", (F.col("year") * 12 + F.col("month") - 1).alias("t")) \
        .agg(F.sum("sale_total_price").cast("double").alias("y"))
    fit = months.groupBy("sale_store_id").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.sum("t").cast("double").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sxy"),
        F.sum(F.col("t").cast("double") * F.col("t")).alias("sxx"),
        F.max("t").alias("last_t"),
    )
    n = F.col("history_months").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope_per_month", slope) \
        .withColumn("intercept", (F.col("sy") - F.col("slope_per_month") * F.col("sx")) / n)
    ahead = fit.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t_next = F.col("last_t") + F.col("months_ahead")
    value = F.col("intercept") + F.col("slope_per_month") * t_next
    return ahead.select(
        "sale_store_id",
        (F.floor(t_next / 12)).cast("int").alias("year"),
        (t_next % 12 + 1).cast("int").alias("month"),
        "months_ahead",
        F.greatest(value, F.lit(0.0)).cast("decimal(20,2)").alias("forecast_revenue"),
        "history_months",
        F.col("slope_per_month").cast("decimal(20,2)").alias("slope_per_month"),
    )


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_segments(Warehouse.read(spark, base))


def monthly_revenue_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_forecast(Warehouse.read(spark, base))
