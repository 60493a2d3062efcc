"""Approximate reports against exact answers computed by brute force over the same tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kibble.plans import approximate
from kibble.plans.common import dated
from kibble.sources.tables import Warehouse, read_staging


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_customers_within_five_percent(spark, mid_dir):
    staging = read_staging(spark, mid_dir)
    approx = approximate.approx_distinct_customers_per_store(staging).toPandas()
    exact = staging.groupBy("store_email").agg(F.countDistinct("customer_email").alias("n")).toPandas()
    merged = exact.merge(approx, on="store_email", how="outer")
    assert len(merged) == len(exact) == len(approx)
    for n, est in zip(merged["n"], merged["distinct_customers"]):
        assert abs(est - n) <= 0.05 * n


def test_quantiles_rank_error(spark, mid_dir):
    w = Warehouse.read(spark, mid_dir)
    approx = approximate.approx_sale_total_quantiles_by_month(w).toPandas()
    sales = dated(w.fact_sales).where(F.col("sale_total_price").isNotNull()) \
        .select("year", "month", F.col("sale_total_price").cast("double").alias("v")).toPandas()
    assert len(approx) == sales.groupby(["year", "month"]).ngroups
    for _, row in approx.iterrows():
        values = sales[(sales.year == row.year) & (sales.month == row.month)]["v"].sort_values().to_numpy()
        assert row.sales == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            v = float(row[col])
            lo = (values < v).sum() + 1
            hi = (values <= v).sum()
            assert hi >= lo, "the quantile must be a value of the month"
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * len(values) or lo <= target <= hi


def test_heavy_products_bounds(spark, mid_dir):
    w = Warehouse.read(spark, mid_dir)
    out = approximate.heavy_products(w).toPandas()
    units = w.fact_sales.groupBy("sale_product_id").agg(F.sum("sale_quantity").alias("u")).toPandas()
    total = units["u"].sum()
    heavy = set(units[units.u > 0.01 * total].sale_product_id)
    light = set(units[units.u < 0.005 * total].sale_product_id)
    reported = set(out.sale_product_id)
    assert heavy <= reported
    assert not (reported & light)
    exact = dict(zip(units.sale_product_id, units.u))
    for pid, est in zip(out.sale_product_id, out.approx_units):
        assert abs(est - exact[pid]) <= 0.001 * total


def test_sampled_store_revenue_is_repeatable_and_close(spark, mid_dir):
    w = Warehouse.read(spark, mid_dir)
    first = approximate.sampled_store_revenue(w).toPandas().sort_values("sale_store_id").reset_index(drop=True)
    again = approximate.sampled_store_revenue(w).toPandas().sort_values("sale_store_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(first, again)
    exact = w.fact_sales.groupBy("sale_store_id").agg(
        F.sum(F.col("sale_total_price").cast("double")).alias("rev"), F.count(F.lit(1)).alias("n")).toPandas()
    merged = exact.merge(first, on="sale_store_id")
    big = merged[merged.n >= 10_000]
    for rev, est in zip(big.rev, big.est_revenue):
        assert abs(est - rev) <= 0.3 * rev
