"""Customer segments and revenue forecasts against brute-force answers on small built rows.

The rows include odd cases: a customer without sales, a customer whose only sale has no
date, NULL totals, a store with a single month and a hot customer holding many rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pytest

from kibble.plans import analytics
from kibble.sources.tables import Warehouse

FACT_SCHEMA = ("id bigint, sale_product_id bigint, sale_seller_id bigint, sale_customer_id bigint, "
               "sale_store_id bigint, sale_quantity int, sale_total_price decimal(10,2), sale_date date")
CUSTOMER_SCHEMA = ("sale_customer_id bigint, customer_first_name string, customer_last_name string, "
                   "customer_country string")


def _fact_rows():
    rows = []
    i = 0
    start = dt.date(2023, 1, 15)
    # customer 1 is hot: many sales over two years at store 1
    for k in range(60):
        i += 1
        rows.append((i, 1, 1, 1, 1, 2, Decimal(f"{10 + k % 7}.25"), start + dt.timedelta(days=12 * k)))
    for c in range(2, 12):
        for k in range(c):
            i += 1
            day = start + dt.timedelta(days=40 * c + 9 * k)
            total = None if (c == 5 and k == 0) else Decimal(f"{c * 3 + k}.50")
            rows.append((i, 2, 1, c, 2 + c % 2, 1, total, day))
    i += 1
    rows.append((i, 3, 1, 12, 4, 1, Decimal("99.99"), None))  # undated sale only
    i += 1
    rows.append((i, 3, 1, 13, 5, 1, Decimal("5.00"), dt.date(2024, 6, 3)))  # store with one month
    return rows


@pytest.fixture(scope="module")
def warehouse(spark):
    fact = spark.createDataFrame(_fact_rows(), FACT_SCHEMA)
    customers = spark.createDataFrame(
        [(c, f"first{c}", f"last{c}", "Nowhere") for c in range(1, 15)], CUSTOMER_SCHEMA)
    return Warehouse(None, customers, None, None, None, None, fact)


def _cut(values, p):
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)) - 1, 0)]


def test_customer_segments_match_brute_force(warehouse):
    got = {r.sale_customer_id: r for r in analytics.customer_segments(warehouse).collect()}
    rows = _fact_rows()
    assert set(got) == set(range(1, 15))
    last_day = max(r[7] for r in rows if r[7] is not None)
    per = {}
    for r in rows:
        p = per.setdefault(r[3], {"dates": [], "n": 0, "spent": None})
        p["n"] += 1
        if r[7] is not None:
            p["dates"].append(r[7])
        if r[6] is not None:
            p["spent"] = (p["spent"] or Decimal(0)) + r[6]
    recency = {c: (last_day - max(p["dates"])).days for c, p in per.items() if p["dates"]}
    rc = [_cut(list(recency.values()), q) for q in analytics.SEGMENT_QUANTILES]
    fc = [_cut([p["n"] for p in per.values()], q) for q in analytics.SEGMENT_QUANTILES]
    mc = [_cut([float(p["spent"]) for p in per.values() if p["spent"] is not None], q)
          for q in analytics.SEGMENT_QUANTILES]
    for c, p in per.items():
        row = got[c]
        assert row.orders == p["n"]
        assert row.total_spent == p["spent"]
        assert row.frequency_score == 1 + sum(x < p["n"] for x in fc)
        assert row.monetary_score == 1 + sum(x < float(p["spent"]) for x in mc)
        if c in recency:
            assert row.recency_days == recency[c]
            assert row.recency_score == 5 - sum(x < recency[c] for x in rc)
        else:
            assert row.recency_days is None and row.segment == "undated"
    assert got[14].orders == 0 and got[14].segment == "no purchases"
    assert {r.segment for r in got.values()} <= {
        "champions", "loyal", "new or promising", "at risk", "lost", "needs attention", "undated",
        "no purchases"}


def test_forecast_matches_least_squares(warehouse):
    got = analytics.monthly_revenue_forecast(warehouse, horizon=4).toPandas()
    months = {}
    for r in _fact_rows():
        if r[7] is None or r[6] is None:
            continue
        key = (r[4], r[7].year * 12 + r[7].month - 1)
        months[key] = months.get(key, 0.0) + float(r[6])
    stores = sorted({s for s, _ in months})
    assert sorted(got.sale_store_id.unique()) == stores
    assert len(got) == 4 * len(stores)
    for s in stores:
        ts = np.array(sorted(t for st, t in months if st == s), dtype=float)
        ys = np.array([months[(s, int(t))] for t in ts])
        if len(ts) > 1:
            slope, intercept = np.polyfit(ts, ys, 1)
        else:
            slope, intercept = 0.0, ys[0]
        rows = got[got.sale_store_id == s].sort_values("months_ahead")
        assert list(rows.months_ahead) == [1, 2, 3, 4]
        assert set(rows.history_months) == {len(ts)}
        for _, row in rows.iterrows():
            t = ts.max() + row.months_ahead
            assert (row.year, row.month) == (int(t // 12), int(t % 12) + 1)
            assert float(row.forecast_revenue) == pytest.approx(max(intercept + slope * t, 0.0), abs=0.011)


def test_segments_cover_every_customer(spark, data_dir):
    w = Warehouse.read(spark, os.path.join(data_dir, "sf0.001"))
    out = analytics.customer_segments(w)
    assert out.count() == w.dim_customer.count()
    assert out.where("segment IS NULL").count() == 0
