"""Full refresh and mart publishing: counts match the jobs they run, marts are sorted and typed."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kibble.plans.refresh import MARTS, as_declared, full_refresh, mart_layout_check, publish_marts, refresh_marts_after_batch, write_totals
from kibble.plans.batches import copy_warehouse
from kibble.sources.snapshots import TableSet
from kibble.sources.tables import Warehouse, read_staging


# Stored columns of some marts, one of each kind of column.
LAYOUTS = {
    "top_10_products": "product_name:string,product_price:decimal(10,2),total_quantity:bigint,total_revenue:decimal(15,2)",
    "product_reviews": "product_name:string,avg_rating:decimal(3,1),total_reviews:bigint",
    "monthly_revenue_orders": "year:int,month:int,total_revenue:decimal(15,2),total_orders:bigint,avg_order_value:decimal(15,2)",
    "store_check_orders": "store_name:string,avg_check_amount:decimal(15,2),total_orders:bigint",
    "rating_sales_correlation": "correlation_value:double",
    "yearly_revenue_trend": "year:int,total_revenue:decimal(15,2),revenue_change_percent:decimal(15,2)",
}


def test_publish_marts_sorted_and_typed(spark, small_dir, scratch_dir):
    w = Warehouse.read(spark, small_dir)
    report = {r["table_name"]: r for r in publish_marts(spark, w, scratch_dir).collect()}
    assert set(report) == {m.name for m in MARTS}
    for m in MARTS:
        stored = TableSet(spark, scratch_dir).read(m.name)
        expected = m.build(w)
        if m.name in LAYOUTS:
            assert stored.schema.simpleString() == f"struct<{LAYOUTS[m.name]}>"
        assert report[m.name]["row_count"] == expected.count()
        rows = stored.select(F.input_file_name().alias("f"), F.struct(*m.sort_key).alias("k")).collect()
        by_file: dict[str, list] = {}
        for r in rows:
            by_file.setdefault(r["f"], []).append(tuple(r["k"]))
        values = [v for f in sorted(by_file) for v in by_file[f]]
        ordered = sorted(values, key=lambda t: tuple((v is not None, v) for v in t))
        assert values == ordered, m.name


def test_full_refresh_counts(spark, small_dir, scratch_dir):
    staging = read_staging(spark, small_dir)
    out = {r["table_name"]: r["row_count"] for r in full_refresh(spark, staging, scratch_dir).collect()}
    assert len(out) == 7 + len(MARTS)
    assert out["fact_sales"] > 0 and out["dim_customer"] > 0
    for m in MARTS:
        assert out[m.name] == TableSet(spark, f"{scratch_dir}/marts").read(m.name).count()
    stored = Warehouse.read(spark, f"{scratch_dir}/warehouse")
    assert out["fact_sales"] == stored.fact_sales.count()


def test_values_too_large_for_a_mart_are_found_and_never_stored(spark, small_dir):
    mart = next(m for m in MARTS if m.name == "revenue_by_category")
    report = spark.createDataFrame([("a", Decimal("1.25")), (None, Decimal("99999999999999.00"))], "category_name string, total_revenue decimal(20,2)")
    assert as_declared(mart, report.limit(1)).first().total_revenue == Decimal("1.25")
    with pytest.raises(Exception, match="revenue_by_category.total_revenue cannot hold 99999999999999.00"):
        as_declared(mart, report).collect()
    w = Warehouse.read(spark, small_dir)
    found = {(r.mart_name, r.column_name): r for r in mart_layout_check(w).collect()}
    assert len(found) == sum(len(m.declared) for m in MARTS)
    reviews = next(m for m in MARTS if m.name == "product_reviews").build(w)
    row = found["product_reviews", "avg_rating"]
    assert (row.position, row.data_type, row.overflow_rows) == (2, "decimal(3,1)", 0)
    assert (row.row_count, row.null_rows) == (reviews.count(), reviews.where("avg_rating is null").count())


def test_months_restated_by_a_batch(spark, small_dir, scratch_dir):
    before, folder = Warehouse.read(spark, small_dir), f"{scratch_dir}/warehouse"
    copy_warehouse(before, folder)
    staging = read_staging(spark, small_dir)
    months = {(r.year, r.month): r for r in refresh_marts_after_batch(spark, staging, folder, f"{scratch_dir}/marts").collect()}
    after = Warehouse.read(spark, folder).fact_sales

    def revenue(sales):
        rows = sales.groupBy(F.year("sale_date"), F.month("sale_date")).agg(F.sum("sale_total_price"), F.count(F.lit(1)))
        return {(r[0], r[1]): (r[2], r[3]) for r in rows.collect()}

    old, new = revenue(before.fact_sales), revenue(after)
    gained = {m: v[1] - old.get(m, (None, 0))[1] for m, v in new.items()}
    assert {m: r.sales_added for m, r in months.items()} == {m: n for m, n in gained.items() if n}
    assert all((r.revenue_before, r.revenue_after) == (old.get(m, (None, 0))[0], new[m][0]) for m, r in months.items())
    assert refresh_marts_after_batch(spark, staging, folder, f"{scratch_dir}/marts").isEmpty()


def _stored(spark, folder):
    marts = TableSet(spark, folder)
    return {m.name: sorted(map(str, marts.read(m.name).collect())) for m in MARTS}


def test_marts_after_a_batch_equal_a_full_computation(spark, small_dir, scratch_dir):
    folder, marts = f"{scratch_dir}/warehouse", f"{scratch_dir}/marts"
    copy_warehouse(Warehouse.read(spark, small_dir), folder)
    publish_marts(spark, Warehouse.read(spark, folder), marts)
    staging = read_staging(spark, small_dir)
    refresh_marts_after_batch(spark, staging, folder, marts)
    publish_marts(spark, Warehouse.read(spark, folder), f"{scratch_dir}/anew")
    assert _stored(spark, marts) == _stored(spark, f"{scratch_dir}/anew")


def test_totals_that_miss_a_load_are_counted_anew(spark, small_dir, scratch_dir):
    w, marts = Warehouse.read(spark, small_dir), TableSet(spark, scratch_dir)
    old, new = w.fact_sales.where("id % 3 > 0"), w.fact_sales.where("id % 3 = 0")
    reads = []
    for held, added in ((old, None), (w.fact_sales, new), (w.fact_sales, new.where("id % 2 = 0"))):
        marts.switch(write_totals(marts, replace(w, fact_sales=held), added))
        reads.append(sorted(marts.read("totals_by_month").collect(), key=str))
    assert reads[1] == reads[2] != reads[0]
    assert sum(r.orders for r in reads[1]) == w.fact_sales.count()


def test_readers_keep_all_old_marts_when_publishing_stops_half_way(spark, small_dir, scratch_dir):
    w = Warehouse.read(spark, small_dir)
    publish_marts(spark, w, scratch_dir)
    before = _stored(spark, scratch_dir)
    fewer = replace(w, fact_sales=w.fact_sales.where("id % 2 = 0"))
    broken = replace(MARTS[-1], build=lambda _: spark.range(1).select(F.raise_error(F.lit("stopped")).alias("year")))
    with pytest.raises(Exception):
        publish_marts(spark, fewer, scratch_dir, marts=(*MARTS[:-1], broken))
    assert _stored(spark, scratch_dir) == before
    publish_marts(spark, fewer, scratch_dir)
    assert _stored(spark, scratch_dir) != before
