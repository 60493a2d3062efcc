"""Streaming jobs against their batch equivalents, including a restart with new files."""

from __future__ import annotations

import json
import os

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date
from kibble.model import PET_KEY, PRODUCT_KEY, SALE_VALUES, STAGING_SCHEMA, SUPPLIER_COLUMNS
from kibble.sources.tables import Warehouse, read_staging
from kibble.streaming import staging


def _split(spark, small_dir, folder, parts, start=0, stop=None):
    """Write staging rows in stored order as ``parts`` files, one write each, so they
    arrive one after another; ``start``/``stop`` pick a range of the parts."""
    rows = read_staging(spark, small_dir).withColumn("_pos", F.monotonically_increasing_id()).coalesce(1)
    rows = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("_pos")))
    for i in range(start, stop if stop is not None else parts):
        rows.where(F.col("_part") == i + 1).drop("_pos", "_part").coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_revenue_and_restart(spark, small_dir, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _split(spark, small_dir, source, 4, 0, 2)
    staging.stream_monthly_revenue(spark, source, out).collect()
    _split(spark, small_dir, source, 4, 2, 4)
    result = staging.stream_monthly_revenue(spark, source, out)
    batch = read_staging(spark, small_dir).select(parse_sale_date("sale_date").alias("d"), "sale_total_price") \
        .where("d IS NOT NULL").groupBy(F.year("d").alias("year"), F.month("d").alias("month")) \
        .agg(F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"), F.count(F.lit(1)).alias("rows"))
    assert _sorted(result) == _sorted(batch)


def test_small_files_share_a_micro_batch(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/in"
    _split(spark, small_dir, source, 3)
    for limit, batches in (({}, 1), ({"bytes_per_trigger": 1}, 3)):
        rows = []
        stream = staging.staging_stream(spark, source, **limit)
        staging.run_until_caught_up(stream, f"{scratch_dir}/{batches}", "count", lambda batch, _, rows=rows: rows.append(batch.count()))
        assert len(rows) == batches and sum(rows) == read_staging(spark, small_dir).count()


def test_top_products_by_units(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/in"
    _split(spark, small_dir, source, 3)
    result = [tuple(r) for r in staging.stream_top_products_by_units(spark, source, f"{scratch_dir}/out").collect()]
    batch = read_staging(spark, small_dir).where("product_name IS NOT NULL").groupBy("product_name") \
        .agg(F.sum("sale_quantity").cast("bigint").alias("units")) \
        .orderBy(F.col("units").desc_nulls_last(), "product_name").limit(10)
    assert result == [tuple(r) for r in batch.collect()]


def test_deduplicate_across_batches_and_restart(spark, small_dir, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _split(spark, small_dir, source, 3, 0, 2)
    staging.stream_deduplicate_staging(spark, source, out).collect()
    _split(spark, small_dir, source, 3, 2, 3)
    # The same rows arrive again in a new file; none may be emitted twice.
    read_staging(spark, small_dir).coalesce(1).write.mode("append").parquet(source)
    result = staging.stream_deduplicate_staging(spark, source, out)
    full = read_staging(spark, small_dir)
    assert result.count() == full.distinct().count()
    assert result.exceptAll(full.distinct()).isEmpty()


def test_deduplicate_small_files_in_one_batch(spark, small_dir, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for _ in range(3):
        read_staging(spark, small_dir).coalesce(1).write.mode("append").parquet(source)
    result = staging.stream_deduplicate_staging(spark, source, out)
    assert result.count() == read_staging(spark, small_dir).distinct().count()
    assert [d for d in os.listdir(f"{out}/distinct_staging") if d.startswith("batch_id=")] == ["batch_id=0"]


def test_deduplicate_keeps_seen_rows_on_disk(spark, small_dir, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    read_staging(spark, small_dir).coalesce(1).write.parquet(source)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    staging.stream_deduplicate_staging(spark, source, out)
    with open(f"{out}/checkpoints/distinct_staging/offsets/0") as f:
        settings = json.loads(f.read().split("\n")[1])["conf"]
    assert settings[provider].endswith(".RocksDBStateStoreProvider")
    assert spark.conf.get(provider) == before


def test_deduplicate_goes_on_from_a_checkpoint_with_state_in_memory(spark, small_dir, scratch_dir, monkeypatch):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for settings in ({}, staging.STATE_ON_DISK):
        monkeypatch.setattr(staging, "STATE_ON_DISK", settings)
        read_staging(spark, small_dir).coalesce(1).write.mode("append").parquet(source)
        result = staging.stream_deduplicate_staging(spark, source, out)
        assert result.count() == read_staging(spark, small_dir).distinct().count()


def test_store_windows_drop_late_rows(spark, scratch_dir):
    # Made-up sales, one file and so one batch each: three on-time days, then a sale far behind the
    # watermark. A watermark drops late rows from the second batch after the one that raised it.
    cols = STAGING_SCHEMA
    source = f"{scratch_dir}/in"

    def sale(date, total):
        values = {f.name: None for f in cols.fields}
        values.update(store_email="a@x.test", store_name="A", sale_date=date, sale_total_price=total)
        return spark.createDataFrame([tuple(values[f.name] for f in cols.fields)], cols).coalesce(1)

    sale("1/1/2021", Decimal("1.00")).write.mode("append").parquet(source)
    sale("3/1/2021", Decimal("2.00")).write.mode("append").parquet(source)
    sale("3/2/2021", Decimal("16.00")).write.mode("append").parquet(source)
    sale("1/2/2021", Decimal("4.00")).write.mode("append").parquet(source)
    sale("6/1/2021", Decimal("8.00")).write.mode("append").parquet(source)
    for zone in ("UTC", "Europe/Berlin", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = staging.stream_store_daily_revenue_windows(spark, source, f"{scratch_dir}/{zone}").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        by_day = {str(r["sale_day"]): r["revenue"] for r in rows}
        assert by_day == {"2021-01-01": Decimal("1.00"), "2021-03-01": Decimal("2.00"), "2021-03-02": Decimal("16.00")}, zone


def test_warehouse_stream_restarts_without_losing_or_doubling_rows(spark, small_dir, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _split(spark, small_dir, source, 3, 0, 2)
    staging.stream_staging_to_warehouse(spark, source, out).collect()
    before = Warehouse.read(spark, f"{out}/warehouse")
    kept = {name: df.collect() for name, df in before.items()}
    _split(spark, small_dir, source, 3, 2, 3)
    # The same rows arrive again in a new file; they add nothing.
    read_staging(spark, small_dir).coalesce(1).write.mode("append").parquet(source)
    counts = {r.table_name: r.row_count for r in staging.stream_staging_to_warehouse(spark, source, out).collect()}
    rows = read_staging(spark, small_dir)
    identities = {
        "dim_customer_pet": (PET_KEY, "customer_pet_type"), "dim_customer": (["customer_email"], "customer_email"),
        "dim_seller": (["seller_email"], "seller_email"), "dim_supplier": (SUPPLIER_COLUMNS, "supplier_name"),
        "dim_product": (PRODUCT_KEY, "product_name"), "dim_store": (["store_email"], "store_name"),
    }
    assert counts == {name: rows.where(F.col(needed).isNotNull()).select(*identity).distinct().count()
                      for name, (identity, needed) in identities.items()}
    after = Warehouse.read(spark, f"{out}/warehouse")
    for name, df in after.items():
        assert set(kept[name]) <= set(df.collect()), name
    sales = after.fact_sales
    assert sales.count() == sales.select(*SALE_VALUES).distinct().count() == sales.select("id").distinct().count()
