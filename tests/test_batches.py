"""Incremental loads into an existing warehouse and file-by-file loads of CSV exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kibble.model import WAREHOUSE_TABLES
from kibble.plans.batches import copy_warehouse, incremental_warehouse_load, resume_load
from kibble.plans.loads import load_warehouse
from kibble.sources.tables import Warehouse, read_staging


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_load_keeps_rows_and_repeats_add_nothing(spark, small_dir, scratch_dir):
    existing = Warehouse.read(spark, small_dir)
    copy_warehouse(existing, scratch_dir)
    staging = read_staging(spark, small_dir)
    first = {r["table_name"]: r for r in incremental_warehouse_load(spark, staging, scratch_dir).collect()}
    assert set(first) == {t.name for t in WAREHOUSE_TABLES}
    stored = Warehouse.read(spark, scratch_dir)
    for t in WAREHOUSE_TABLES:
        before = existing.table(t.name)
        assert first[t.name]["rows_before"] == before.count()
        after = stored.table(t.name)
        assert after.count() == first[t.name]["rows_before"] + first[t.name]["rows_added"]
        # Existing rows are unchanged, keys included.
        assert before.exceptAll(after).isEmpty()
        assert after.select(t.primary_key).distinct().count() == after.count()
    # Emails new to the warehouse are exactly those added.
    new_emails = staging.where(F.col("customer_email").isNotNull()).select("customer_email").distinct() \
        .subtract(existing.dim_customer.select("customer_email"))
    assert new_emails.count() == first["dim_customer"]["rows_added"]
    again = incremental_warehouse_load(spark, staging, scratch_dir).collect()
    assert all(r["rows_added"] == 0 for r in again)


def test_resume_equals_uninterrupted_load(spark, small_dir, scratch_dir):
    staging = read_staging(spark, small_dir)
    whole, stopped = f"{scratch_dir}/whole", f"{scratch_dir}/stopped"
    load_warehouse(spark, staging, whole)
    load_warehouse(spark, staging, stopped, tuple(t.name for t in WAREHOUSE_TABLES[:3]))
    report = {r["table_name"]: r for r in resume_load(spark, staging, stopped).collect()}
    assert report["dim_customer"]["rows_added"] == 0
    assert report["fact_sales"]["rows_before"] == 0
    a, b = Warehouse.read(spark, whole), Warehouse.read(spark, stopped)
    for t in WAREHOUSE_TABLES:
        assert _rows(a.table(t.name)) == _rows(b.table(t.name)), t.name
