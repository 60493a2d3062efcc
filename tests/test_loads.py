"""What the warehouse load stores and reports, and the sample that ignores file splits."""

import pytest
from pyspark.sql import functions as F

from kibble.model import WAREHOUSE_TABLES
from kibble.plans import approximate, loads
from kibble.sources.tables import Warehouse, read_staging, work_dir


def test_a_second_load_reports_the_same_counts_and_all_keys_are_checked(spark, small_dir):
    folder, staging = work_dir(spark, "load-test"), read_staging(spark, small_dir)
    first = {r.table_name: r.row_count for r in loads.warehouse_full_load(spark, staging, folder).collect()}
    assert first == {r.table_name: r.row_count for r in loads.warehouse_full_load(spark, staging, folder).collect()}
    checks = {r.check_name for r in spark.read.parquet(f"{folder}/load_checks").where("table_name = 'fact_sales'").collect()}
    assert {"primary key id", "foreign key sale_product_id", "foreign key sale_store_id"} <= checks
    w = loads.StoredWarehouse(spark, folder).tables()
    emails = staging.select("customer_email").where("customer_email is not null").distinct()
    assert w.dim_customer.count() == emails.count() == w.dim_customer.agg(F.max("sale_customer_id")).first()[0]
    assert w.dim_customer.select("customer_email").exceptAll(emails).isEmpty()
    pairs = w.dim_supplier.groupBy("supplier_name", "supplier_email").count().where("count > 1 and supplier_email is not null")
    assert spark.read.parquet(f"{folder}/supplier_conflicts").count() == pairs.count()


def test_a_repeated_key_added_between_loads_stops_the_next_one(spark, small_dir):
    folder, staging = work_dir(spark, "load-test"), read_staging(spark, small_dir)
    loads.load_warehouse(spark, staging, folder)
    store = loads.StoredWarehouse(spark, folder)
    files = {f for r in store.read(loads.CHECKED).where("table_name = 'dim_seller'").collect() for f in r.files}
    assert files == set(store.read("dim_seller").inputFiles())
    sales = store.read("fact_sales").count()
    store.append(store.read("dim_seller").limit(1), "dim_seller")  # a repeated key made up for the test
    for _ in range(2):
        with pytest.raises(loads.LoadCheckError, match="primary key sale_seller_id"):
            loads.load_warehouse(spark, staging, folder)
    assert store.read("fact_sales").count() == sales


def test_only_absent_tables_are_created(spark, small_dir):
    folder, like = work_dir(spark, "create-test"), Warehouse.read(spark, small_dir)
    like.dim_store.write.parquet(f"{folder}/dim_store")
    loads.create_warehouse_tables(spark, folder, like)
    for table in WAREHOUSE_TABLES:
        expected = like.dim_store.count() if table.name == "dim_store" else 0
        assert spark.read.parquet(f"{folder}/{table.name}").count() == expected


def test_sample_does_not_depend_on_partitions(spark, small_dir):
    w = Warehouse.read(spark, small_dir)
    whole = sorted(map(tuple, approximate.sampled_store_revenue(w, 0.2).collect()))
    w.fact_sales = w.fact_sales.repartition(7)
    again = sorted(map(tuple, approximate.sampled_store_revenue(w, 0.2).collect()))
    assert [a[0] for a in whole] == [b[0] for b in again]
    assert all(abs(a[1] - b[1]) < 1e-3 for a, b in zip(whole, again))
