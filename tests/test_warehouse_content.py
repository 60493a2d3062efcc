"""The stored warehouse, row for row, against SQL that derives each table from staging.

Surrogate keys are free to choose, so links are compared by what they point to.
"""

from __future__ import annotations

import os

import pytest

from kibble.model import WAREHOUSE_TABLES
from kibble.plans import loads, product_marts
from kibble.sources.tables import read_staging, work_dir

from tests.oracle import differences, duck

PRODUCT = "product_name, product_price, product_color, product_size, product_brand, product_material"
SUPPLIER = ("supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, "
            "supplier_country")


def _first(columns: str, key: str, order: str, where: str) -> str:
    """SQL for the first staging row of each key in an ascending order, NULLs first."""
    ranked = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in order.split(","))
    return f"SELECT {columns} FROM mock_data WHERE {where} QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {ranked}) = 1"


STORES = _first("store_name, store_location, store_city, store_state, store_country, store_phone, store_email", "store_email",
                "store_name, store_location, store_city, store_state, store_country, store_phone", "store_name IS NOT NULL")

# Per table: the stored rows with their links spelled out, and the same rows from staging.
CASES = {
    "dim_customer_pet": (
        "SELECT customer_pet_type, customer_pet_name, customer_pet_breed FROM stored_dim_customer_pet",
        """SELECT DISTINCT customer_pet_type, customer_pet_name, customer_pet_breed FROM mock_data
           WHERE customer_pet_type IS NOT NULL"""),
    "dim_customer": (
        """SELECT customer_email, customer_first_name, customer_last_name, customer_age, customer_country,
                  customer_postal_code, c.pet_category, customer_pet_type, customer_pet_name, customer_pet_breed
           FROM stored_dim_customer c LEFT JOIN stored_dim_customer_pet USING (customer_pet_id)""",
        "SELECT * EXCLUDE (whole) REPLACE (CASE WHEN whole THEN customer_pet_type END AS customer_pet_type, "
        "CASE WHEN whole THEN customer_pet_name END AS customer_pet_name, "
        "CASE WHEN whole THEN customer_pet_breed END AS customer_pet_breed) FROM (" + _first(
            "customer_email, customer_first_name, customer_last_name, customer_age, customer_country, customer_postal_code, "
            "pet_category, customer_pet_type, customer_pet_name, customer_pet_breed, customer_pet_type IS NOT NULL "
            "AND customer_pet_name IS NOT NULL AND customer_pet_breed IS NOT NULL AS whole",
            "customer_email",
            "customer_age, customer_first_name, customer_last_name, customer_country, customer_postal_code, pet_category, "
            "customer_pet_type, customer_pet_name, customer_pet_breed", "customer_email IS NOT NULL") + ")"),
    "dim_seller": (
        "SELECT seller_email, seller_first_name, seller_last_name, seller_country, seller_postal_code FROM stored_dim_seller",
        _first("seller_email, seller_first_name, seller_last_name, seller_country, seller_postal_code", "seller_email",
               "seller_last_name, seller_first_name, seller_country, seller_postal_code", "seller_email IS NOT NULL")),
    "dim_supplier": (
        f"SELECT {SUPPLIER} FROM stored_dim_supplier",
        f"SELECT DISTINCT {SUPPLIER} FROM mock_data WHERE supplier_name IS NOT NULL"),
    "dim_product": (
        f"""SELECT {PRODUCT}, product_category, product_quantity, product_weight, product_description, product_rating,
                   product_reviews, product_release_date, product_expiry_date, s.supplier_name, s.supplier_email,
                   product_supplier_id IS NULL OR product_supplier_id = (SELECT MIN(o.product_supplier_id)
                       FROM stored_dim_supplier o WHERE o.supplier_name = s.supplier_name AND o.supplier_email = s.supplier_email)
            FROM stored_dim_product LEFT JOIN stored_dim_supplier s USING (product_supplier_id)""",
        _first(f"""{PRODUCT}, product_category, product_quantity, product_weight, product_description, product_rating,
                   product_reviews, product_release_date, product_expiry_date,
                   CASE WHEN supplier_email IS NOT NULL THEN supplier_name END,
                   CASE WHEN supplier_name IS NOT NULL THEN supplier_email END, TRUE""", PRODUCT,
               "supplier_name, supplier_email, product_category, product_quantity, product_weight, product_description, "
               "product_rating, product_reviews, product_release_date, product_expiry_date", "product_name IS NOT NULL")),
    "dim_store": (
        "SELECT store_name, store_location, store_city, store_state, store_country, store_phone, store_email FROM stored_dim_store",
        STORES),
    "fact_sales": (
        f"""SELECT {PRODUCT}, seller_email, customer_email, store_name, store_email, sale_quantity, sale_total_price, sale_date
            FROM stored_fact_sales JOIN stored_dim_product USING (sale_product_id) JOIN stored_dim_seller USING (sale_seller_id)
            JOIN stored_dim_customer USING (sale_customer_id) JOIN stored_dim_store USING (sale_store_id)""",
        f"""SELECT DISTINCT {PRODUCT}, seller_email, customer_email, m.store_name, m.store_email, sale_quantity, sale_total_price,
                   CASE WHEN regexp_full_match(sale_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                        THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END
            FROM mock_data m JOIN ({STORES}) s ON m.store_name = s.store_name AND m.store_email = s.store_email
            WHERE sale_date IS NOT NULL AND seller_email IS NOT NULL AND customer_email IS NOT NULL
              AND {" AND ".join(c + " IS NOT NULL" for c in PRODUCT.split(", "))}"""),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_dir):
    """DuckDB over a staging folder and, as ``stored_<table>``, the warehouse loaded from it."""
    source, target = os.path.join(data_dir, request.param), work_dir(spark, "content-test")
    top = product_marts.staging_top_10_products(spark, read_staging(spark, source), target).collect()
    con = duck(source)
    for table in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW stored_{table.name} AS SELECT * FROM read_parquet('{target}/{table.name}/*.parquet')")
    return con, top


@pytest.mark.parametrize("table", WAREHOUSE_TABLES, ids=lambda t: t.name)
def test_stored_rows_match_staging(loaded, table):
    con, _ = loaded
    stored, expected = CASES[table.name]
    assert differences(con.execute(stored).fetchall(), con.execute(expected).fetchall()) is None
    rows, keys, low, high = con.execute(
        f"SELECT COUNT(*), COUNT(DISTINCT {table.primary_key}), MIN({table.primary_key}), MAX({table.primary_key}) "
        f"FROM stored_{table.name}").fetchone()
    assert (keys, low, high) == (rows, 1, rows)


def test_best_earning_products_of_the_loaded_warehouse(loaded):
    con, top = loaded
    sql = product_marts.TOP_10_PRODUCTS_SQL.replace("fact_sales", "stored_fact_sales").replace("dim_product", "stored_dim_product")
    assert differences([tuple(r) for r in top], con.execute(sql).fetchall()) is None


def test_customer_keys_are_dense_and_ignore_partitioning(spark, small_dir):
    staging = read_staging(spark, small_dir)
    keys = {r.customer_email: r.customer_key for r in loads.assign_surrogate_keys(staging).collect()}
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    again = loads.assign_surrogate_keys(staging.repartition(5, "sale_date")).collect()
    assert keys == {r.customer_email: r.customer_key for r in again}
