"""Loading staging into a stored warehouse: first loads, repeat loads and resumed loads.

A warehouse is a folder holding one Parquet table folder per warehouse table. Every load is
incremental: for each table, in parent-to-child order, it computes the members and sales
that are new against what is already stored, appends them, and reads the whole table back
before building its children. Reading back cuts the lineage at each table, so a lost
executor recomputes at most one table's stage, and a load stopped part way is finished by
running it again: tables already written contribute nothing new.

Unresolved sales are written to ``quarantined_sales`` (overwritten per run) and the checks
on keys are written to ``load_checks``. A check that would let a broken row in (duplicate
or NULL primary key, NULL required key, orphan foreign key) stops the load before the fact
is written; violations of declared unique keys that staging itself causes are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.model import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_PET,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    TABLES_BY_NAME,
    WAREHOUSE_TABLES,
)
from kibble.operators.checks import orphan_report, unique_violations
from kibble.operators.keys import assign_dense_keys
from kibble.plans.warehouse import (
    build_customers,
    build_fact,
    build_pets,
    build_products,
    build_sellers,
    build_stores,
    build_suppliers,
    dated_sales,
    resolve_sales,
    sales_with_failed_lookups,
    unresolved,
)
from kibble.sources.tables import Warehouse, path_exists, read_staging, work_dir, write_sorted

QUARANTINE = "quarantined_sales"
CHECKS = "load_checks"
# Files of the dimensions that a load has checked, with the range of their keys.
CHECKED, CHECKED_SCHEMA = "checked_files", "table_name string, files array<string>, lowest bigint, highest bigint"
# Dated staging sales with their looked-up keys, written once per fact load.
RESOLVED = "resolved_sales"
# Sales about to be appended to the fact, while their keys are checked.
NEW_SALES = "new_sales"
# Supplier names and e-mails that several supplier rows share.
SUPPLIER_CONFLICTS = "supplier_conflicts"


class LoadCheckError(RuntimeError):
    """A key check failed; the fact was not written."""


def _typed(df: DataFrame, name: str) -> DataFrame:
    t = TABLES_BY_NAME[name]
    return df.select(*[F.col(n).cast(dt).alias(n) for n, dt in t.columns])


@dataclass
class StoredWarehouse:
    """A warehouse kept as Parquet table folders under ``base``."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame | None:
        """The stored table (typed as declared), or None when it was never written."""
        if not self.exists(name):
            return None
        df = self.spark.read.parquet(self.path(name))
        return _typed(df, name) if name in TABLES_BY_NAME else df

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to a table and return the whole stored table."""
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def tables(self) -> Warehouse:
        return Warehouse(**{t.name: self.read(t.name) for t in WAREHOUSE_TABLES})


def _count(df: DataFrame | None) -> int:
    return 0 if df is None else df.count()


# How each table finds its new rows: (builder, names of the stored parent tables it needs).
_BUILDERS = {
    DIM_CUSTOMER_PET.name: (lambda s, p, e: build_pets(s, e), ()),
    DIM_CUSTOMER.name: (lambda s, p, e: build_customers(s, p[0], e), (DIM_CUSTOMER_PET.name,)),
    DIM_SELLER.name: (lambda s, p, e: build_sellers(s, e), ()),
    DIM_SUPPLIER.name: (lambda s, p, e: build_suppliers(s, e), ()),
    DIM_PRODUCT.name: (lambda s, p, e: build_products(s, p[0], e), (DIM_SUPPLIER.name,)),
    DIM_STORE.name: (lambda s, p, e: build_stores(s, e), ()),
}


def _unchecked(store: StoredWarehouse, name: str, key: str) -> tuple[DataFrame, DataFrame, tuple]:
    """What no load has checked yet of table ``name``: the rows of its new files, the keys these share with
    checked files, and an entry for ``CHECKED``.

    The entry holds the files and their lowest and highest key. New members get keys above all stored ones, so
    checked files are only read again where a new file's keys lie in their range.
    """
    stored = store.read(name)
    checked = store.read(CHECKED)
    entries = [] if checked is None else checked.where(F.col("table_name") == name).collect()
    files = set(stored.inputFiles())
    new = sorted(files.difference(*[e.files for e in entries])) if entries else sorted(files)
    fresh = _typed(store.spark.read.parquet(*new), name) if new else stored.limit(0)
    lowest, highest = fresh.agg(F.min(key), F.max(key)).first() if new else (None, None)
    near = [f for e in entries if None not in (lowest, e.lowest) and e.lowest <= highest and e.highest >= lowest for f in e.files if f in files]
    keys = fresh.select(key)
    shared = _typed(store.spark.read.parquet(*near), name).select(key).join(keys, key, "left_semi") if near else keys.limit(0)
    return fresh, shared, (name, new, lowest, highest)


def _hard_checks(store: StoredWarehouse) -> tuple[DataFrame, list[tuple]]:
    """Checks of the dimension rows that no load has checked yet, which must hold before sales are appended:
    one row per check with the number of violations, and the entries to add to ``CHECKED`` once they hold."""
    rows, entries = [], []
    for t in WAREHOUSE_TABLES[:-1]:
        fresh, shared, entry = _unchecked(store, t.name, t.primary_key)
        entries.append(entry)
        # Primary key repeats and NULLs from one grouped pass.
        per_key = fresh.select(t.primary_key).unionByName(shared).groupBy(F.col(t.primary_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        rows.append(per_key.agg(
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("_dup"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("_null"),
        ).select(F.inline(F.array(
            F.struct(F.lit(t.name).alias("table_name"), F.lit("primary key " + t.primary_key).alias("check_name"),
                     F.col("_dup").alias("violations"), F.lit(True).alias("blocking")),
            F.struct(F.lit(t.name).alias("table_name"), F.lit("not null " + t.primary_key).alias("check_name"),
                     F.col("_null").alias("violations"), F.lit(True).alias("blocking"))))))
        for key in t.unique_keys:
            alike = store.read(t.name).select(*key).join(fresh.select(*key).distinct(), list(key), "left_semi")
            rows.append(unique_violations(alike, list(key)).select(
                F.lit(t.name).alias("table_name"), F.lit("unique " + ", ".join(key)).alias("check_name"),
                F.col("violating_keys").alias("violations"), F.lit(False).alias("blocking")))
        for column, parent in t.foreign_keys:
            p = TABLES_BY_NAME[parent]
            rows.append(orphan_report(fresh, column, store.read(parent), p.primary_key).select(
                F.lit(t.name).alias("table_name"), F.lit(f"foreign key {column}").alias("check_name"),
                F.col("orphan_rows").alias("violations"), F.lit(True).alias("blocking")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out, [e for e in entries if e[1]]


def _fact_checks(new_sales: DataFrame, w: Warehouse) -> DataFrame:
    """Checks of the sales about to be appended: required values, repeated or taken ids, and
    every foreign key against its dimension."""
    key, name = FACT_SALES.primary_key, FACT_SALES.name
    nulls = new_sales.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_SALES.required])
    rows = [nulls.select(F.inline(F.array(*[
        F.struct(F.lit("not null " + c).alias("check_name"), F.col(c).alias("violations")) for c in FACT_SALES.required])))]
    ids = new_sales.select(key)
    lowest = ids.agg(F.min(key)).first()[0]
    if w.fact_sales is not None and lowest is not None:
        # Only stored ids from the lowest new one on can be taken again; the scan skips the others.
        taken = w.fact_sales.where(F.col(key) >= lowest).select(key)
        ids = ids.unionByName(taken.join(ids, key, "left_semi"))
    rows.append(unique_violations(ids, [key]).select(F.lit("primary key " + key), "violating_keys"))
    for column, parent in FACT_SALES.foreign_keys:
        found = orphan_report(new_sales, column, getattr(w, parent), TABLES_BY_NAME[parent].primary_key)
        rows.append(found.select(F.lit("foreign key " + column), "orphan_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out.select(F.lit(name).alias("table_name"), "check_name", F.col("violations").cast("bigint").alias("violations"),
                      F.lit(True).alias("blocking"))


def supplier_conflicts(suppliers: DataFrame) -> DataFrame:
    """(supplier_name, supplier_email) pairs held by several supplier rows, with their number."""
    pairs = suppliers.where(F.col("supplier_name").isNotNull() & F.col("supplier_email").isNotNull())
    return pairs.groupBy("supplier_name", "supplier_email").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def load_warehouse(spark: SparkSession, staging: DataFrame, base: str,
                   tables: tuple[str, ...] | None = None, quarantine: str = QUARANTINE) -> DataFrame:
    """Load one staging batch into the warehouse under ``base``; return per table
    ``table_name``, ``rows_before`` and ``rows_added``, plus a ``quarantined_sales`` row
    (rows_added = dated staging rows set aside for an unresolved key).

    ``tables`` limits the run to some tables (in load order); parents that are not loaded
    must already be stored. Running the same batch again adds nothing. Unresolved sales
    replace the table ``quarantine`` under ``base``; the batch's sales with their looked-up
    keys replace the table ``resolved_sales`` there.
    """
    store = StoredWarehouse(spark, base)
    wanted = [t.name for t in WAREHOUSE_TABLES if tables is None or t.name in tables]
    report = []
    for name in wanted:
        existing = store.read(name)
        before = _count(existing)
        if name == FACT_SALES.name:
            w = store.tables()
            # Written once and read back: the quarantine, the checks and the fact all scan this
            # table instead of repeating the four lookup joins, and lost executors recompute
            # from it rather than from staging.
            resolved = store.replace(
                resolve_sales(staging, w.dim_product, w.dim_seller, w.dim_customer, w.dim_store), RESOLVED)
            quarantined = store.replace(resolved.where(unresolved(resolved)), quarantine)
            # The new sales are stored aside first: what is checked is exactly what is appended.
            fresh = store.replace(_typed(build_fact(resolved, existing), name), NEW_SALES)
            dimension_checks, checked = _hard_checks(store)
            checks = store.replace(dimension_checks.unionByName(_fact_checks(fresh, w)), CHECKS)
            failed = checks.where(F.col("blocking") & (F.col("violations") > 0))
            if not failed.isEmpty():
                raise LoadCheckError(f"key checks failed: {failed.collect()}")
            if checked:
                store.append(spark.createDataFrame(checked, CHECKED_SCHEMA).coalesce(1), CHECKED)
            report.append((QUARANTINE, 0, quarantined.count()))
            # Stored by day, so that later loads and reports on some days skip the files of others.
            write_sorted(_typed(fresh, name), store.path(name), ["sale_date", "id"], "append")
            report.append((name, before, store.read(name).count() - before))
        else:
            builder, parents = _BUILDERS[name]
            parent_frames = [store.read(p) for p in parents]
            if any(p is None for p in parent_frames):
                raise LoadCheckError(f"{name} needs its parent tables {parents} stored first")
            stored = store.append(_typed(builder(staging, parent_frames, existing), name), name)
            report.append((name, before, stored.count() - before))
            if name == DIM_SUPPLIER.name:
                store.replace(supplier_conflicts(stored), SUPPLIER_CONFLICTS)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint")


def create_warehouse_tables(spark: SparkSession, base: str, like: Warehouse) -> DataFrame:
    """Create each warehouse table under ``base`` that is absent, empty and with the columns and types
    of the same table in ``like``; existing tables are left untouched. Returns the layout: one
    row per column with its position, SQL type name and nullability."""
    store = StoredWarehouse(spark, base)
    rows = []
    for name, table in like.items():
        required = {f.name for f in TABLES_BY_NAME[name].schema.fields if not f.nullable}
        if not store.exists(name):
            table.limit(0).write.parquet(store.path(name))
        for pos, field in enumerate(table.schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString(), field.name not in required))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "nullable boolean")


CREATE_WAREHOUSE_TABLES_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'DATE' THEN 'date'
            ELSE lower(data_type) END AS data_type,
       NOT (ordinal_position = 1 OR (table_name = 'fact_sales' AND ordinal_position BETWEEN 2 AND 5)) AS nullable
FROM information_schema.columns
WHERE table_name IN ('dim_customer_pet', 'dim_customer', 'dim_seller', 'dim_supplier', 'dim_product',
                     'dim_store', 'fact_sales')
"""


# ---------------------------------------------------------------------------------------------
# Jobs over a staging folder: each writes its tables to a fresh folder of this run
# ---------------------------------------------------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> StoredWarehouse:
    return StoredWarehouse(spark, work_dir(spark, name))


def load_tables_job(spark: SparkSession, base: str, tables: tuple[str, ...], name: str) -> DataFrame:
    """Load ``tables`` (with their parents) from the staging in ``base`` into a new warehouse
    folder and return the stored last table."""
    store = _fresh_store(spark, name)
    load_warehouse(spark, read_staging(spark, base), store.base, tables)
    return store.read(tables[-1])


def load_dim_customer_pet_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_CUSTOMER_PET.name,), "load_dim_customer_pet")


def load_dim_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_CUSTOMER_PET.name, DIM_CUSTOMER.name), "load_dim_customer")


def load_dim_seller_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_SELLER.name,), "load_dim_seller")


def load_dim_supplier_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_SUPPLIER.name,), "load_dim_supplier")


def load_dim_product_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_SUPPLIER.name, DIM_PRODUCT.name), "load_dim_product")


def load_dim_store_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, (DIM_STORE.name,), "load_dim_store")


def load_fact_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return load_tables_job(spark, base, tuple(t.name for t in WAREHOUSE_TABLES), "load_fact_sales")


def warehouse_full_load(spark: SparkSession, staging: DataFrame, base: str) -> DataFrame:
    """Load all seven tables into the warehouse under ``base``; rows stored per table afterwards
    and the number of quarantined staging rows. Loading the same batch again gives the same counts."""
    report = load_warehouse(spark, staging, base)
    return report.select("table_name", (F.col("rows_before") + F.col("rows_added")).alias("row_count"))


def warehouse_full_load_job(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_full_load(spark, read_staging(spark, base), work_dir(spark, "warehouse"))


# ---------------------------------------------------------------------------------------------
# Views of the load that need no writing
# ---------------------------------------------------------------------------------------------

def unresolved_sale_dimensions(staging: DataFrame) -> DataFrame:
    """Dated staging sales whose product, seller, customer or store lookup fails, grouped by
    the lookup columns shown and the four failure flags, with the staging rows per group."""
    sales = sales_with_failed_lookups(staging)
    return sales.where(unresolved(sales)).groupBy(
        "customer_email", "seller_email", "store_name", "store_email", "product_name", "product_color",
        "no_product", "no_seller", "no_customer", "no_store",
    ).agg(F.count(F.lit(1)).alias("rows"))


_STORE_NAMES_SQL = """
WITH store_names AS (
    SELECT store_email, MIN(store_name) AS kept_name FROM mock_data
    WHERE store_name IS NOT NULL AND store_email IS NOT NULL GROUP BY store_email
), sales AS (
    SELECT m.*, product_name IS NULL OR product_price IS NULL OR product_color IS NULL OR product_size IS NULL
                OR product_brand IS NULL OR product_material IS NULL AS no_product,
           seller_email IS NULL AS no_seller, customer_email IS NULL AS no_customer,
           COALESCE(store_name <> kept_name, TRUE) AS no_store,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
    FROM mock_data m LEFT JOIN store_names USING (store_email) WHERE sale_date IS NOT NULL
)
"""

UNRESOLVED_SALE_DIMENSIONS_SQL = _STORE_NAMES_SQL + """
SELECT customer_email, seller_email, store_name, store_email, product_name, product_color,
       no_product, no_seller, no_customer, no_store, COUNT(*) AS rows
FROM sales WHERE no_product OR no_seller OR no_customer OR no_store GROUP BY ALL
"""


def load_row_funnel(staging: DataFrame) -> DataFrame:
    """Row counts through the fact load: all staging rows, with date text, with a parsed
    date, resolved, and loaded (distinct sales, counted by what their keys stand for)."""
    sales = sales_with_failed_lookups(staging)
    total = staging.agg(F.count(F.lit(1)).alias("n")).select(F.lit("staging").alias("stage"), "n")
    dated = sales.agg(
        F.count(F.lit(1)).alias("with_date_text"),
        F.count("sale_date").alias("parsed_date"),
        F.count_if(~unresolved(sales)).alias("resolved"),
    ).select(F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n"))
                                for s in ("with_date_text", "parsed_date", "resolved")])))
    distinct = sales.where(~unresolved(sales)).distinct()
    loaded = distinct.agg(F.count(F.lit(1)).alias("n")).select(F.lit("loaded").alias("stage"), "n")
    return total.unionByName(dated).unionByName(loaded).select("stage", F.col("n").cast("bigint").alias("row_count"))


LOAD_ROW_FUNNEL_SQL = _STORE_NAMES_SQL + """
, resolved AS (SELECT * FROM sales WHERE NOT (no_product OR no_seller OR no_customer OR no_store))
SELECT 'staging' AS stage, COUNT(*) AS row_count FROM mock_data
UNION ALL SELECT 'with_date_text', COUNT(*) FROM sales
UNION ALL SELECT 'parsed_date', COUNT(day) FROM sales
UNION ALL SELECT 'resolved', COUNT(*) FROM resolved
UNION ALL SELECT 'loaded', COUNT(*) FROM (
    SELECT DISTINCT product_name, product_price, product_color, product_size, product_brand, product_material,
           seller_email, customer_email, store_email, sale_quantity, sale_total_price, day FROM resolved)
"""


def assign_surrogate_keys(staging: DataFrame) -> DataFrame:
    """Every distinct non-NULL customer e-mail with a dense key 1..n, the same for the same
    input whatever its partitioning."""
    emails = staging.where(F.col("customer_email").isNotNull()).select("customer_email").distinct()
    return assign_dense_keys(emails, ["customer_email"], "customer_key").select("customer_email", "customer_key")


def unresolved_sale_dimensions_job(spark: SparkSession, base: str) -> DataFrame:
    return unresolved_sale_dimensions(read_staging(spark, base))


def load_row_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return load_row_funnel(read_staging(spark, base))


def assign_surrogate_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return assign_surrogate_keys(read_staging(spark, base))


def create_warehouse_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return create_warehouse_tables(spark, work_dir(spark, "empty_warehouse"), Warehouse.read(spark, base))


__all__ = [
    "LoadCheckError",
    "StoredWarehouse",
    "create_warehouse_tables",
    "dated_sales",
    "load_warehouse",
    "warehouse_full_load",
]
