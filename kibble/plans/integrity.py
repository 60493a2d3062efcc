"""Integrity of a stored warehouse: foreign keys, primary and unique keys, and revenue totals
that the reports must reconcile to.

Each check reduces the large side to one row per key value (a partial aggregate) before
any join, and returns counts rather than failing, so a caller decides what is fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.model import TABLES_BY_NAME, WAREHOUSE_TABLES
from kibble.operators.checks import orphan_report, unique_violations
from kibble.sources.tables import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_orphan_keys(w: Warehouse) -> DataFrame:
    """One row per foreign-key edge ('child_table.column'): NULL child keys, child rows whose
    key has no parent, and how many distinct such keys."""
    rows = []
    for t in WAREHOUSE_TABLES:
        for column, parent in t.foreign_keys:
            p = TABLES_BY_NAME[parent]
            rows.append(orphan_report(w.table(t.name), column, w.table(parent), p.primary_key)
                        .select(F.lit(f"{t.name}.{column}").alias("edge"), "null_keys", "orphan_rows", "orphan_keys"))
    return _union(rows)


def warehouse_orphan_keys_sql() -> str:
    parts = []
    for t in WAREHOUSE_TABLES:
        for column, parent in t.foreign_keys:
            pk = TABLES_BY_NAME[parent].primary_key
            parts.append(
                f"SELECT '{t.name}.{column}' AS edge, CAST(COUNT(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_keys, "
                f"CAST(COUNT(*) FILTER (WHERE c.{column} IS NOT NULL AND p.{pk} IS NULL) AS BIGINT) AS orphan_rows, "
                f"CAST(COUNT(DISTINCT CASE WHEN c.{column} IS NOT NULL AND p.{pk} IS NULL THEN c.{column} END) AS BIGINT)"
                f" AS orphan_keys "
                f"FROM {t.name} c LEFT JOIN (SELECT DISTINCT {pk} FROM {parent}) p ON p.{pk} = c.{column}")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_ORPHAN_KEYS_SQL = warehouse_orphan_keys_sql()


def warehouse_key_uniqueness(w: Warehouse) -> DataFrame:
    """One row per primary or declared unique key: distinct key values held by more than one
    row (keys with a NULL part never conflict) and, for primary keys, NULL keys."""
    rows = []
    for t in WAREHOUSE_TABLES:
        df = w.table(t.name)
        rows.append(unique_violations(df, [t.primary_key]).crossJoin(
            df.agg(F.count_if(F.col(t.primary_key).isNull()).cast("bigint").alias("null_keys")))
            .select(F.lit(t.name).alias("table_name"), F.lit(t.primary_key).alias("columns"),
                    "violating_keys", "null_keys"))
        for key in t.unique_keys:
            rows.append(unique_violations(df, list(key)).select(
                F.lit(t.name).alias("table_name"), F.lit(",".join(key)).alias("columns"), "violating_keys",
                F.lit(0).cast("bigint").alias("null_keys")))
    return _union(rows)


def warehouse_key_uniqueness_sql() -> str:
    parts = []
    for t in WAREHOUSE_TABLES:
        pk = t.primary_key
        parts.append(
            f"SELECT '{t.name}' AS table_name, '{pk}' AS columns, "
            f"(SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT {pk} FROM {t.name} WHERE {pk} IS NOT NULL "
            f"GROUP BY {pk} HAVING COUNT(*) > 1)) AS violating_keys, "
            f"(SELECT CAST(COUNT(*) AS BIGINT) FROM {t.name} WHERE {pk} IS NULL) AS null_keys")
        for key in t.unique_keys:
            cols = ", ".join(key)
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{t.name}' AS table_name, '{','.join(key)}' AS columns, "
                f"(SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT {cols} FROM {t.name} WHERE {not_null} "
                f"GROUP BY {cols} HAVING COUNT(*) > 1)) AS violating_keys, CAST(0 AS BIGINT) AS null_keys")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_KEY_UNIQUENESS_SQL = warehouse_key_uniqueness_sql()


def revenue_reconciliation(w: Warehouse) -> DataFrame:
    """Fact revenue against what reaches the category, city, country, monthly and supplier
    country reports; gap is fact revenue minus each check's total.

    The fact is read once, totalled by product, store and whether it is dated. A report counts
    a total as often as its dimension holds the key, which is once in a sound warehouse.
    """
    sales = w.fact_sales.groupBy("sale_product_id", "sale_store_id", F.col("sale_date").isNotNull().alias("dated")) \
        .agg(F.sum("sale_total_price").alias("r"))
    suppliers = w.dim_supplier.groupBy("product_supplier_id").agg(F.count(F.lit(1)).alias("n"))
    products = w.dim_product.select("sale_product_id", "product_supplier_id").join(suppliers, "product_supplier_id", "left") \
        .groupBy("sale_product_id").agg(F.count(F.lit(1)).alias("in_products"), F.sum("n").alias("in_suppliers"))
    stores = w.dim_store.groupBy("sale_store_id").agg(F.count(F.lit(1)).alias("in_stores"))
    found = sales.join(products, "sale_product_id", "left").join(stores, "sale_store_id", "left")
    r = F.col("r")
    reached = {
        "fact": r, "by_category": r * F.col("in_products"), "by_store_city": r * F.col("in_stores"),
        "by_store_country": r * F.col("in_stores"), "dated": F.when(F.col("dated"), r),
        "with_supplier": r * F.col("in_suppliers"),
    }
    totals = found.agg(*[F.sum(value).cast("decimal(20,2)").alias(name) for name, value in reached.items()])
    gap = {name: (F.coalesce("fact", F.lit(0)) - F.coalesce(name, F.lit(0))).cast("decimal(21,2)") for name in reached}
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("revenue"), gap[name].alias("gap")) for name in reached])))


REVENUE_RECONCILIATION_SQL = """
WITH fact AS (SELECT SUM(sale_total_price) AS r FROM fact_sales),
checks AS (
  SELECT 'fact' AS check_name, (SELECT r FROM fact) AS revenue
  UNION ALL SELECT 'by_category', SUM(f.sale_total_price) FROM fact_sales f JOIN dim_product p USING (sale_product_id)
  UNION ALL SELECT 'by_store_city', SUM(f.sale_total_price) FROM fact_sales f JOIN dim_store s USING (sale_store_id)
  UNION ALL SELECT 'by_store_country', SUM(f.sale_total_price) FROM fact_sales f JOIN dim_store s USING (sale_store_id)
  UNION ALL SELECT 'dated', SUM(sale_total_price) FROM fact_sales WHERE sale_date IS NOT NULL
  UNION ALL SELECT 'with_supplier', SUM(f.sale_total_price) FROM fact_sales f JOIN dim_product p USING (sale_product_id)
            JOIN dim_supplier s ON s.product_supplier_id = p.product_supplier_id)
SELECT check_name, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE((SELECT r FROM fact), 0) - COALESCE(revenue, 0) AS DECIMAL(21,2)) AS gap
FROM checks
"""


def warehouse_orphan_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_orphan_keys(Warehouse.read(spark, base))


def warehouse_key_uniqueness_job(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_key_uniqueness(Warehouse.read(spark, base))


def revenue_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_reconciliation(Warehouse.read(spark, base))
