"""Publishing report marts, and the whole refresh: staging to warehouse to marts.

Each mart is a function of the warehouse with a storage sort key. Publishing writes it with
its declared columns and types, range-partitioned and sorted on that key, into a new folder; when
all are written, one manifest makes them current together. Sales totals by product, customer, store
and month are stored beside the marts: the marts are computed from them, and a batch of new sales is
added to them, so that only new sales are read. The marts are independent Spark jobs over the same stored warehouse, so
they are submitted from a small thread pool: Spark runs their stages side by side, and the
many small final stages of twenty reports no longer leave the cluster idle one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans import customer_marts, product_marts, quality_marts, store_marts, supplier_marts, time_marts
from kibble.plans.batches import copy_warehouse
from kibble.plans.common import merge_totals, sales_totals, with_month
from kibble.plans.loads import NEW_SALES, StoredWarehouse, load_warehouse
from kibble.sources.snapshots import TableSet
from kibble.sources.tables import Warehouse, ensure_checkpoint_dir, read_staging, work_dir, write_sorted


@dataclass(frozen=True)
class Mart:
    """A published report: its table name, how it is computed, its storage sort key and its
    declared columns as "name type" pairs. Without declared columns it is stored as computed."""

    name: str
    build: Callable[[Warehouse], DataFrame]
    sort_key: tuple[str, ...]
    declared: tuple[str, ...] = ()

    def columns(self) -> list[tuple[str, str]]:
        return [tuple(column.split(" ", 1)) for column in self.declared]


# Money and means, and the types that several marts share.
MONEY = "decimal(15,2)"
RATING = "decimal(3,1)"
# Columns that a report computes under another name than its mart declares.
COMPUTED_NAMES = {("top_10_products", "total_quantity"): "total_quantity_sold"}

# The report marts a refresh publishes, in publishing order.
MARTS = (
    Mart("top_10_products", product_marts.top_10_products, ("total_revenue",),
         ("product_name string", "product_price decimal(10,2)", "total_quantity bigint", f"total_revenue {MONEY}")),
    Mart("revenue_by_category", product_marts.revenue_by_category, ("total_revenue",),
         ("category_name string", f"total_revenue {MONEY}")),
    Mart("product_reviews", product_marts.product_reviews, ("avg_rating",),
         ("product_name string", f"avg_rating {RATING}", "total_reviews bigint")),
    Mart("top_10_customers", customer_marts.top_10_customers, ("total_spent",),
         ("customer_email string", "customer_name string", f"total_spent {MONEY}")),
    Mart("customers_by_country", customer_marts.customers_by_country, ("country_name",),
         ("country_name string", "customer_count bigint")),
    Mart("avg_check_per_customer", customer_marts.avg_check_per_customer, ("avg_check",),
         ("customer_email string", "customer_name string", f"avg_check {MONEY}")),
    Mart("monthly_revenue_orders", time_marts.monthly_revenue_orders, ("year", "month"),
         ("year int", "month int", f"total_revenue {MONEY}", "total_orders bigint", f"avg_order_value {MONEY}")),
    Mart("monthly_revenue_trend", time_marts.monthly_revenue_trend, ("year", "month")),
    Mart("monthly_avg_order_value", time_marts.monthly_avg_order_value, ("year", "month"),
         ("year int", "month int", f"avg_order_value {MONEY}")),
    Mart("top_stores_by_revenue", store_marts.top_stores_by_revenue, ("total_revenue",),
         ("store_name string", f"total_revenue {MONEY}")),
    Mart("sales_by_city", store_marts.sales_by_city, ("city",),
         ("city string", f"total_sales {MONEY}", "total_quantity bigint")),
    Mart("sales_by_store_country", store_marts.sales_by_store_country, ("country",),
         ("country string", f"total_sales {MONEY}", "total_quantity bigint")),
    Mart("store_check_orders", store_marts.store_check_orders, ("store_name",),
         ("store_name string", f"avg_check_amount {MONEY}", "total_orders bigint")),
    Mart("top_suppliers_by_revenue", supplier_marts.top_suppliers_by_revenue, ("total_revenue",),
         ("supplier_name string", f"total_revenue {MONEY}")),
    Mart("avg_price_by_supplier", supplier_marts.avg_price_by_supplier, ("supplier_name",),
         ("supplier_name string", f"avg_product_price {MONEY}")),
    Mart("sales_by_supplier_country", supplier_marts.sales_by_supplier_country, ("country",),
         ("country string", f"total_sales {MONEY}", "total_quantity bigint")),
    Mart("highest_rated_products", quality_marts.highest_rated_products, ("product_rating",),
         ("product_name string", f"product_rating {RATING}")),
    Mart("lowest_rated_products", quality_marts.lowest_rated_products, ("product_rating",),
         ("product_name string", f"product_rating {RATING}")),
    Mart("rating_sales_correlation", quality_marts.rating_sales_correlation, ("correlation_value",),
         ("correlation_value double",)),
    Mart("most_reviewed_products", quality_marts.most_reviewed_products, ("product_reviews",),
         ("product_name string", "product_reviews bigint", f"product_rating {RATING}")),
    Mart("yearly_revenue_trend", time_marts.yearly_revenue_trend, ("year",),
         ("year int", f"total_revenue {MONEY}", f"revenue_change_percent {MONEY}")),
)

#: Stored sales totals, by the columns they are grouped by. Undated sales have the month NULL.
TOTALS = {("sale_product_id",): "totals_by_product", ("sale_customer_id",): "totals_by_customer",
          ("sale_store_id",): "totals_by_store", ("year", "month"): "totals_by_month"}

PUBLISH_THREADS = 4


def _computed(mart: Mart, column: str) -> Column:
    return F.col(COMPUTED_NAMES.get((mart.name, column), column))


def as_declared(mart: Mart, report: DataFrame) -> DataFrame:
    """``report`` with the declared columns and types of ``mart``. Decimals are rounded half up to
    the declared scale; a value too large for its column fails the job instead of being lost."""
    if not mart.declared:
        return report
    out = []
    for name, kind in mart.columns():
        value = _computed(mart, name)
        stored = value.try_cast(kind)
        message = F.concat(F.lit(f"{mart.name}.{name} cannot hold "), value.cast("string"))
        out.append(F.when(value.isNotNull() & stored.isNull(), F.raise_error(message)).otherwise(stored).alias(name))
    return report.select(*out)


def write_mart(marts: TableSet, mart: Mart, report: DataFrame) -> tuple[str, str]:
    """Write ``report`` as the next version of ``mart``, typed as declared and sorted on its key; its name and folder."""
    folder = marts.new_folder(mart.name)
    write_sorted(as_declared(mart, report), marts.path(folder), list(mart.sort_key))
    return mart.name, folder


def refresh_top_10_products(spark: SparkSession, w: Warehouse, base: str) -> DataFrame:
    """Compute the best-selling products once, replace their mart under ``base`` and return them."""
    ensure_checkpoint_dir(spark)
    report, marts = product_marts.top_10_products(w).checkpoint(), TableSet(spark, base)
    marts.switch(dict([write_mart(marts, next(m for m in MARTS if m.name == "top_10_products"), report)]))
    return report


def mart_layout_check(w: Warehouse) -> DataFrame:
    """Every declared mart column with its type, the mart's rows, how many are NULL there and how
    many hold a value too large for the type. Each mart is computed once, in one aggregate."""
    out = None
    for mart in MARTS:
        if not mart.declared:
            continue
        checks = []
        for at, (name, kind) in enumerate(mart.columns(), start=1):
            value = _computed(mart, name)
            checks.append(F.struct(
                F.lit(mart.name).alias("mart_name"), F.lit(name).alias("column_name"), F.lit(at).alias("position"),
                F.lit(kind).alias("data_type"), F.count(F.lit(1)).alias("row_count"),
                F.count_if(value.isNull()).alias("null_rows"),
                F.count_if(value.isNotNull() & value.try_cast(kind).isNull()).alias("overflow_rows")))
        found = mart.build(w).agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
        out = found if out is None else out.unionByName(found)
    return out


def write_totals(marts: TableSet, w: Warehouse, new_sales: DataFrame | None = None) -> dict[str, str]:
    """Write the next version of the sales totals and return the folder of each.

    With ``new_sales``, which the fact of ``w`` already holds, these are added to the current totals and the
    rest of the fact is not read. Where the current totals and the new sales do not add up to all rows of the
    fact, such as after a load whose marts were never published, everything is counted anew.
    """
    current, stored = marts.current(), None
    if new_sales is not None and set(TOTALS.values()) <= current.keys():
        stored = {name: marts.spark.read.parquet(marts.path(current[name])) for name in TOTALS.values()}
        known = stored["totals_by_store"].agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
        stored = stored if known + new_sales.count() == w.fact_sales.count() else None
    folders = {}
    for keys, name in TOTALS.items():
        totals = sales_totals(with_month(w.fact_sales if stored is None else new_sales), keys)
        folders[name] = marts.new_folder(name)
        merge_totals([totals] if stored is None else [stored[name], totals], keys).write.parquet(marts.path(folders[name]))
    return folders


def publish_marts(spark: SparkSession, w: Warehouse, base: str, marts=MARTS,
                  threads: int = PUBLISH_THREADS, new_sales: DataFrame | None = None) -> DataFrame:
    """Publish every mart of ``marts`` under ``base``; one row per mart with the rows written
    and its sort key. The row counts read the Parquet footers of the written files.

    All marts change at once when the last is written; until then, and if one fails, readers keep the
    versions before. ``new_sales`` are those that the warehouse gained since the marts were last published.
    """
    target = TableSet(spark, base)
    folders = write_totals(target, w, new_sales)
    totals = {keys: spark.read.parquet(target.path(folders[name])) for keys, name in TOTALS.items()}
    w = replace(w, totals=totals)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        folders |= dict(pool.map(lambda m: write_mart(target, m, m.build(w)), marts))
    target.switch(folders)
    rows = [(m.name, spark.read.parquet(target.path(folders[m.name])).count(), ", ".join(m.sort_key)) for m in marts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, sort_key string")


def full_refresh(spark: SparkSession, staging: DataFrame, base: str) -> DataFrame:
    """Load ``staging`` into the warehouse under ``base``/warehouse, then replace every mart
    under ``base``/marts; rows stored per warehouse table and written per mart.

    The load checks keys before it writes the fact and raises on a failure, so marts are
    only replaced after a load that passed; unresolved sales go to the quarantine table
    beside the warehouse.
    """
    warehouse = f"{base.rstrip('/')}/warehouse"
    loaded = load_warehouse(spark, staging, warehouse)
    written = loaded.where("table_name <> 'quarantined_sales'").selectExpr("table_name", "rows_before + rows_added AS row_count")
    marts = publish_marts(spark, StoredWarehouse(spark, warehouse).tables(), f"{base.rstrip('/')}/marts")
    return written.unionByName(marts.select("table_name", "row_count"))


def full_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    return full_refresh(spark, read_staging(spark, base), work_dir(spark, "refresh"))


def publish_typed_marts_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish every mart over the warehouse stored in ``base`` into a fresh folder."""
    return publish_marts(spark, Warehouse.read(spark, base), work_dir(spark, "marts"))


def top_10_products_job(spark: SparkSession, base: str) -> DataFrame:
    """The best-selling products of the warehouse in ``base``; their mart is replaced as well."""
    return refresh_top_10_products(spark, Warehouse.read(spark, base), work_dir(spark, "marts"))


def mart_layout_check_job(spark: SparkSession, base: str) -> DataFrame:
    return mart_layout_check(Warehouse.read(spark, base))


def refresh_marts_after_batch(spark: SparkSession, staging: DataFrame, warehouse: str, marts: str) -> DataFrame:
    """Load a staging batch into the warehouse under ``warehouse``, replace every mart under
    ``marts``, and report the months the batch restated.

    One row per calendar month that gained sales (undated ones form a row with NULLs): the
    sales added, and the month's revenue before and after. The load raises on a failed key
    check, so marts change only after a load that passed.
    """
    load_warehouse(spark, staging, warehouse)
    store = StoredWarehouse(spark, warehouse)
    new_sales = store.read(NEW_SALES)
    publish_marts(spark, store.tables(), marts, new_sales=new_sales)
    month = ["year", "month"]
    gained = sales_totals(with_month(new_sales), month).select(*month, *[F.col(c).alias(f"new_{c}") for c in ("revenue", "priced", "orders")])
    after = TableSet(spark, marts).read("totals_by_month")
    same = gained["year"].eqNullSafe(after["year"]) & gained["month"].eqNullSafe(after["month"])
    before = F.when(F.col("priced") > F.col("new_priced"), F.col("revenue") - F.coalesce("new_revenue", F.lit(0)))
    return gained.join(after, same).select(
        gained["year"], gained["month"], F.col("new_orders").alias("sales_added"),
        before.cast("decimal(20,2)").alias("revenue_before"), F.col("revenue").cast("decimal(20,2)").alias("revenue_after"))


def refresh_marts_after_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the staging batch of ``base`` into a copy of its warehouse and refresh the marts there."""
    target = work_dir(spark, "after_batch")
    copy_warehouse(Warehouse.read(spark, base), f"{target}/warehouse")
    return refresh_marts_after_batch(spark, read_staging(spark, base), f"{target}/warehouse", f"{target}/marts")
