"""Structured Streaming jobs over the staging table.

Staging arrives as Parquet files in a folder; ``staging_stream`` reads them as a file stream
with the declared schema. Every job checkpoints its progress under its output folder and
writes each micro-batch idempotently (a batch's output goes to its own ``batch_id=N`` folder,
replaced if the batch is replayed after a failure), so a restart neither loses nor doubles
rows. Jobs here run with ``availableNow``: process everything present, then stop; the same
code runs continuously with a processing-time trigger.

Running aggregates keep their state in Spark's state store and emit only the groups a batch
changed (update mode). The emitted changes are an append-only change log; the current result
is the latest row per key in that log, so no batch ever rewrites the whole result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date
from kibble.model import STAGING_SCHEMA, WAREHOUSE_TABLES
from kibble.operators.ranking import top_k
from kibble.plans.loads import QUARANTINE, StoredWarehouse, load_warehouse

#: Input of one micro-batch. Every batch costs some time however little it holds, so many small files share one.
BYTES_PER_TRIGGER = 512 << 20
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
#: For state that grows with the input. The default store holds all of it in executor memory and copies it in every
#: micro-batch; RocksDB keeps it on local disk, in bounded memory, and checkpoints only what a micro-batch changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would look up every row once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Event-time windows close once the watermark, this far behind the latest sale seen, passes.
LATENESS = "14 days"


def staging_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                   bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The Parquet staging files of ``folder`` as a stream, typed as declared staging.

    A micro-batch takes waiting files up to ``bytes_per_trigger``, or ``files_per_trigger`` files if that is given."""
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    raw = spark.readStream.schema(STAGING_SCHEMA).option(*limit).parquet(folder)
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in STAGING_SCHEMA.fields])


def _path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def run_until_caught_up(stream: DataFrame, base: str, name: str,
                        handle: Callable[[DataFrame, int], None], output_mode: str = "append",
                        settings: dict[str, str] | None = None) -> None:
    """Run ``handle`` on every micro-batch of ``stream`` until the input present now is
    processed, checkpointing under ``base``/checkpoints/``name``.

    ``settings`` hold for this query alone: it copies the session's when it starts."""
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            conf.set(key, value)
        query = (stream.writeStream.outputMode(output_mode)
                 .option("checkpointLocation", _path(base, "checkpoints", name))
                 .foreachBatch(handle).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
    query.awaitTermination()


def batch_writer(base: str, name: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that writes batch N to ``base``/``name``/batch_id=N, replacing
    what a failed earlier attempt of the same batch left."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_path(base, name, f"batch_id={batch_id}"))
    return write


def read_log(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """All batches written by ``batch_writer`` (empty with ``schema`` when none was)."""
    store = StoredWarehouse(spark, base)
    if not store.exists(name):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    return spark.read.parquet(_path(base, name))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key of a change log (greatest batch_id)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")


# ---------------------------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------------------------

MONTHLY_SCHEMA = "year int, month int, total_revenue decimal(20,2), rows bigint"


def monthly_revenue_updates(stream: DataFrame) -> DataFrame:
    """Running revenue and rows per sale month of the rows with a parsed date; nothing is
    dropped for lateness, so the state holds one row per month ever seen."""
    dated = stream.select(parse_sale_date("sale_date").alias("d"), "sale_total_price").where("d IS NOT NULL")
    return dated.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("rows"))


def stream_monthly_revenue(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Run the monthly revenue stream over ``source`` and return the current totals."""
    run_until_caught_up(monthly_revenue_updates(staging_stream(spark, source)), base, "monthly_revenue",
                        batch_writer(base, "monthly_revenue"), "update")
    return latest_per_key(read_log(spark, base, "monthly_revenue", MONTHLY_SCHEMA), ["year", "month"]) \
        .select("year", "month", "total_revenue", "rows")


UNITS_SCHEMA = "product_name string, units bigint"


def product_units_updates(stream: DataFrame) -> DataFrame:
    """Running units per product name (NULL when every quantity is NULL)."""
    return stream.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.sum("sale_quantity").cast("bigint").alias("units"))


def stream_top_products_by_units(spark: SparkSession, source: str, base: str, k: int = 10) -> DataFrame:
    """Run the product units stream over ``source``; the ``k`` names with most units now,
    NULL units lowest and ties to the smaller name."""
    run_until_caught_up(product_units_updates(staging_stream(spark, source)), base, "product_units",
                        batch_writer(base, "product_units"), "update")
    current = latest_per_key(read_log(spark, base, "product_units", UNITS_SCHEMA), ["product_name"])
    return top_k(current, [F.col("units").desc_nulls_last(), F.col("product_name").asc()], k) \
        .select("product_name", "units")


# ---------------------------------------------------------------------------------------------
# Deduplication and event-time windows
# ---------------------------------------------------------------------------------------------

def row_fingerprint(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values in a form where NULL, an empty string and case all differ.
    The state of a streaming deduplication then holds 32 bytes per distinct row instead of
    its 50 columns."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def stream_deduplicate_staging(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Emit each distinct staging row (all 50 columns equal, NULL equal to NULL) once.

    The fingerprints of seen rows stay in the checkpointed state store across restarts;
    without an event-time bound no row can be forgotten, so the state grows with the number
    of distinct rows, spread over the state store's partitions and kept on disk. A checkpoint
    begun with another state store goes on with that one.
    """
    stream = staging_stream(spark, source).withColumn("_row", row_fingerprint(STAGING_COLUMNS))
    distinct = stream.dropDuplicates(["_row"]).drop("_row")
    run_until_caught_up(distinct, base, "distinct_staging", batch_writer(base, "distinct_staging"), settings=STATE_ON_DISK)
    return read_log(spark, base, "distinct_staging", STAGING_SCHEMA).drop("batch_id")


WINDOW_SCHEMA = "store_email string, sale_day date, revenue decimal(20,2), sales bigint"
DAY_SECONDS = 86_400


def store_daily_windows(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Revenue and sales per store e-mail and sale day, in tumbling one-day event-time
    windows. A window is emitted once, when the watermark (latest sale day seen minus
    ``lateness``) passes its end; rows older than the watermark are dropped.

    A sale day has no time of day. It is placed at midnight UTC, where one-day windows begin,
    so the days are right whatever the session's time zone."""
    events = stream.select("store_email", "sale_total_price",
                           F.timestamp_seconds(F.unix_date(parse_sale_date("sale_date")).cast("bigint") * DAY_SECONDS).alias("sale_time")) \
        .where("sale_time IS NOT NULL")
    return events.withWatermark("sale_time", lateness) \
        .groupBy("store_email", F.window("sale_time", "1 day")) \
        .agg(F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("sales")) \
        .select("store_email", F.date_from_unix_date((F.unix_seconds("window.start") / DAY_SECONDS).cast("int")).alias("sale_day"),
                "revenue", "sales")


def stream_store_daily_revenue_windows(spark: SparkSession, source: str, base: str,
                                       lateness: str = LATENESS) -> DataFrame:
    """Run the windowed store revenue stream over ``source``; every window closed so far.

    Each file is a batch of its own: which sales are late depends on what earlier batches held."""
    run_until_caught_up(store_daily_windows(staging_stream(spark, source, files_per_trigger=1), lateness), base, "store_daily",
                        batch_writer(base, "store_daily"))
    return read_log(spark, base, "store_daily", WINDOW_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------------------------------------
# Keeping the warehouse up to date
# ---------------------------------------------------------------------------------------------

def warehouse_loader(spark: SparkSession, warehouse: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler loading each micro-batch into the stored warehouse.

    The incremental load appends only members and sales whose identity is absent, so a
    replayed batch adds nothing; unresolved sales of batch N go to the quarantine folder
    batch_id=N. The batch is persisted for the load's several passes and released after.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load_warehouse(spark, batch, warehouse, quarantine=f"{QUARANTINE}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return load


def stream_staging_to_warehouse(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Keep the warehouse under ``base``/warehouse up to date from the staging stream; the
    stored row count per dimension afterwards."""
    warehouse = _path(base, "warehouse")
    run_until_caught_up(staging_stream(spark, source), base, "warehouse", warehouse_loader(spark, warehouse))
    store = StoredWarehouse(spark, warehouse)
    counts = [(t.name, store.read(t.name).count() if store.exists(t.name) else 0) for t in WAREHOUSE_TABLES[:-1]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
