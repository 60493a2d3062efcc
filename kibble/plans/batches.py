"""Loading in batches: a staging batch into an existing warehouse, and CSV exports in file order.

Both rest on the incremental load of ``kibble.plans.loads``: members and sales are appended
only when their identity is absent from the stored tables, new members get keys after the
stored maximum, and stored rows never change. Repeating or resuming a load therefore adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.model import PRODUCT_KEY
from kibble.plans.imports import PARTITION, export_partition, import_csv_export, staged_rows
from kibble.plans.loads import QUARANTINE, load_warehouse
from kibble.plans.warehouse import BATCH
from kibble.sources.tables import Warehouse, path_exists, read_staging, read_table, work_dir

PROGRESS = "load_progress"
# Export files that one load takes together.
FILES_AT_ONCE = 100


def incremental_warehouse_load(spark: SparkSession, staging: DataFrame, base: str) -> DataFrame:
    """Load ``staging`` into the warehouse stored under ``base``; per warehouse table, the rows
    before and the rows added. Running it again with the same batch adds nothing."""
    report = load_warehouse(spark, staging, base)
    return report.where(F.col("table_name") != QUARANTINE)


def copy_warehouse(w: Warehouse, base: str) -> None:
    """Write the seven tables of ``w`` as a stored warehouse under ``base``."""
    for name, df in w.items():
        df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/{name}")


def incremental_warehouse_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the staging batch of ``base`` into a copy of the warehouse stored in ``base``
    (the source folder stays read-only; a production run loads into the warehouse itself)."""
    target = work_dir(spark, "incremental")
    copy_warehouse(Warehouse.read(spark, base), target)
    return incremental_warehouse_load(spark, read_staging(spark, base), target)


def resume_load(spark: SparkSession, staging: DataFrame, base: str) -> DataFrame:
    """Finish a load of ``staging`` into ``base`` that stopped part way.

    Each table is appended in one Spark job whose commit is all or nothing, so a stop leaves
    some tables fully loaded and the rest untouched. Running the whole load again finds no
    new members in the finished tables and completes the others; the result is the same as
    one uninterrupted load. Returns rows before, added and after per warehouse table.
    """
    report = incremental_warehouse_load(spark, staging, base)
    return report.withColumn("rows_after", F.col("rows_before") + F.col("rows_added"))


# ---------------------------------------------------------------------------------------------
# CSV exports, in file order
# ---------------------------------------------------------------------------------------------

def _first_file(accepted: DataFrame, identity: list[str], where=None) -> DataFrame:
    """Per file, the identities whose first accepted record (in file order) lies in it."""
    rows = accepted if where is None else accepted.where(where)
    firsts = rows.groupBy(*identity).agg(F.min("source_file").alias("file_name"))
    return firsts.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))


def new_members_per_file(accepted: DataFrame) -> DataFrame:
    """Per file: accepted records and the customers, sellers, stores and products first seen
    in it. Identities compare exactly; NULL store e-mails are one store and NULL product
    key parts equal (groupBy treats NULLs as one value). One aggregation per dimension over
    the accepted rows, so the counts are exact whatever order the files were loaded in."""
    files = accepted.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("accepted_records"))
    parts = {
        "new_customers": _first_file(accepted, ["customer_email"], F.col("customer_email").isNotNull()),
        "new_sellers": _first_file(accepted, ["seller_email"], F.col("seller_email").isNotNull()),
        "new_stores": _first_file(accepted, ["store_email"], F.col("store_name").isNotNull()),
        "new_products": _first_file(accepted, list(PRODUCT_KEY), F.col("product_name").isNotNull()),
    }
    out = files
    for name, df in parts.items():
        out = out.join(df.withColumnRenamed("n", name), "file_name", "left")
    return out.select("file_name", F.col("accepted_records").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in parts])


def batch_by_batch_load(spark: SparkSession, lines: DataFrame, base: str, files_at_once: int = FILES_AT_ONCE) -> DataFrame:
    """Load the export files of ``lines`` in file name order into the warehouse under ``base``/warehouse;
    per file, accepted records and new members (0 for a file whose records were all rejected).

    A load takes up to ``files_at_once`` files together. Members, survivors and keys are the same as if the
    files were loaded one by one.

    The files are first parsed together into ``base``/staging, which has a partition per file; each
    load then reads its own partitions. A progress table records the finished files. Run again after a
    stop, it goes on from the first unfinished file: unfinished files are imported again, which replaces
    what the stopped run stored of them. Only the list of file names reaches the driver.
    """
    staging_base, progress_path = f"{base.rstrip('/')}/staging", f"{base.rstrip('/')}/{PROGRESS}"
    every_file = lines.select("file_name").distinct()
    unfinished = every_file
    if path_exists(spark, progress_path):
        done = spark.read.parquet(progress_path)
        unfinished, lines = (df.join(done, "file_name", "left_anti") for df in (every_file, lines))
    names = [r.file_name for r in unfinished.orderBy("file_name").collect()]
    if names:
        import_csv_export(lines, staging_base)
    staged = staged_rows(spark, staging_base)
    for first in range(0, len(names), files_at_once):
        together = spark.createDataFrame([(name,) for name in names[first:first + files_at_once]], "file_name string").coalesce(1)
        partitions = [r[0] for r in together.select(export_partition(F.col("file_name"))).collect()]
        rows = staged.where(F.col(PARTITION).isin(partitions)).withColumn(BATCH, F.col("source_file"))
        load_warehouse(spark, rows, f"{base.rstrip('/')}/warehouse")
        together.write.mode("append").parquet(progress_path)
    return every_file.join(new_members_per_file(staged), "file_name", "left").fillna(0).orderBy("file_name")


def batch_by_batch_load_job(spark: SparkSession, base: str) -> DataFrame:
    return batch_by_batch_load(spark, read_table(spark, base, "staging_csv"), work_dir(spark, "batches"))


__all__ = [
    "batch_by_batch_load",
    "copy_warehouse",
    "incremental_warehouse_load",
    "new_members_per_file",
    "resume_load",
]
