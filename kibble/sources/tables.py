"""Parquet table folders: the warehouse, staging and report outputs.

A table is a folder of Parquet files named after the table under a base folder, so
``<base>/fact_sales.parquet`` or ``<base>/fact_sales``. Readers rely on Parquet's column
pruning and predicate pushdown: every job selects only the columns it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.model import STAGING_SCHEMA, TABLES_BY_NAME, WAREHOUSE_TABLES


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system (local, HDFS, S3...)."""
    hpath, fs = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    hpath, fs = _jvm_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``name.parquet`` if present, else ``name``."""
    with_suffix = f"{base.rstrip('/')}/{name}.parquet"
    return with_suffix if path_exists(spark, with_suffix) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(spark, base, name))


def read_staging(spark: SparkSession, base: str, name: str = "mock_data") -> DataFrame:
    """Read the typed 50-column staging table, cast to the declared staging types."""
    df = read_table(spark, base, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate and output tables of one run.

    It lies under the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or the one set on the SparkContext). Only a local-mode session without either setting
    gets a temporary folder, which is then also used as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="kibble-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/kibble/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable, pointing it at spark.checkpoint.dir when needed."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        work_dir(spark, "checkpoints")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces the table in full, ``append`` adds files."""
    df.write.mode(mode).parquet(path)


def write_sorted(df: DataFrame, path: str, sort_key: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` ordered by ``sort_key``: range-partitioned, then sorted within each file.

    Range partitioning samples the key to cut balanced slices, so the sort is distributed;
    the files are in key order by part number and each file is sorted, which keeps min/max
    statistics tight for readers filtering on the key. No slice count is fixed, so adaptive
    execution merges small slices: a ten-row report becomes one file, a large one many.
    """
    cols = [F.col(c).asc_nulls_first() for c in sort_key]
    df.repartitionByRange(*cols).sortWithinPartitions(*cols).write.mode(mode).parquet(path)


@dataclass
class Warehouse:
    """The six dimensions and the sales fact as DataFrames.

    ``totals`` may hold sales totals that are stored beside the fact, by the columns they are grouped by;
    reports read these instead of the fact.
    """

    dim_customer_pet: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    fact_sales: DataFrame
    totals: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> Warehouse:
        """Read the seven tables from ``base``, typed as declared."""
        frames = {}
        for t in WAREHOUSE_TABLES:
            df = read_table(spark, base, t.name)
            frames[t.name] = df.select(*[F.col(n).cast(dt).alias(n) for n, dt in t.columns])
        return cls(**frames)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES_BY_NAME:
            raise KeyError(name)
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(t.name, getattr(self, t.name)) for t in WAREHOUSE_TABLES]

    def register_views(self) -> list[str]:
        """Expose the seven tables to ``spark.sql`` as session views named after them.

        Views are lazy: a SQL query over them plans against the Parquet scans like the
        DataFrame jobs do, with the same pruning and pushdown. Returns the view names.
        """
        for name, df in self.items():
            df.createOrReplaceTempView(name)
        return [name for name, _ in self.items()]
