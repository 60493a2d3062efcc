"""JDBC source and sink for staging and report tables held in an external database.

The JDBC driver jar and connection details come from the caller. Reads are split into
parallel slices on a numeric column, since an unpartitioned JDBC read is a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC, in ``num_partitions`` slices of ``partition_column`` when given.

    The bounds only shape the slices (rows outside them land in the first and last slice);
    they never filter. Filters and column selections on the result are pushed into the query
    sent to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound)) \
            .option("numPartitions", str(num_partitions))
    return reader.load()


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   truncate: bool = True, create_table_options: str | None = None,
                   batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``.

    With ``truncate`` the existing table (and its declared column types and engine) is kept
    and only emptied; without it Spark drops and recreates the table from ``df``'s schema.
    ``num_partitions`` caps the number of concurrent connections writing.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table) \
        .option("truncate", "true" if truncate else "false").option("batchsize", str(batch_size))
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Insert the rows of ``df`` into an existing ``table``."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
