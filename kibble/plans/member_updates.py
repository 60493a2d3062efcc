"""Bringing stored customers, sellers, products and stores up to date with what staging says of them now.

A load only adds members. This job gives existing ones the values of their latest description and reports
every value it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_STORE, PRODUCT_KEY, Table
from kibble.operators.survivor import keep_first
from kibble.plans import warehouse
from kibble.sources.snapshots import TableSet
from kibble.sources.tables import Warehouse, read_staging, work_dir


@dataclass(frozen=True)
class Described:
    """A dimension that staging describes: its members there, and the columns that identify one."""

    table: Table
    members: Callable[[DataFrame], DataFrame]
    identity: Sequence[str]

    @property
    def values(self) -> list[str]:
        """The columns that follow staging: all but the identity, the key and links to other tables."""
        fixed = {self.table.primary_key, *self.identity, *(column for column, _ in self.table.foreign_keys)}
        return [c for c in self.table.column_names if c not in fixed]


DESCRIBED = (
    Described(DIM_CUSTOMER, warehouse.customer_members, ("customer_email",)),
    Described(DIM_SELLER, warehouse.seller_members, ("seller_email",)),
    Described(DIM_PRODUCT, warehouse.product_members, PRODUCT_KEY),
    Described(DIM_STORE, warehouse.store_members, ("store_email",)),
)


def changed_members(kind: Described, staging: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored members that ``staging`` describes differently: ``member_key``, the new values (``new_`` and the column's
    name, NULL where staging has none) and ``changes``, with each changed column's old and new value as text.

    Identities compare with NULL equal to NULL. Of several stored rows with one identity, that with the smallest
    key is meant.
    """
    key, new = kind.table.primary_key, {c: f"new_{c}" for c in kind.values}
    first = keep_first(stored.select(*kind.identity, key, *kind.values), kind.identity, [key])
    described = kind.members(staging).select(*[F.col(c).alias(f"same_{c}") for c in kind.identity],
                                             *[F.col(c).alias(n) for c, n in new.items()])
    both = first.join(described, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in kind.identity])
    changes = F.array_compact(F.array(*[
        F.when(F.col(n).isNotNull() & ~F.col(c).eqNullSafe(F.col(n)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(n).cast("string").alias("new_value")))
        for c, n in new.items()]))
    return both.select(F.col(key).alias("member_key"), *new.values(), changes.alias("changes")).where(F.size("changes") > 0)


def with_changes(kind: Described, stored: DataFrame, changed: DataFrame) -> DataFrame:
    """All rows of ``stored``, with the new values of :func:`changed_members`."""
    rows = stored.join(changed.drop("changes"), F.col(kind.table.primary_key) == F.col("member_key"), "left")
    return rows.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in kind.values else c for c in kind.table.column_names])


def update_members(spark: SparkSession, staging: DataFrame, stored: dict[str, DataFrame], base: str) -> DataFrame:
    """Update the dimensions in ``stored`` (by table name) from ``staging``; one row per changed value.

    The updated tables become current together in the table set under ``base``, beside a table of changed members
    for each. Keys, links and all other rows stay. A second run with the same staging changes nothing.
    """
    target, folders, report = TableSet(spark, base), {}, None
    for kind in DESCRIBED:
        name = kind.table.name
        folders |= {table: target.new_folder(table) for table in (name, f"changed_{name}")}
        changes_path = target.path(folders[f"changed_{name}"])
        changed_members(kind, staging, stored[name]).write.parquet(changes_path)
        changed = spark.read.parquet(changes_path)
        with_changes(kind, stored[name], changed).write.parquet(target.path(folders[name]))
        rows = changed.select(F.lit(name).alias("table_name"), "member_key", F.inline("changes"))
        report = rows if report is None else report.unionByName(rows)
    target.switch(folders)
    return report


def _changes_sql(kind: Described, named: str, order: Sequence[str]) -> str:
    """Reference SQL for one dimension; a staging row describes a member if its column ``named`` is not NULL."""
    name, key, identity = kind.table.name, kind.table.primary_key, ", ".join(kind.identity)
    values = ", ".join(f"{{'c': '{c}', 'old': CAST(d.{c} AS VARCHAR), 'new': CAST(s.{c} AS VARCHAR)}}" for c in kind.values)
    return f"""
SELECT '{name}' AS table_name, member_key, v.c AS column_name, v.old AS old_value, v.new AS new_value FROM (
    SELECT d.{key} AS member_key, UNNEST([{values}]) AS v
    FROM (SELECT * FROM {name} QUALIFY ROW_NUMBER() OVER (PARTITION BY {identity} ORDER BY {key}) = 1) d
    JOIN (SELECT * FROM mock_data WHERE {named} IS NOT NULL
          QUALIFY ROW_NUMBER() OVER (PARTITION BY {identity} ORDER BY {", ".join(f"{c} NULLS FIRST" for c in order)}) = 1) s
    ON {" AND ".join(f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in kind.identity)}
) WHERE v.new IS NOT NULL AND v.old IS DISTINCT FROM v.new"""


UPDATE_MEMBERS_SQL = "\nUNION ALL".join(_changes_sql(kind, named, order) for kind, named, order in zip(
    DESCRIBED, ("customer_email", "seller_email", "product_name", "store_name"),
    (warehouse.CUSTOMER_ORDER, warehouse.SELLER_ORDER, warehouse.PRODUCT_ORDER, warehouse.STORE_ORDER)))


def update_members_job(spark: SparkSession, base: str) -> DataFrame:
    """Update the members of the warehouse in ``base`` from its staging, into a fresh folder."""
    return update_members(spark, read_staging(spark, base), dict(Warehouse.read(spark, base).items()), work_dir(spark, "members"))
