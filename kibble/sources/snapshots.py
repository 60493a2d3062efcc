"""Sets of tables that change together.

Each version of a table lies in a folder of its own, and a manifest names the current folder of every
table of the set. Writing the next manifest is the one step that replaces them: readers see all old
tables or all new ones, also when a publisher stops half way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kibble.sources.tables import folder_names, path_exists

MANIFESTS = "_manifests"


@dataclass
class TableSet:
    """Tables under ``base``. Earlier versions stay readable until their owner deletes them."""

    spark: SparkSession
    base: str

    def new_folder(self, name: str) -> str:
        """A fresh folder, relative to ``base``, for the next version of table ``name``."""
        return f"{name}/{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        return f"{self.base.rstrip('/')}/{folder}"

    def _manifests(self) -> list[str]:
        return sorted(folder_names(self.spark, self.path(MANIFESTS)))

    def current(self) -> dict[str, str]:
        """Current folder of each table. A manifest counts once Spark has marked it as complete."""
        for number in reversed(self._manifests()):
            manifest = self.path(f"{MANIFESTS}/{number}")
            if path_exists(self.spark, f"{manifest}/_SUCCESS"):
                return {r.table_name: r.folder for r in self.spark.read.parquet(manifest).collect()}
        return {}

    def switch(self, folders: dict[str, str]) -> None:
        """Make ``folders`` current, all at once; tables not named keep their folder.

        Two publishers that switch at the same moment write the same manifest, which fails for the later one.
        """
        number = int(max(self._manifests(), default="0")) + 1
        rows = sorted((self.current() | folders).items())
        manifest = self.spark.createDataFrame(rows, "table_name string, folder string").coalesce(1)
        manifest.write.mode("error").parquet(self.path(f"{MANIFESTS}/{number:012d}"))

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        return self.spark.read.parquet(self.path(self.current()[name]))
