"""Reading and writing tables: Parquet folders, CSV exports and JDBC databases."""

from kibble.sources.tables import (
    Warehouse,
    path_exists,
    read_staging,
    read_table,
    work_dir,
    write_sorted,
    write_table,
)

__all__ = [
    "Warehouse",
    "path_exists",
    "read_staging",
    "read_table",
    "work_dir",
    "write_sorted",
    "write_table",
]
