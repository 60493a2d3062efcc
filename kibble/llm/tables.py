"""Small helpers on DataFrames that several operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kibble.sources.tables import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
