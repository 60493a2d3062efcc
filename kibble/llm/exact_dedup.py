"""Exact duplicates by sorting content.

White space is normalised, the texts are range-partitioned on splitters that Spark samples, and
an external sort inside each partition places equal texts side by side, where a window compares
neighbours in full. Copies inside one Arrow batch are folded into one row before the shuffle,
so a text that makes up a third of all rows reaches its partition as one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibble.llm.arrow_text import releasing
from kibble.llm.tables import free_name
from kibble.sources.tables import read_table


#: Characters of a text that place it in the sort before its hash does.
LEAD = 32


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; NULL as the empty text."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _by_text(text: pa.Array, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by equal text, then id (NULL last), and where each text begins in it."""
    codes = text.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    order = np.lexsort((pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), missing, codes))
    return order, np.flatnonzero(np.diff(codes[order], prepend=-1))


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, ids = batch.column(0), batch.column(1)
        if not len(text):
            continue
        order, first = _by_text(text, ids)
        members = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), ids.take(pa.array(order)))
        heads = pa.array(order[first])
        yield pa.RecordBatch.from_arrays([text.take(heads), ids.take(heads), members], ["content", "first_id", "ids"])


def _sorted_content(rows: DataFrame, content: str, text: Column, *order: Column) -> tuple[DataFrame, Window]:
    """Rows range-partitioned by ``text``, which becomes a column ``content``, and the window over neighbours with equal content.

    Spark's splitters are sampled from each text's first characters and its hash, not from whole texts,
    so what it gathers to choose them stays small; texts that begin alike are still dealt apart. ``content``
    is made after the shuffle, which moves each text once.
    """
    lead, mark = free_name(rows, "lead"), free_name(rows, "mark")
    rows = rows.withColumns({lead: F.left(text, F.lit(LEAD)), mark: F.xxhash64(text)}).repartitionByRange(lead, mark)
    return rows.withColumn(content, text), Window.partitionBy(lead, mark, content).orderBy(*order)


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after normalising white space; NULL is the empty
    text. Of equal texts the row with the smallest id stays, of rows with that same id one.
    A NULL id is larger than any other. Other columns are ignored; an empty table gives an
    empty result. ``id_col`` must be a bigint.
    """
    narrow = docs.select(normalised(F.col(text_col)).alias("content"), F.col(id_col).cast("long").alias("id"))
    folded = narrow.mapInArrow(releasing(_fold), "content string, first_id long, ids array<long>")
    rows, near = _sorted_content(folded, "content", F.col("content"), F.col("first_id").asc_nulls_last())
    whole = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = rows.select(
        "ids",
        F.row_number().over(near).alias("place"),
        F.first("first_id").over(whole).alias("keep_id"),
        F.sum(F.size("ids").cast("long")).over(whole).alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    members = groups.select(F.posexplode("ids").alias("at", id_col), "place", "keep_id", "group_size", "text_sha256")
    kept = (F.col("place") == 1) & (F.col("at") == 0)
    return members.select(id_col, "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`group_copies` keeps, unchanged and with all their columns."""
    content = free_name(docs, "content")

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order, first = _by_text(batch.column(batch.num_columns - 1), batch.column(id_at).cast(pa.int64()))
                yield batch.select(docs_columns).take(pa.array(order[first]))

    id_at, docs_columns = docs.columns.index(id_col), list(range(len(docs.columns)))
    text = normalised(F.col(text_col))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema.fields])
    thinned = docs.withColumn(content, text).mapInArrow(releasing(thin), schema)
    rows, near = _sorted_content(thinned, content, text, F.col(id_col).asc_nulls_last(), F.col(text_col))
    place = free_name(rows, "place")
    return rows.withColumn(place, F.row_number().over(near)).where(F.col(place) == 1).select(*docs.columns)


#: The same result in DuckDB SQL over a table ``documents`` without repeated ids.
EXACT_COPIES_SQL = r"""
with d as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as content from documents
)
select doc_id,
       min(doc_id) over w as keep_id,
       count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept,
       sha256(content) as text_sha256
from d window w as (partition by content)
"""


def exact_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of identical documents, and which document of each stays."""
    return group_copies(read_table(spark, base, "documents"))
