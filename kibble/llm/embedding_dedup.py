"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length one, so that a cosine of at least c means a squared distance of at
most 2 - 2c. They are rotated onto their principal axes and split into blocks of few dimensions.
Each block gets a share of that squared distance in proportion to its variance; the shares sum to the
whole, so two near vectors keep within the budget in at least one block. Each block is range-joined:
vectors are filed by their place on its leading axis in cells as wide as the block's distance, and only
equal and neighbouring cells are compared, tile by tile. Vectors of different lengths never meet: each
length has blocks of its own. What keeps within a block's budget is verified exactly in double precision.

A tile holds a bounded number of vectors, so a crowded cell becomes many small tasks. Equal vectors
are folded into one before the join. Tasks return sums and a spanning forest of the links they
find, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.components import connected_components
from kibble.llm.tables import cut_lineage
from kibble.sources.tables import read_table

MIN_COSINE = 0.9
BLOCKS = 4
#: Vectors in a tile, and vectors that the rotation is fitted to (any rotation gives the same result).
TILE, SAMPLE = 8192, 5000
#: So many of the most frequent lengths get a fitted rotation; vectors of other lengths keep their own axes.
FITTED = 4
#: Slack of the block budgets, which covers rounding in single precision.
SLACK = 1e-5


def fit_rotation(sample: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes dealt to the blocks in turn, and each block's share of the variance."""
    size = sample.shape[1]
    values, axes = np.linalg.eigh(sample.T @ sample / max(1, len(sample)) + 1e-9 * np.eye(size))
    order = np.concatenate([np.arange(size - 1, -1, -1)[b::blocks] for b in range(blocks)])
    spread = np.array([values[::-1][b::blocks].sum() for b in range(blocks)])
    return axes[:, order], spread / spread.sum()


@dataclass
class Split:
    """Blocks of the vectors of one length: rotation (None for their own axes), budget and columns of each block."""

    turn: np.ndarray | None
    budget: np.ndarray
    spans: list[slice]

    @classmethod
    def of(cls, size: int, blocks: int, min_cosine: float, sample: np.ndarray | None = None) -> Split:
        blocks = min(blocks, size)
        turn, share = (None, np.full(blocks, 1 / blocks)) if sample is None else fit_rotation(sample, blocks)
        ends = np.cumsum([len(range(b, size, blocks)) for b in range(blocks)])
        spans = [slice(e - len(range(b, size, blocks)), e) for b, e in enumerate(ends)]
        return cls(turn, (2 - 2 * min_cosine) * share + SLACK, spans)

    def turned(self, units: np.ndarray) -> np.ndarray:
        return units if self.turn is None else units @ self.turn


def _unit(flat: np.ndarray, size: int) -> np.ndarray:
    vectors = flat.astype(np.float64).reshape(-1, size)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forest(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what the given links connect, one fewer than nodes in each part."""
    parent: dict[int, int] = {}
    out = []
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = a, b
        while parent.get(x, x) != x:
            parent[x] = x = parent.get(parent[x], parent[x])
        while parent.get(y, y) != y:
            parent[y] = y = parent.get(parent[y], parent[y])
        if x != y:
            parent[max(x, y)] = min(x, y)
            out.append((a, b))
    return out


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, blocks: int = BLOCKS) -> tuple[DataFrame, DataFrame]:
    """Join distinct vectors (``id``, ``vector``, ``copies``) with those of the same length.

    Returns ``near`` (``id``, and ``links`` to copies of other vectors) and a forest of links
    (``left``, ``right``) that connects what the links connect.
    """
    spark = vectors.sparkSession
    length = F.size("vector")
    fitted = {}
    for row in vectors.groupBy(length.alias("size")).count().orderBy(F.desc("count"), "size").limit(FITTED).collect():
        sample = vectors.where(length == row.size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in sample.chunks])
        fitted[row.size] = Split.of(row.size, blocks, min_cosine, _unit(flat, row.size))

    def split_of(size: int) -> Split:
        return fitted.get(size) or Split.of(size, blocks, min_cosine)

    def file_in_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            sizes = pc.list_value_length(mixed["vector"])
            for size in sizes.unique().to_pylist():
                batch, split = mixed.filter(pc.equal(sizes, size)), split_of(size)
                turned = split.turned(_unit(batch["vector"].flatten().to_numpy(zero_copy_only=False), size))
                for b, span in enumerate(split.spans):
                    cell = np.floor(turned[:, span.start] / np.sqrt(split.budget[b])).astype(np.int32)
                    keys = [pa.array(np.full(len(turned), k, np.int32)) for k in (size, b)]
                    columns = [*keys, pa.array(cell), batch["id"], batch["copies"], batch["vector"]]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "block", "cell", "id", "copies", "vector"])

    filed = vectors.select("id", "vector", "copies").mapInArrow(file_in_cells, "size int, block int, cell int, id long, copies long, vector array<float>")
    crowd = filed.groupBy("size", "block", "cell").agg(F.count("*").alias("crowd"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("crowd") / TILE)).alias("part")
    tiles = filed.join(crowd, ["size", "block", "cell"]).groupBy("size", "block", "cell", part).agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
    tiles = cut_lineage(tiles.withColumn("tile", F.monotonically_increasing_id()))

    places = tiles.select("size", "block", "cell", "tile")
    near_cell = F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)).alias("cell")
    moved = places.select("size", "block", near_cell, F.col("tile").alias("one"))
    pairs = moved.join(places.withColumnRenamed("tile", "two"), ["size", "block", "cell"]).where("one <= two").select("one", "two")
    data = tiles.select("tile", "size", "block", "rows")
    work = pairs.join(data.toDF("one", "size", "block", "here"), "one").join(data.select("tile", "rows").toDF("two", "there"), "two")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same, b = batch["one"][i] == batch["two"][i], batch["block"][i].as_py()
                size = batch["size"][i].as_py()
                split = split_of(size)
                budget, spans = split.budget, split.spans
                sides = [batch[name][i].values for name in ("here", "there")]
                ids = [side.field("id").to_numpy() for side in sides]
                copies = [side.field("copies").to_numpy() for side in sides]
                units = [_unit(side.field("vector").flatten().to_numpy(zero_copy_only=False), size) for side in sides]
                turned = [split.turned(u) for u in units]
                left, right = [], []
                short = [t[:, spans[b]].astype(np.float32) for t in turned]
                norms = [(s**2).sum(axis=1) for s in short]
                for low in range(0, len(ids[0]), 256):
                    apart = norms[0][low : low + 256, None] + norms[1][None, :] - 2 * (short[0][low : low + 256] @ short[1].T)
                    at, to = np.nonzero(apart <= budget[b] + SLACK)
                    at += low
                    keep = at < to if same else slice(None)
                    at, to = at[keep], to[keep]
                    fits = np.einsum("ij,ij->i", units[0][at], units[1][to]) >= min_cosine
                    for block in range(b + 1):  # each link counts in the first block that keeps within its budget
                        gap = turned[0][at, spans[block]] - turned[1][to, spans[block]]
                        fits &= ((gap**2).sum(axis=1) <= budget[block]) == (block == b)
                    left.append(at[fits])
                    right.append(to[fits])
                at, to = np.concatenate(left), np.concatenate(right)
                if len(at):
                    node = np.concatenate([ids[0][at], ids[1][to]])
                    ids_, place = np.unique(node, return_inverse=True)
                    links = np.bincount(place, np.concatenate([copies[1][to], copies[0][at]])).astype(np.int64)
                    tree = np.array(_forest(ids[0][at], ids[1][to]))
                    none = pa.nulls(len(ids_), pa.int64()), pa.nulls(len(tree), pa.int64())
                    names = ["id", "links", "left", "right"]
                    yield pa.RecordBatch.from_arrays([pa.array(ids_), pa.array(links), none[0], none[0]], names)
                    yield pa.RecordBatch.from_arrays([none[1], none[1], pa.array(tree[:, 0]), pa.array(tree[:, 1])], names)

    work = work.select("one", "two", "size", "block", "here", "there")
    found = cut_lineage(work.mapInArrow(compare, "id long, links long, left long, right long"))
    near = found.where("id is not null").groupBy("id").agg(F.sum("links").alias("links"))
    return near, found.where("left is not null").select("left", "right")


def group_near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``table``: ``n_links``, ``component_id`` and ``kept`` (the smallest id of its component).

    Vectors of the same length and of cosine ``min_cosine`` or more are linked, equal ones among them.
    A vector that is NULL, empty, zero or holds a NULL or non-finite component links with nothing. Repeated ids are told apart only by their vectors.
    """
    rows = table.select(F.col(id_col).alias("vec"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists("vector", lambda v: v != 0)
    sound = F.coalesce(finite, F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda v: v + F.lit(0.0).cast("float"))))
    # equal vectors are numbered by their smallest row, which need not have an id of its own
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec").alias("first_id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct.withColumn("id", F.monotonically_increasing_id()))
    near, forest = link_vectors(distinct, min_cosine)
    roots = connected_components(forest, "left", "right")
    groups = distinct.join(near, "id", "left").join(roots, distinct["id"] == roots["node"], "left")
    groups = groups.select("vector", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component_id", "id").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("low"))
    groups = groups.join(lowest, "root").select("vector", (F.col("copies") - 1 + F.col("links")).alias("n_links"), "low")
    linked = rows.join(groups, "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("vec")).otherwise(F.col("low"))
    return linked.select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec").eqNullSafe(component).alias("kept"))


def near_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.9."""
    return group_near_vectors(read_table(spark, base, "embeddings"))
