"""Prefix trie of conversations that borrow their opening turns from another one.

A conversation is rebuilt from a head, the first turns of its base conversation, and its own turns
after as many. The rebuilt texts are never put together. Every turn counts as a content hash, and a
sequence of turns as an element of a monoid: its length and a sum of hashes weighted by place. The
element of any opening of a rebuilt conversation is composed from those of the head and of the
conversation's own turns. Openings with the same element form a node of the trie. That they are equal
is verified: their last turns must refer to the same stored turn, and their openings without it to the
same node.

Running sums cross partition borders with one element handed on per partition, so the turns of one
conversation may fill many partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage
from kibble.operators.prefix import prefix_sum
from kibble.sources.tables import read_table

#: The largest primes under 2^31, so that products of two remainders fit into 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1664525021, 1812433253)
SUMS = ["sum0", "sum1", "sum2"]
#: Characters that place a turn among those with the same number before its whole text does.
LEAD = 32
KEY = ["depth", *SUMS]


def _powers(base: int, prime: int, exponents: np.ndarray) -> np.ndarray:
    out, exponents = np.ones(len(exponents), np.int64), exponents.copy()
    while exponents.any():
        out = np.where(exponents & 1, out * base % prime, out)
        base, exponents = base * base % prime, exponents >> 1
    return out


class _Running:
    """Places and running sums of turns that arrive in order; ``conv``, ``length`` and ``sums`` describe the latest conversation."""

    def __init__(self, conv: int | None = None, length: int = 0, sums: Iterable[int] = (0, 0, 0)):
        self.conv, self.length, self.sums = conv, length, list(sums)

    def add(self, conv: np.ndarray, items: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Place of each turn in its conversation from 1 on, and the sums before and after it."""
        rows = np.arange(len(conv))
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        owner = np.cumsum(np.append(False, conv[1:] != conv[:-1]))
        goes_on = conv[0] == self.conv
        place = rows - first[owner] + np.where((owner == 0) & goes_on, self.length, 0)
        before, after = [], []
        for i, prime in enumerate(PRIMES):
            terms = items[i] * _powers(BASES[i], prime, place) % prime
            upto = np.cumsum(terms)
            start = np.append(0, upto)[first]
            carried = np.where((owner == 0) & goes_on, self.sums[i], 0)
            after.append((upto - start[owner] + carried) % prime)
            before.append((after[-1] - terms) % prime)
            self.sums[i] = int(after[-1][-1])
        self.conv, self.length = int(conv[-1]), int(place[-1]) + 1
        return place + 1, before, after

    def follow(self, head: _Running) -> _Running:
        """The element of ``head``'s turns and then this one's."""
        sums = [(h + s * pow(b, head.length, p)) % p for h, s, b, p in zip(head.sums, self.sums, BASES, PRIMES)]
        return _Running(self.conv, head.length + self.length, sums)


def _items(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    conv, a, b = (batch.column(k).to_numpy() for k in ("conv_id", "content0", "content1"))
    a, b = a.view(np.uint64), b.view(np.uint64)
    mixed = (a ^ (b * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0x5851F42D4C957F2D)
    return conv, [((x >> np.uint64(8)) % np.uint64(p)).astype(np.int64) for x, p in zip((a, b, mixed), PRIMES)]


def _borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition: its first and last conversation, and the latter's element within the partition."""
    running, first = _Running(), None
    for batch in batches:
        if len(batch):
            conv, items = _items(batch)
            first = (batch.column("part")[0].as_py(), int(conv[0])) if first is None else first
            running.add(conv, items)
    if first is not None:
        row = [*first, running.conv, running.length, *running.sums]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], ["part", "first", "last", "length", *SUMS])


def _ordered_turns(talks: DataFrame, seed: int) -> DataFrame:
    """Every turn with its ``place`` and the running sums ``before_`` and after it, from the texts' hashes alone."""
    said = F.concat("role", F.char(F.lit(0)), "text")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    rows = talks.repartitionByRange(*order, F.left(said, F.lit(LEAD))).sortWithinPartitions(*order, said)
    contents = [F.xxhash64(F.lit(2 * seed + i), "role", "text").alias(f"content{i}") for i in (0, 1)]
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    rows = cut_lineage(rows.select(F.spark_partition_id().alias("part"), "conv_id", *contents, n_words))
    begins, latest = {}, _Running()
    for row in sorted(rows.mapInArrow(_borders, "part long, first long, last long, length long, sum0 long, sum1 long, sum2 long").collect()):
        here = _Running(row["last"], row.length, (row.sum0, row.sum1, row.sum2))
        if latest.conv == row["first"]:
            begins[row.part] = (latest.conv, latest.length, latest.sums)
            here = here.follow(latest) if row["first"] == row["last"] else here
        latest = here

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        for batch in batches:
            if len(batch):
                running = running or _Running(*begins.get(batch.column("part")[0].as_py(), ()))
                place, before, after = running.add(*_items(batch))
                kept = [batch.column(k) for k in ("conv_id", "content0", "content1", "words")]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, (place, *before, *after))], columns)

    columns = ["conv_id", "content0", "content1", "words", "place", *[f"before_{s}" for s in SUMS], *SUMS]
    return cut_lineage(rows.mapInArrow(run, ", ".join(f"{c} long" for c in columns)))


def _rebuilt(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for each opening of each rebuilt conversation, the empty one included.

    ``depth`` turns long, with its element (``sum*``), that of the opening without its last turn (``before_*``),
    the last turn's content and words, and whether it is the ``whole`` conversation.
    """
    fields = ["place", "content0", "content1", "words", *[f"before_{s}" for s in SUMS], *SUMS]
    opening = F.sort_array(F.collect_list(F.when(F.col("place") <= longest_head, F.struct(*fields))))
    talks = turns.groupBy("conv_id").agg(F.max("place").alias("own"), opening.alias("opening"))
    talks = cut_lineage(talks.select("conv_id", "own", "opening", base.alias("base"), F.least(head, F.lit(longest_head)).cast("int").alias("head")))
    lent = talks.select(F.col("conv_id").alias("base"), F.col("opening").alias("lent"))
    talks = talks.join(lent, "base", "left").withColumn("lent", F.slice(F.coalesce("lent", F.slice("opening", 1, 0)), F.lit(1), F.col("head")))
    talks = talks.withColumn("taken", F.size("lent")).withColumn("depth_whole", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))

    nothing = {name: F.lit(0).cast("long").alias(name) for name in fields}
    roots = talks.select("conv_id", *nothing.values(), (F.col("depth_whole") == 0).alias("whole"))
    heads = talks.select("conv_id", "depth_whole", F.inline("lent")).select("conv_id", *fields, (F.col("place") == F.col("depth_whole")).alias("whole"))

    def last_of(openings: str, size: str, name: str) -> Column:
        return F.when(F.col(size) > 0, F.try_element_at(openings, F.col(size))[name]).otherwise(0)

    # What all turns after the head have in common: the head's sum, the own sum it replaces, and the shift between their places.
    composed = [last_of("lent", "taken", s).alias(f"head_{s}") for s in SUMS] + [last_of("opening", "head", s).alias(f"off_{s}") for s in SUMS]
    after = talks.where("own > head").select("conv_id", "head", "taken", "depth_whole", *composed)
    own = turns.join(after, "conv_id").where("place > head")

    def compose(i: int, name: str) -> Column:
        shifts = F.array(*[F.lit(pow(BASES[i], -k, PRIMES[i])).cast("long") for k in range(longest_head + 1)])
        shift = F.get(shifts, F.col("head") - F.col("taken"))
        suffix = (F.col(name) - F.col(f"off_{SUMS[i]}") + PRIMES[i]) % PRIMES[i]
        return ((F.col(f"head_{SUMS[i]}") + suffix * shift % PRIMES[i]) % PRIMES[i]).alias(name)

    depth = F.col("place") - F.col("head") + F.col("taken")
    sums = [compose(i, name) for prefix in ("before_", "") for i, name in enumerate(prefix + s for s in SUMS)]
    own = own.select("conv_id", depth.alias("place"), "content0", "content1", "words", *sums, (depth == F.col("depth_whole")).alias("whole"))
    return roots.union(heads).union(own).withColumnRenamed("place", "depth")


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of the same node as one text for each batch."""
    for batch in batches:
        if len(batch):
            keys = np.stack([c.to_numpy() for c in batch.columns[:-1]], axis=1)
            first = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)
            ids = batch.column(batch.num_columns - 1).to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(first)).columns, pa.array(texts)], [*batch.schema.names, "ids"])


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which arrive in order."""
    latest, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*[pa.array([v], pa.int64()) for v in latest], pa.array([state.hexdigest()])], [*KEY, "ends_sha256"])

    for batch in batches:
        for *key, _, text in zip(*[c.to_pylist() for c in batch.columns]):
            if key == latest:
                state.update(b"," + text.encode())
                continue
            if latest is not None:
                yield row()
            latest, state = key, hashlib.sha256(text.encode())
    if latest is not None:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    The ids of a node are joined in many tasks. Only nodes with several such texts need a second step,
    which hashes their few rows one after another, as the digest demands.
    """
    kind = ", ".join(f"{k} long" for k in KEY)
    parts = ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    parts = cut_lineage(parts.mapInArrow(_join_ids, f"{kind}, conv_id long, ids string"))
    several = parts.groupBy(*KEY).count().where("count > 1").drop("count")
    long = parts.join(several, KEY, "left_semi").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    short = parts.join(several, KEY, "left_anti").select(*KEY, F.sha2("ids", 256).alias("ends_sha256"))
    return short.union(long.mapInArrow(_digest, f"{kind}, ends_sha256 string"))


def _differs(*columns: str) -> Column:
    """In a group, whether any of ``columns`` holds several values."""
    return F.greatest(*[(F.min(c) != F.max(c)).cast("int") for c in columns]) == 1


def _nodes(talks: DataFrame, openings: DataFrame, seed: int) -> DataFrame | None:
    """Nodes with their smallest member, or None if two different turns or openings share a hash."""
    contents = [F.xxhash64(F.lit(2 * seed + i), "role", "text").alias(f"content{i}") for i in (0, 1)]
    stored = talks.select(*contents, "role", "text").groupBy("content0", "content1").agg(_differs("role", "text").alias("mixed"))
    above = [f"before_{s}" for s in SUMS]
    nodes = openings.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        *[F.min(a).alias(a) for a in above], _differs("content0", "content1", *above).alias("mixed"),
    )
    nodes = cut_lineage(nodes)
    return None if stored.where("mixed").take(1) or nodes.where("mixed").take(1) else nodes.drop("mixed")


def prefix_trie(talks: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for each distinct opening of the rebuilt conversations, the empty one included.

    ``talks`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn`` (NULL first), equal ones by role and text. A NULL role or text is empty; rows with a NULL
    ``conv_id`` belong to no conversation and are left out. ``base`` and ``head`` are expressions of ``conv_id``:
    the conversation that lends its first turns, and how many, at most ``longest_head``. A base that is
    absent lends none. An empty table gives an empty result.

    A node is named by its smallest member ``conv_id`` and its ``depth``. ``saved_tokens`` counts the words that
    storing each turn of the subtree once saves.
    """
    talks = talks.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    for seed in count():
        openings = cut_lineage(_rebuilt(_ordered_turns(talks, seed), base, head, longest_head))
        nodes = _nodes(talks, openings, seed)
        if nodes is not None:
            break

    above = [f"before_{s}" for s in SUMS]
    inner = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(a).alias(s) for a, s in zip(above, SUMS)])
    nodes = nodes.join(inner.agg(F.count("*").alias("n_children")), KEY, "left").fillna(0, ["n_children"])
    saved = (F.col("n_convs") - 1) * F.col("words")
    nodes = cut_lineage(nodes.withColumns({"saved": saved, "leaf": (F.col("n_children") == 0).cast("long")}))

    # The nodes that a conversation names end its path. So what lies under a node is all that its members name,
    # less what its own conversation names above it.
    named = nodes.groupBy("conv_id").agg(F.sum("saved").alias("named_saved"), F.sum("leaf").alias("named_leaves"))
    under = openings.join(named, "conv_id").groupBy(*KEY).agg(F.sum("named_saved").alias("all_saved"), F.sum("named_leaves").alias("n_leaves"))
    shared = prefix_sum(nodes.where("n_convs > 1").select("conv_id", "depth", "saved"), ["conv_id"], "depth", "saved", "saved_above", inclusive=False)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(s).alias(a) for s, a in zip(SUMS, above)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(under, KEY).join(_end_digests(openings.where("whole")), KEY, "left").join(parents, ["depth", *above], "left")
    found = found.join(shared.select("conv_id", "depth", "saved_above"), ["conv_id", "depth"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.when(F.col("n_convs") > 1, F.col("all_saved") - F.col("saved_above")).otherwise(0).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def shared_openings_job(spark: SparkSession, base: str) -> DataFrame:
    """Trie of all conversations, each opened by up to three turns of the first of its twenty."""
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return prefix_trie(read_table(spark, base, "conversations"), F.col("conv_id") - F.col("conv_id") % 20, head, longest_head=3)
