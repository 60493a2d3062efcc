"""Near-duplicates by SimHash, found with keys from the binary Golay code.

The 64 fingerprint bits are cut into three segments. If two fingerprints differ in at most two
bits, some segment is equal and its successor (cyclically) differs in at most one bit. The Golay
code [23,12,7] is perfect: every 23-bit word lies within three bits of exactly one codeword. So
if each fingerprint is filed under the codewords of its segment and of all words one bit away,
two segments that differ in one bit share a codeword. A key is that codeword's index together
with the equal segment in full; pairs that share a key are verified on all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.arrow_text import LOWER, releasing
from kibble.llm.components import connected_components
from kibble.llm.tables import cut_lineage, free_name
from kibble.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Bytes of a text that are cut into words at once.
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: Bit position and width of the segments; the segment after the last is the first.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code of length 23.
GENERATOR = 0b110001110101


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials after division by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@cache
def _error_of_remainder() -> np.ndarray:
    """For each of the 2,048 remainders the one error pattern of at most three bits that leaves it."""
    one = np.append(0, 1 << np.arange(23))
    errors = np.unique(one[:, None, None] ^ one[None, :, None] ^ one[None, None, :])
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 information bits of the codeword nearest to each 23-bit word."""
    return (words ^ _error_of_remainder()[_remainder(words)]) >> 11


def _blocks(text: bytes) -> Iterator[bytes]:
    """Parts of about ``BLOCK_BYTES`` bytes that cut no word."""
    low = 0
    while len(text) - low > BLOCK_BYTES and (space := SPACE.search(text, low + BLOCK_BYTES)):
        yield text[low : space.start()]
        low = space.start()
    yield text[low:]


def _bits_set(words: list[bytes], width: int) -> np.ndarray:
    """How often each of the 64 bits is set in the hashes of all shingles of ``width`` words."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans])
    set_bits = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(table), 1 << 14):
        set_bits += np.unpackbits(table[at : at + (1 << 14)], axis=1).sum(axis=0, dtype=np.uint16)
    return set_bits


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, repeats included; 0 without words.

    A long text is read in blocks. The last words of a block begin the first shingles of the next.
    """
    set_bits, shingles, words = np.zeros(64, np.int64), 0, []
    for block in _blocks(text):
        words += block.translate(LOWER).split()
        if len(words) >= shingle_words:
            set_bits += _bits_set(words, shingle_words)
            shingles += len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1 :]
    if not shingles and words:
        set_bits, shingles = _bits_set(words, len(words)), 1
    return int.from_bytes(np.packbits(2 * set_bits > shingles).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, and the fingerprint as a signed bigint column ``name``."""
    narrow = docs.select(*[c for c in docs.columns if c != text_col], text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.num_columns - 1), "").cast(pa.large_binary())
            prints = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in texts), np.uint64, len(texts))
            columns = [*batch.columns[:-1], pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])
    return narrow.mapInArrow(releasing(run), f"{schema}, `{name}` long")


def _file_under_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        prints = batch.column(0).to_numpy().view(np.uint64)
        part = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i, same in enumerate(part):
            near, width = part[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
            around = near[:, None] ^ np.append(0, 1 << np.arange(width))[None, :]
            key = codeword_index(around) << 24 | same[:, None] << 36 | i
            row = np.repeat(np.arange(len(prints)), width + 1)
            pairs = np.unique(np.stack([row, key.ravel()], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(prints.view(np.int64)[pairs[:, 0]])], ["key", "print"])


def link_fingerprints(prints: DataFrame, column: str) -> DataFrame:
    """All pairs of distinct fingerprints (``left`` < ``right``) that differ in at most two bits.

    A pair is found once for each key it shares, so it may repeat.
    """
    # Each fingerprint becomes dozens of keys, so the few bytes they come from are dealt to a fixed number of tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = prints.select(F.col(column)).distinct().repartition(tasks, column).mapInArrow(_file_under_keys, "key long, print long")
    left, right = keys.toDF("key", "left"), keys.toDF("key", "right")
    near = (F.col("left") < F.col("right")) & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= MAX_BITS)
    return left.join(right, "key").where(near).select("left", "right")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``fingerprint`` in hexadecimal and its ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked; the component is the
    smallest id reachable over links. A NULL or empty text has fingerprint zero and is linked
    like any other. Rows with a NULL id take part, but never name a component unless it has no
    other id. Extra columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    rows = cut_lineage(with_fingerprints(rows, "body", "print"))
    named = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_fingerprints(rows, "print"), "left", "right")
    named = named.join(roots, named["print"] == roots["node"], "left")
    named = named.select("print", "first_id", F.coalesce("component_id", "print").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "root").select("print", "component_id")
    shown = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return rows.join(named, "print").select(F.col("id").alias(id_col), shown, "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` from each group of :func:`group_near_copies`, unchanged: that with the smallest id.

    Rows that share that id are told apart by their text; of fully repeated rows one stays.
    """
    mark = free_name(docs, "row_hash")
    marked = docs.withColumn(mark, F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col))
    rows = marked.select(F.col(id_col).alias("id"), F.col(mark).alias("mark"), F.col(text_col).alias("body"))
    rows = cut_lineage(with_fingerprints(rows, "body", "print"))
    roots = connected_components(link_fingerprints(rows, "print"), "left", "right")
    grouped = rows.join(roots, rows["print"] == roots["node"], "left").groupBy(F.coalesce("component_id", "print").alias("root"))
    stays = grouped.agg(F.min(F.struct(F.col("id").isNull(), "id", "mark")).alias("first")).select("first.mark", "first.id")
    same_id = F.coalesce(marked[id_col] == stays["id"], marked[id_col].isNull() & stays["id"].isNull())
    same = (marked[mark] == stays["mark"]) & same_id  # the hash alone deals the rows out, also for what follows
    return marked.join(stays, same, "left_semi").dropDuplicates([mark, id_col]).select(*docs.columns)


def near_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most two bits apart."""
    return group_near_copies(read_table(spark, base, "documents"))
