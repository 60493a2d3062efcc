"""Spelling variants of a corpus's words, found over a reduced alphabet.

Letters are hashed to a few symbols. Every word's full neighbourhood of one edit is generated over
those symbols, which gives far fewer strings than over the letters, and joined with the reduced
words of the vocabulary. What shares a reduced string is then compared letter by letter.

Strings are never built for this: the hash of a word is a sum over its places, so the hash of each
edited word follows from sums over its beginning and its end.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage
from kibble.sources.tables import read_table

#: Shortest word in characters, and how often a word must occur to belong to the vocabulary.
MIN_CHARS, MIN_COUNT = 5, 3
SYMBOLS = 12
#: Base of the place weights in a word's hash, and its inverse modulo 2^64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: A bit for every value of the leading hash bits marks which reduced words exist; 8 MB at any vocabulary size.
MARK_BITS = 26
#: Distinct words gathered by a task before it passes them on, characters of a text read at once, and edits made at once.
HELD_WORDS, BLOCK_CHARS, EDITS = 200_000, 1 << 20, 1 << 19

LETTER = r"A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTER}]{{{MIN_CHARS},}}")
NO_LETTER = re.compile(f"[^{LETTER}]")
#: A-Z in lower case; other letters stay as they are.
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def _blocks(text: str) -> Iterator[str]:
    """Parts of about ``BLOCK_CHARS`` characters that cut no run of letters."""
    low = 0
    while len(text) - low > BLOCK_CHARS:
        cut = NO_LETTER.search(text, low + BLOCK_CHARS)
        if not cut:
            break
        yield text[low : cut.start()]
        low = cut.start()
    yield text[low:] if low else text


def _slipped(doc_id: int | None, run: str) -> str:
    """``run``, or for one in 97 pairs of document and run the run without one of its letters."""
    check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    if check % 97:
        return run
    at = check % len(run)
    return run[:at] + run[at + 1 :]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def release() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return out

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for block in _blocks(text.as_py() or ""):
                for run, n in Counter(RUN.findall(block.translate(LOWER))).items():
                    held[_slipped(doc_id, run)] += n
                if len(held) >= HELD_WORDS:
                    yield release()
    yield release()


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least ``MIN_CHARS`` letters that occur at least ``MIN_COUNT`` times: ``word``, ``n``.

    Words are runs of letters with A-Z in lower case. In a fixed pseudo-random one in 97 cases a letter
    is missing, so that a corpus always holds variants whose right form is known. A NULL text has no words,
    and a NULL id counts as an empty one.
    """
    counted = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_count, "word string, n long")
    counted = counted.where(F.char_length("word") >= MIN_CHARS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their rows, and their letters as symbols from 1 on, one word a row."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    symbols = ((letters * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    begin = np.cumsum(length) - length
    for size in np.unique(length):
        same = np.flatnonzero(length == size)
        most = max(1, EDITS // (int(size) * SYMBOLS))
        for low in range(0, len(same), most):
            rows = same[low : low + most]
            yield rows, symbols[begin[rows][:, None] + np.arange(size)]


def _weights(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, BASE, np.uint64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def reduced_hash(symbols: np.ndarray) -> np.ndarray:
    """Hash of each row of symbols."""
    return _mixed((symbols * _weights(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each row itself and of all rows one inserted, deleted or replaced symbol away, some places at a time."""
    count, size = symbols.shape
    weight, every = _weights(size), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    before = np.zeros((count, size + 1), np.uint64)
    np.cumsum(symbols * weight[:-1], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    yield _mixed(whole)
    step = max(1, EDITS // (count * SYMBOLS))
    for low in range(0, size + 1, step):
        left = before[:, low : low + step]
        moved = left + (whole - left) * np.uint64(BASE)
        yield _mixed(moved[:, :, None] + every * weight[low : low + step, None]).reshape(count, -1)
        left, right = before[:, low : low + step][:, : size - low], before[:, low + 1 : low + 1 + step]
        if not right.shape[1]:
            continue
        rest = whole - right
        yield _mixed(left + rest * np.uint64(INVERSE))
        yield _mixed((left + rest)[:, :, None] + every * weight[low : low + right.shape[1], None]).reshape(count, -1)


def _reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(len(batch), np.uint64)
        for rows, symbols in _by_length(batch.column(0)):
            keys[rows] = reduced_hash(symbols)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], ["key", "near", "near_n"])


def _existing(reduced: DataFrame) -> np.ndarray:
    """Which leading hash bits occur among the reduced words, as one bit each."""
    lead = F.shiftrightunsigned("key", 64 - MARK_BITS)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MARK_BITS}) & 63 as int))")
    cells = reduced.groupBy(F.shiftright(lead, 6).cast("int").alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return marks


def _neighbours(existing) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = existing.value
        for batch in batches:
            for rows, symbols in _by_length(batch.column(0)):
                found = []
                for keys in neighbourhood(symbols):
                    lead = keys >> np.uint64(64 - MARK_BITS)
                    row, place = np.nonzero(marks[(lead >> np.uint64(6)).astype(np.int64)] >> (lead & np.uint64(63)) & np.uint64(1))
                    found.append(np.rec.fromarrays([rows[row], keys[row, place]], names="row,key"))
                found = np.unique(np.concatenate(found))
                words = batch.column(0).take(pa.array(np.ascontiguousarray(found["row"])))
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found["key"]).view(np.int64)), words], ["key", "word"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of distinct words that are one letter apart: ``word``, ``near``, ``near_n``.

    ``words`` has distinct words in ``word`` and their counts in ``n``.
    """
    reduced = words.select("word", "n").mapInArrow(_reduce, "key long, near string, near_n long")
    existing = words.sparkSession.sparkContext.broadcast(_existing(reduced))
    keys = words.select("word").mapInArrow(_neighbours(existing), "key long, word string")
    return keys.join(reduced, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to the last: ``word``, ``root`` for each word that has a form.

    Each round doubles the steps taken. A form occurs at least twice as often as its word, so chains
    have no circles and the logarithm of the largest count bounds their length.
    """
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not links.where("moved").take(1):
            return links.select("word", "root")
        links = links.select("word", "root")


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per word of ``words`` (``word``, ``n``): its usual ``form``, the ``root`` of its group, and counts.

    A word's form is the most frequent word one letter away (the first in code-point order of several),
    if it occurs at least twice as often; else NULL. ``root`` is where following forms ends, the word itself
    without a form. ``n_near`` counts the words one letter away. An empty table gives an empty result.
    """
    first = F.min(F.struct((-F.col("near_n")).alias("falling"), "near")).alias("first")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    joined = words.join(best, "word", "left")
    good = -F.col("first.falling") >= 2 * F.col("n")
    found = cut_lineage(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, F.col("first.near")).alias("form"), F.when(good, -F.col("first.falling")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """Usual form and group of every word of the documents."""
    return group_spellings(cut_lineage(vocabulary(read_table(spark, base, "documents"))))
