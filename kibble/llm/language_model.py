"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A token's probability is that of its class times that of the token within its class. The most
frequent words fall into head classes of ``CLASS_WORDS`` words; every other word falls into the
class of its last two bytes. Two softmax layers, one over the classes and one over the words of
a head class, add up hashed features of the context: the word before (bigram) and the word
before that (skip). Within the other classes words are as likely as their counts, plus one, so
that every unseen word has a probability too.

All counts cover the whole training corpus. The layers are trained by gradient steps in every
task over its own documents; the weights are then averaged, each by how often it was trained.
Scoring looks up frequent words in a table of fixed size and joins the others with the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.arrow_text import IS_SPACE, LOWER, text_runs, word_spans
from kibble.llm.tables import cut_lineage
from kibble.sources.tables import read_table

HEAD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 16, 64, 48
CLASSES = HEAD_CLASSES + TAIL_CLASSES
#: Rows of hashed feature weights for each of the two features of a layer.
BUCKETS = 4096
#: At most this many words are handed to every task; the rest are looked up by a join.
TABLE_WORDS, TABLE_SLOTS = 1 << 18, 1 << 20
#: Tokens in one gradient step, and the size of its first steps.
STEP_TOKENS, RATE = 8192, 0.5
END = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.frombuffer(LOWER, np.uint8)
_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BYTE_HASH[IS_SPACE] = 0
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, count - 1), _BASE)))


@dataclass
class Tokens:
    """The tokens of a run of documents: 64-bit hashes, classes by ending, and where each document begins."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Words in lower case (A-Z only), and one end token after each document."""
    starts, before = word_spans(data, offsets)
    docs = len(offsets) - 1
    hashes = np.full(len(starts) + docs, END)
    endings = np.zeros(len(hashes), np.int64)
    if len(starts):
        text = _LOWER[data[starts[0] :]]
        at = starts - starts[0]
        size = np.diff(np.append(at, len(text)))
        place = np.arange(len(text)) - np.repeat(at, size)
        mixed = np.add.reduceat(_BYTE_HASH[text] * _powers(int(size.max()))[place], at)
        letters = np.add.reduceat((~IS_SPACE[text]).astype(np.int64), at)
        last = at + letters - 1
        where = np.arange(len(starts)) + np.repeat(np.arange(docs), np.diff(before))
        hashes[where] = mixed ^ (mixed >> np.uint64(29))
        endings[where] = (text[last] * 31 + np.where(letters > 1, text[last - 1], 0).astype(np.int64) * 7) % TAIL_CLASSES
    return Tokens(hashes, endings, before + np.arange(docs + 1))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [tokens(data, offsets) for _, data, offsets in text_runs(batch.column(0))]
        if seen:
            runs = [np.unique(t.hashes, return_index=True, return_counts=True) for t in seen]
            word = np.concatenate([r[0] for r in runs])
            ending = np.concatenate([t.endings[r[1]] for t, r in zip(seen, runs)])
            count = np.concatenate([r[2] for r in runs])
            order = np.argsort(word, kind="stable")
            word, first = np.unique(word[order], return_index=True)
            columns = [word.view(np.int64), np.add.reduceat(count[order], first), ending[order][first].astype(np.int8)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "ending"])


def _buckets(*keys: np.ndarray) -> np.ndarray:
    total = keys[0]
    for key in keys[1:]:
        total = (total ^ key) * _BASE
    return ((total * _BASE) >> np.uint64(52)).astype(np.int64)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class Layer:
    """A softmax whose logits are the sum of one bias row and two hashed feature rows."""

    def __init__(self, bias: np.ndarray):
        self.weights = np.concatenate([np.zeros((2 * BUCKETS, bias.shape[1]), np.float32), bias.astype(np.float32)])
        self.seen = np.zeros(len(self.weights))
        self.size = np.zeros(len(self.weights), np.float32)

    def log_probability(self, rows: list[np.ndarray]) -> np.ndarray:
        return _log_softmax(sum(self.weights.take(r, axis=0) for r in rows))

    def step(self, rows: list[np.ndarray], target: np.ndarray) -> None:
        """One gradient step; each weight row has its own step size, which shrinks as it is trained."""
        error = -np.exp(self.log_probability(rows))
        error[np.arange(len(target)), target] += 1
        for r in rows:
            order = np.argsort(r.astype(np.uint16), kind="stable")  # short integers are sorted in one pass
            near = r[order]
            first = np.flatnonzero(np.diff(near, prepend=-1))
            which = near[first]
            slope = error.sum(axis=0, keepdims=True) if len(first) == 1 else np.add.reduceat(error[order], first, axis=0)
            self.size[which] += (slope**2).mean(axis=1)
            self.weights[which] += RATE * slope / (np.sqrt(self.size[which]) + 1e-3)[:, None]
            self.seen[which] += np.diff(np.append(first, len(r)))


class Model:
    """Counts of frequent words, class totals and the two layers."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, totals: np.ndarray):
        """``words`` in order of falling counts; ``totals`` holds each ending's tokens and distinct words."""
        self.tokens, self.types = totals[0].sum(), totals[1].sum()
        head = slice(0, HEAD_CLASSES * CLASS_WORDS)
        tail = totals.astype(np.float64)
        np.subtract.at(tail[0], endings[head], counts[head])
        np.subtract.at(tail[1], endings[head], 1)
        slot = (words >> np.uint64(44)).astype(np.int64)
        _, winner = np.unique(slot, return_index=True)
        self.word = np.zeros(TABLE_SLOTS, np.uint64)
        self.count = np.zeros(TABLE_SLOTS, np.int64)
        self.rank = np.full(TABLE_SLOTS, TABLE_SLOTS, np.int32)
        self.word[slot[winner]], self.count[slot[winner]], self.rank[slot[winner]] = words[winner], counts[winner], winner
        lost = np.setdiff1d(np.arange(len(words[head])), winner)
        np.add.at(tail[0], endings[lost], counts[lost])
        np.add.at(tail[1], endings[lost], 1)
        self.tail_space = np.log10(tail.sum(axis=0) + 1)
        weight = np.zeros(HEAD_CLASSES * CLASS_WORDS)
        kept = winner[winner < len(weight)]
        weight[kept] = counts[kept]
        weight = weight.reshape(HEAD_CLASSES, CLASS_WORDS)
        self.classes = Layer(np.log(np.append(weight.sum(axis=1), tail.sum(axis=0)) + 1)[None, :])
        with np.errstate(divide="ignore"):
            inside = np.maximum(np.log(weight), -30.0)
        self.inside = Layer(inside)

    def look_up(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each token (0 where the table lacks it), its class, and its place in a head class."""
        slot = (t.hashes >> np.uint64(44)).astype(np.int64)
        hit = self.word[slot] == t.hashes
        rank = np.where(hit, self.rank[slot], TABLE_SLOTS)
        head = rank < HEAD_CLASSES * CLASS_WORDS
        return np.where(hit, self.count[slot], 0), np.where(head, rank // CLASS_WORDS, HEAD_CLASSES + t.endings), np.where(head, rank % CLASS_WORDS, -1)

    @staticmethod
    def context(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the word before and of the one before that; END stands before a document.

        The end token of the document before serves as the first, and for a second token as the other too.
        """
        before, skip = np.append(END, t.hashes[:-1]), np.append([END, END], t.hashes[:-2])[: len(t.hashes)]
        skip[t.first[:-1]] = END
        return before, skip

    def rows(self, before: np.ndarray, skip: np.ndarray, group: np.ndarray | None = None) -> list[np.ndarray]:
        """Weight rows of the features: for the classes, or for the words within class ``group``."""
        if group is None:
            return [_buckets(before), BUCKETS + _buckets(skip), np.full(len(before), 2 * BUCKETS)]
        inside = group.astype(np.uint64)
        return [_buckets(before, inside), BUCKETS + _buckets(skip, inside), 2 * BUCKETS + group]

    def train(self, t: Tokens) -> None:
        _, group, place = self.look_up(t)
        before, skip = self.context(t)
        for low in range(0, len(group), STEP_TOKENS):
            part = slice(low, low + STEP_TOKENS)
            self.classes.step(self.rows(before[part], skip[part]), group[part])
            head = low + np.flatnonzero(place[part] >= 0)
            if len(head):
                self.inside.step(self.rows(before[head], skip[head], group[head]), place[head])

    def score(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its count, the log10 of count + 1, and the log10 probability without the counts of tail words."""
        count, group, place = self.look_up(t)
        before, skip = self.context(t)
        found = np.empty(len(group))
        for low in range(0, len(group), STEP_TOKENS):
            part = slice(low, low + STEP_TOKENS)
            classes = self.classes.log_probability(self.rows(before[part], skip[part]))
            found[part] = classes[np.arange(len(classes)), group[part]] / np.log(10)
            head = low + np.flatnonzero(place[part] >= 0)
            if len(head):
                inside = self.inside.log_probability(self.rows(before[head], skip[head], group[head]))
                found[head] += inside[np.arange(len(head)), place[head]] / np.log(10)
        tail = place < 0
        found[tail] -= self.tail_space[group[tail] - HEAD_CLASSES]
        logs = np.log10(count + 1)
        found[tail] += logs[tail]
        return count, logs, found


def word_counts(texts: DataFrame) -> DataFrame:
    """Every distinct token of a one-column table of texts: ``word`` (hash), ``n``, ``ending``."""
    return texts.mapInArrow(_count, "word long, n long, ending byte").groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words above the lowest count that leaves at most ``TABLE_WORDS``, most frequent first."""
    steps = counts.groupBy("n").count()
    rarest = steps.where(F.col("n") < 1 << 20).orderBy("n").collect()
    over = int(steps.where(F.col("n") >= 1 << 20).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    least = 1 << 20
    for step in reversed(rarest):
        over += step["count"]
        if over > TABLE_WORDS:
            break
        least = step.n
    table = counts.where(F.col("n") >= least).toArrow()
    word, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.lexsort((word, -n))[:TABLE_WORDS]
    return word[order], n[order], table["ending"].to_numpy()[order].astype(np.int64)


def _averaged(parts: DataFrame, model: Model) -> None:
    """Replace the weights by their mean over the tasks, weighed by the tokens each was trained on."""
    width = max(CLASSES, CLASS_WORDS)
    mean = [F.sum(F.col("weights")[i] * F.col("seen")) / F.sum("seen") for i in range(width)]
    for row in parts.groupBy("layer", "at").agg(F.array(*mean).alias("weights")).toArrow().to_batches():
        layer, at = row["layer"].to_numpy(), row["at"].to_numpy()
        weights = row["weights"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        for i, target in enumerate((model.classes, model.inside)):
            target.weights[at[layer == i]] = weights[layer == i]


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Fit a model to a one-column table of texts; also returns the counts of all its words."""
    counts = cut_lineage(word_counts(texts))
    totals = np.zeros((2, TAIL_CLASSES), np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        totals[:, row.ending] = row.n, row.types
    model = Model(*_frequent(counts), totals)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        start = [(layer.weights.copy(), layer.seen * 0, layer.size * 0) for layer in (own.classes, own.inside)]
        for batch in batches:
            for _, data, offsets in text_runs(batch.column(0)):
                own.train(tokens(data, offsets))
        for i, layer in enumerate((own.classes, own.inside)):
            at = np.flatnonzero(layer.seen)
            weights = pa.FixedSizeListArray.from_arrays(pa.array(layer.weights[at].ravel()), layer.weights.shape[1])
            columns = [pa.array(np.full(len(at), i, np.int8)), pa.array(at.astype(np.int32)), pa.array(layer.seen[at]), weights.cast(pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["layer", "at", "seen", "weights"])
            layer.weights, layer.seen, layer.size = start[i]  # the worker may train another partition from the same start

    _averaged(texts.mapInArrow(run, "layer byte, at int, seen double, weights array<float>"), model)
    return model, counts


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, and for each row ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability under word counts plus one, ``score`` that of the
    model. NULL is read as the empty text, which still has its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != text_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, data, offsets in text_runs(batch.column(batch.num_columns - 1)):
                t = tokens(data, offsets)
                count, logs, found = model.score(t)
                rare = count == 0
                at = np.append(0, np.cumsum(rare))[t.first].astype(np.int32)
                sums = [np.add.reduceat(x, t.first[:-1]) for x in (count > 0, logs, found)]
                results = [np.diff(t.first), sums[0].astype(np.int64), sums[1], sums[2]]
                words = pa.ListArray.from_arrays(pa.array(at), pa.array(t.hashes[rare].view(np.int64)))
                columns = [*batch.slice(row, len(offsets) - 1).columns[:-1], *map(pa.array, results), words]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "n_tokens", "n_known", "logs", "found", "rare"])

    narrow = docs.select(*keep, text_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])
    rows = narrow.mapInArrow(run, f"{schema}, n_tokens long, n_known long, logs double, found double, rare array<long>")
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    space = float(np.log10(float(model.tokens + model.types + 1)))
    return rows.join(rare, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * space).alias("base_score"),
        (F.col("found") + more).alias("score"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a seventh of all, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a model trained on those that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", held_out().alias("held_out"), "text")
    model, counts = train(docs.where(~F.col("held_out")).select("text"))
    return score_texts(docs, model, counts)
