"""Quality classifier: a byte-level convolutional network in numpy.

A document is read as overlapping chunks of ``WIDTH`` bytes, one every ``STRIDE`` bytes, to its
very end. Each learned filter gives every chunk a response, the largest response of a filter in
the document is kept, and a logistic unit combines these into one probability. The alphabet is
the 256 bytes twice over: the upper half marks the bytes of a word that repeats the word before
it, which no filter of fixed width could tell.

The network is fitted on the driver to a bounded sample of labelled documents and then applied
to every whole text inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.arrow_text import releasing, text_runs, word_spans
from kibble.llm.tables import free_name
from kibble.sources.tables import read_table

WIDTH, STRIDE, FILTERS = 8, 4, 24
PAD = 512
#: Bounds of the training sample: documents of each label, and bytes of one document.
SAMPLE_PER_LABEL, SAMPLE_BYTES = 1500, 1 << 17
EPOCHS, BATCH, RATE = 12, 32, 0.01
ACCEPT = 0.3


def symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes as symbols 0 to 511: 256 is added in words equal to the word before in the document."""
    out = data.astype(np.int16)
    starts, before = word_spans(data, offsets)
    if len(starts) < 2:
        return out
    size = np.diff(np.append(starts, len(data)))
    mixed = np.random.default_rng(1).integers(1, 1 << 62, 256)
    mixed[[9, 10, 11, 12, 13, 32]] = 0
    place = np.arange(starts[0], len(data)) - np.repeat(starts, size)
    sums = np.add.reduceat(mixed[data[starts[0] :]] * (2 * place + 1), starts - starts[0])
    again = np.append(False, sums[1:] == sums[:-1])
    again[before[:-1][before[:-1] < len(starts)]] = False
    out[starts[0] :] += 256 * np.repeat(again, size)
    return out


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded symbols, first symbol of every chunk, and each document's first chunk."""
    length = np.diff(offsets)
    count = np.maximum(0, -(-(length - WIDTH) // STRIDE)) + 1
    room = (count - 1) * STRIDE + WIDTH
    begins = np.cumsum(room) - room
    padded = np.full(int(room.sum()), PAD, np.int16)
    padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], length)] = symbols(data, offsets)
    first = np.cumsum(count) - count
    at = np.repeat(begins - first * STRIDE, count) + np.arange(int(count.sum())) * STRIDE
    return padded, at, first


@dataclass
class Network:
    """Filter weights by place and symbol, and the weights that combine the filters."""

    filters: np.ndarray
    bias: np.ndarray
    mix: np.ndarray
    offset: float

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)).astype(np.float32)
        filters[:, PAD] = 0
        return cls(filters, np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)

    def responses(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = self.filters[0].take(padded[at], axis=0)
        for place in range(1, WIDTH):
            total += self.filters[place].take(padded[at + place], axis=0)
        return total

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.tanh(pooled + self.bias) @ self.mix + self.offset)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each document of a run."""
        padded, at, first = chunks(data, offsets)
        step, pooled = 1 << 16, np.full((len(first), FILTERS), -np.inf, np.float32)
        for low in range(0, len(at), step):
            part = self.responses(padded, at[low : low + step])
            docs = slice(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, low + step))
            best = np.maximum.reduceat(part, np.maximum(first[docs] - low, 0), axis=0)
            pooled[docs] = np.maximum(pooled[docs], best)
        return self.combine(pooled)


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit by Adam on the weighted log loss; the gradient passes through each filter's best chunk."""
    net, rng = Network.new(seed), np.random.default_rng(seed)
    mean = np.clip(np.average(labels, weights=weights), 0.01, 0.99) if len(labels) else 0.5
    net.offset = float(np.log(mean / (1 - mean)))
    moments = {k: [np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))] for k in ("filters", "bias", "mix")}
    steps = 0
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for low in range(0, len(order), BATCH):
            rows = order[low : low + BATCH]
            runs = [r for r in text_runs(texts.take(pa.array(rows)), 1 << 40)]
            padded, at, first = chunks(*runs[0][1:])
            out = net.responses(padded, at)
            pooled = np.maximum.reduceat(out, first, axis=0)
            owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
            place = np.where(out == pooled[owner], np.arange(len(at))[:, None], len(at))
            best = np.minimum.reduceat(place, first, axis=0)
            hidden = np.tanh(pooled + net.bias)
            error = (1 / (1 + np.exp(-(hidden @ net.mix + net.offset))) - labels[rows]) * weights[rows] / len(rows)
            inner = error[:, None] * net.mix * (1 - hidden**2)
            slopes = {"filters": np.zeros_like(net.filters), "bias": inner.sum(axis=0), "mix": error @ hidden}
            for k in range(WIDTH):
                np.add.at(slopes["filters"][k], (padded[at[best] + k], np.arange(FILTERS)[None, :]), inner)
            slopes["filters"][:, PAD] = 0
            steps += 1
            for name, slope in slopes.items():
                first_moment, second = moments[name]
                first_moment += 0.1 * (slope - first_moment)
                second += 0.01 * (slope**2 - second)
                scale = np.sqrt(second / (1 - 0.99**steps)) + 1e-6
                getattr(net, name)[...] -= rate * first_moment / (1 - 0.9**steps) / scale
            net.offset -= rate * float(error.sum())
    return net


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Fit the network to a sample: up to ``SAMPLE_PER_LABEL`` documents of each label, chosen by hash.

    Rows with a NULL id or label are left out, repeated labels of an id are averaged, and texts over ``SAMPLE_BYTES``
    are not trained on. Labels are weighed so that the sample stands for all labelled rows.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(id_col).agg(F.round(F.avg(label_col)).cast("int").alias("label"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    picks = [known.where(F.col("label") == v).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_PER_LABEL) for v in (0, 1)]
    chosen = F.broadcast(picks[0].union(picks[1]))
    rows = docs.where(F.octet_length(F.coalesce(text_col, F.lit(""))) <= SAMPLE_BYTES).join(chosen, id_col)
    table = rows.groupBy(id_col).agg(F.min("label").alias("label"), F.min(text_col).alias("text")).orderBy(id_col).toArrow()
    marks = table["label"].to_numpy().astype(np.float32)
    share = {v: totals.get(v, 0) / max(1, int((marks == v).sum())) for v in (0, 1)}
    weights = np.where(marks == 1, share[1], share[0])
    return fit(table["text"].combine_chunks(), marks, (weights / (weights.mean() if len(weights) else 1)).astype(np.float32))


def with_quality(docs: DataFrame, net: Network, name: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality as a last column; NULL is read as the empty text."""
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.score(data, offsets) for _, data, offsets in text_runs(batch.column(at))]
            scores = np.concatenate([np.zeros(0), *scores]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(releasing(run), f"{schema}, `{name}` double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on: a fifth of all, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def accepted(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged."""
    score = free_name(docs, "score")
    net = train(docs, labels.where(~held_out()), "quality", text_col=text_col)
    return with_quality(docs, net, score, text_col).where(F.col(score) >= ACCEPT).select(*docs.columns)


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for quality, learning from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    net = train(docs, read_table(spark, base, "labels").where(~held_out()), "quality")
    marked = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = with_quality(marked, net)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
