"""Byte-pair encoding and decoding by speculation and verification.

Texts are cut into words by the tokenizer's pattern. For each word not met before, a greedy
longest match proposes tokens. A sequence of tokens is the right encoding exactly when every
adjacent pair is compatible: encoded alone, the joined bytes of the pair give back the pair. All
adjacent pairs of a batch are tested together in numpy, and only words with a failing pair are
merged step by step. Known words are looked up.

Reads the files of the ``tokenizers`` library that hold a byte-level BPE model.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.arrow_text import releasing
from kibble.sources.tables import read_table

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Base of the polynomial hash of token beginnings.
HASH_BASE = 0x5851F42D4C957F2D
#: Words remembered by a task, and the longest of them in characters; others are encoded anew.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64
#: Words of at most so many bytes are merged together, so many at a time.
SHORT, TOGETHER = 24, 4096
#: Texts encoded together, in characters.
RUN_CHARS = 1 << 20


class Lookup:
    """Integer keys and values for look-ups of whole arrays; keys that collide move to a smaller next table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        keys, factor = keys.astype(np.uint64), 0x9E3779B97F4A7C15
        while len(keys):
            shift = np.uint64(62 - len(keys).bit_length())
            slot = (keys * np.uint64(factor)) >> shift
            _, first = np.unique(slot, return_index=True)
            found, value = np.full(1 << 64 - int(shift), ~np.uint64(0)), np.full(1 << 64 - int(shift), -1, np.int32)
            found[slot[first]], value[slot[first]] = keys[first], values[first]
            self.tables.append((np.uint64(factor), shift, found, value))
            keys, values = np.delete(keys, first), np.delete(values, first)
            factor = factor * 0xD6E8FEB86659FD93 % (1 << 64) | 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, -1 where there is none."""
        out = np.full(keys.shape, -1, np.int32)
        for factor, shift, found, value in self.tables:
            slot = (keys * factor) >> shift
            np.copyto(out, value[slot], where=found[slot] == keys)
        return out


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model, alphabet = file["model"], _byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.vocabulary = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        top = max([*self.vocabulary.values(), *self.special.values()]) + 1
        self.content = [b""] * top
        for token, i in chain(self.vocabulary.items(), ((t.encode(), i) for t, i in self.special.items())):
            self.content[i] = token
        self.names = [str(i) for i in range(top)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        parts = np.array([[self.vocabulary[as_bytes(a)], self.vocabulary[as_bytes(b)]] for a, b in pairs]).reshape(-1, 2)
        self.merges = {(a, b): (rank, self.vocabulary[self.content[a] + self.content[b]]) for rank, (a, b) in enumerate(parts.tolist())}
        #: Of each token: the rank of the merge that makes it (-1 for bytes) and its two parts.
        self.rank = np.full(top, -1)
        self.left, self.right = np.arange(top), np.arange(top)
        made = np.array([m[1] for m in self.merges.values()], np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), parts[:, 0], parts[:, 1]
        self.made = made
        self.merge_rank = Lookup(_pair(parts[:, 0], parts[:, 1]), np.arange(len(parts)))
        self.byte_token = np.array([self.vocabulary[bytes([b])] for b in range(256)])
        # the hash of every beginning of a token, with the token itself where it is one
        beginnings = {self._hash(t[:n]): -1 for t in self.vocabulary for n in range(1, len(t))}
        beginnings |= {self._hash(t): i for t, i in self.vocabulary.items()}
        hashes = np.fromiter(beginnings, np.uint64, len(beginnings))
        self.beginning = Lookup(hashes, np.arange(len(hashes)))
        self.token_of = np.fromiter(beginnings.values(), np.int64, len(beginnings))
        self.words: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(PATTERN).findall

    @cached_property
    def special_split(self):
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split

    @staticmethod
    def _hash(token: bytes) -> int:
        value = 0
        for byte in token:
            value = (value * HASH_BASE + byte + 1) % (1 << 64)
        return value

    def propose(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words by greedy longest match: word number and token, in order.

        ``data`` holds the words' bytes one after another, ``ends`` where each stops.
        """
        room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
        token, length = self.byte_token[data], np.ones(len(data), np.int64)
        at, value = np.arange(len(data)), data.astype(np.uint64) + np.uint64(1)
        size = 1
        while len(at):  # lengthen all matches by a byte, as long as some token begins like that
            more = room[at] > size
            at = at[more]
            value = value[more] * np.uint64(HASH_BASE) + data[at + size] + np.uint64(1)
            found = self.beginning.get(value)
            at, value, found = at[found >= 0], value[found >= 0], found[found >= 0]
            size += 1
            whole = self.token_of[found] >= 0
            token[at[whole]], length[at[whole]] = self.token_of[found[whole]], size
        word, at, steps = np.arange(len(ends)), np.append(0, ends[:-1]), []
        while len(word):
            steps.append((word, token[at]))
            at = at + length[at]
            go = at < ends[word]
            word, at = word[go], at[go]
        word, token = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(word, kind="stable")
        return word[order], token[order]

    def merge_together(self, words: list[bytes]) -> list[list[int]]:
        """The exact encodings of words of similar length: one merge in every word at a time."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max())
        column = np.arange(width)
        tokens = np.full((len(words), width + 1), -1)
        tokens[:, :-1][column < size[:, None]] = self.byte_token[np.frombuffer(b"".join(words), np.uint8)]
        none = len(self.made)

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = self.merge_rank.get(_pair(left, right))
            return np.where((rank < 0) | (left < 0) | (right < 0), none, rank)

        rank = ranks(tokens[:, :-1], tokens[:, 1:])
        live, out = np.arange(len(words)), tokens.copy()
        while True:
            least = rank.argmin(axis=1)
            rows = np.arange(len(live))
            best = rank[rows, least]
            done = best == none
            if done.any():
                out[live[done]] = tokens[done]
                live, tokens, rank, least, best = live[~done], tokens[~done], rank[~done], least[~done], best[~done]
                rows = rows[: len(live)]
            if not len(live):
                break
            after = column[None, :] > least[:, None]
            tokens[:, :-1] = np.where(after, tokens[:, 1:], tokens[:, :-1])
            tokens[:, -1] = -1
            tokens[rows, least] = self.made[best]
            rank[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = none
            rank[rows, least] = ranks(tokens[rows, least], tokens[rows, least + 1])
            back = np.maximum(least - 1, 0)
            rank[rows, back] = np.where(least > 0, ranks(tokens[rows, back], tokens[rows, back + 1]), rank[rows, back])
        count = (out >= 0).sum(axis=1).tolist()
        return [row[:n] for row, n in zip(out.tolist(), count)]

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: merges the adjacent pair of lowest rank, leftmost first, until none is left."""
        tokens: list[int] = [self.vocabulary[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges, end = self.merges, len(tokens)
        waiting = [(*m, i, i + 1) for i in range(end - 1) if (m := merges.get((tokens[i], tokens[i + 1])))]
        heapq.heapify(waiting)
        while waiting:
            _, made, i, j = heapq.heappop(waiting)
            if tokens[i] < 0 or after[i] != j or j >= end or merges.get((tokens[i], tokens[j]), (0, -1))[1] != made:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                if m := merges.get((made, tokens[after[i]])):
                    heapq.heappush(waiting, (*m, i, after[i]))
            if before[i] >= 0 and (m := merges.get((tokens[before[i]], made))):
                heapq.heappush(waiting, (*m, before[i], i))
        return [t for t in tokens if t >= 0]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens is the encoding of its joined bytes.

        Takes the later merge of the two tokens apart again and again. Some merge across the border
        would have come first if the tokens that then touch have a merge that ranks before the one undone last.
        """
        good = np.ones(len(left), bool)
        at, a, b = np.arange(len(left)), left.copy(), right.copy()
        # merges across the border win against an equal rank on its right, since the leftmost goes first
        limit = np.full(len(left), 2 * len(self.made) + 2)
        while len(at):
            keys = self.merge_rank.get(_pair(a, b))
            across = np.where(keys < 0, 1 << 40, 2 * keys.astype(np.int64))
            clash = across < limit
            good[at[clash]] = False
            later = self.rank[a] > self.rank[b]
            go = ~clash & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            limit = np.where(later, 2 * self.rank[a], 2 * self.rank[b] + 1)[go]
            a, b = np.where(later, self.right[a], a)[go], np.where(later, b, self.left[b])[go]
            at = at[go]
        return good

    def learn(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Encode distinct words: propose, verify all pairs at once, and merge those that fail."""
        words = list(words)
        content = [w.encode() for w in words]
        if not words:
            return {}
        ends = np.cumsum(np.fromiter(map(len, content), np.int64, len(content)))
        owner, flat = self.propose(np.frombuffer(b"".join(content), np.uint8), ends)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        listed, cuts = flat.tolist(), np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner)).tolist()
        found = [tuple(listed[a:b]) for a, b in zip(cuts, cuts[1:])]
        wrong = np.unique(owner[inside[~good[which]]])
        size = np.diff(ends, prepend=0)[wrong]
        wrong = wrong[np.argsort(size, kind="stable")].tolist()
        short = int((size <= SHORT).sum())
        for low in range(0, short, TOGETHER):
            some = wrong[low : min(short, low + TOGETHER)]
            for i, tokens in zip(some, self.merge_together([content[i] for i in some])):
                found[i] = tuple(tokens)
        for i in wrong[short:]:
            found[i] = tuple(self.merge(content[i]))
        return dict(zip(words, found))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; strings of special tokens in a text become those tokens."""
        cut = [self._pieces(t) for t in texts]
        new = {w for words in cut for w in words}.difference(self.words)
        if len(self.words) + len(new) > KNOWN_WORDS:
            self.words = {}
            new = {w for words in cut for w in words}
        met = self.learn(new - self.special.keys()) | {w: (self.special[w],) for w in new & self.special.keys()}
        known = self.words | met if len(met) > KNOWN_WORDS else self.words
        known.update(met)
        found = [list(chain.from_iterable(map(known.__getitem__, words))) for words in cut]
        for word in met:
            if len(word) > KNOWN_LENGTH:
                known.pop(word)
        return found

    def _pieces(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self.split(text)
        return [w for part in self.special_split(text) for w in ([part] if part in self.special else self.split(part))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")


def _with_tokens(docs: DataFrame, text_col: str, tokenizer: str, columns: dict[str, tuple[str, pa.DataType]], describe) -> DataFrame:
    """``docs`` with new columns (name, Spark and Arrow type) that ``describe(encoder, text, ids)`` makes from each text and its ids."""
    spark, at = docs.sparkSession, docs.columns.index(text_col)
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    added = ", ".join(f"`{name}` {kind}" for name, (kind, _) in columns.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value)
        for batch in batches:
            low = 0
            while low < batch.num_rows:
                texts, chars = [], 0
                while low + len(texts) < batch.num_rows and chars < RUN_CHARS:
                    texts.append(batch.column(at)[low + len(texts)].as_py() or "")
                    chars += len(texts[-1])
                values = list(zip(*[describe(encoder, text, ids) for text, ids in zip(texts, encoder.encode(texts))]))
                part = batch.slice(low, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, values, [k for _, k in columns.values()])], [*batch.schema.names, *columns])
                low += len(texts)

    return docs.mapInArrow(releasing(run), f"{schema}, {added}")


def _checked(encoder: BytePairEncoder, text: str, ids: list[int]) -> tuple[list[int]]:
    if encoder.decode(ids) != text:
        raise ValueError(f"A text of {len(text)} characters does not come back unchanged from its {len(ids)} tokens: {text[:80]!r}")
    return (ids,)


def with_token_ids(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array column; NULL is read as the empty text.

    All ids are decoded again, and a text that does not come back unchanged ends the job with an error.
    """
    return _with_tokens(docs, text_col, tokenizer, {name: ("array<int>", pa.list_(pa.int32()))}, _checked)


def _digests(encoder: BytePairEncoder, text: str, ids: list[int]) -> tuple[int, str, str]:
    listed = ",".join(map(encoder.names.__getitem__, ids))
    return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()


def token_digests(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text: ``n_tokens``, and SHA-256 of its listed ids and of the text decoded from them."""
    text = ("string", pa.string())
    columns = {"n_tokens": ("long", pa.int64()), "ids_sha256": text, "decoded_sha256": text}
    return _with_tokens(docs, text_col, tokenizer, columns, _digests).drop(text_col)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests_job(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode it again, and describe both results."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id"), "text")
    return token_digests(docs, default_tokenizer())
