"""Exact, near and embedding duplicates against brute force on small tables with odd rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from kibble.llm import embedding_dedup, exact_dedup, simhash
from kibble.llm.components import connected_components

TEXTS = [
    (5, "one  two\nthree", "a"),
    (3, "one two three", "b"),
    (9, None, "c"),
    (8, "", "d"),
    (7, "One two three", "e"),
    (None, "one two three", "f"),
    (7, "One two three", "e"),
    (1, "word " * 30000, "g"),
]
SCHEMA = "doc_id long, text string, content string"


def test_copies_are_grouped_by_normalised_text(spark):
    rows = exact_dedup.group_copies(spark.createDataFrame(TEXTS, SCHEMA)).collect()
    got = sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in rows)
    assert got == [(-1, 3, 3, False), (1, 1, 1, True), (3, 3, 3, True), (5, 3, 3, False), (7, 7, 2, False), (7, 7, 2, True), (8, 8, 2, True), (9, 8, 2, False)]


def test_kept_rows_are_unchanged(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7, 8]
    assert exact_dedup.group_copies(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


def _groups(near: np.ndarray, ids: list[int]) -> list[int]:
    label = np.array(ids)
    while True:
        low = np.array([label[row].min() for row in near])
        if (low == label).all():
            return label.tolist()
        label = low


def test_keys_find_every_fingerprint_within_two_bits(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, np.uint64)
    near = [s ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for s in seeds for a, b in rng.integers(0, 64, (6, 2))]
    prints = np.unique(np.array([0, *seeds, *near], np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = {(r.left, r.right) for r in simhash.link_fingerprints(table, "print").collect()}
    signed = np.sort(prints.view(np.int64))
    apart = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :])
    left, right = np.nonzero(np.triu(apart <= 2, 1))
    assert found == set(zip(signed[left].tolist(), signed[right].tolist()))


def test_near_copies_share_a_component(spark):
    rows = simhash.group_near_copies(spark.createDataFrame(TEXTS, SCHEMA)).collect()
    got = {(r.doc_id, r.component_id) for r in rows}
    assert got == {(5, 3), (3, 3), (7, 3), (None, 3), (9, 8), (8, 8), (1, 1)}
    assert {r.fingerprint for r in rows if r.doc_id in (8, 9)} == {"0" * 16}
    kept = simhash.drop_near_copies(spark.createDataFrame(TEXTS, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 230)}


@pytest.mark.parametrize("size", [3, 64])
def test_vectors_are_linked_as_by_brute_force(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(25, size))
    vectors = [*(centres[i % 25] + rng.normal(size=size) * 0.25 for i in range(200)), centres[0], centres[0]]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * size), (902, [float("nan")] * size), (903, []), (904, [None, *[1.0] * (size - 1)])]
    got = {r.vec_id: r for r in embedding_dedup.group_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i, _ in rows] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i, _ in rows] == _groups(near, [i for i, _ in rows])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_vectors_of_every_length_are_linked_among_themselves(spark):
    rng = np.random.default_rng(8)
    rows = []
    for size in (1, 2, 3, 5, 8, 9):
        centres = rng.normal(size=(6, size))
        rows += [(len(rows) + i, np.float32(centres[i % 6] + rng.normal(size=size) * 0.2).tolist()) for i in range(30)]
    rows.append((len(rows), [None, *[1.0] * 20]))
    got = {r.vec_id: r for r in embedding_dedup.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    def near(a, b):
        return len(a) == len(b) and None not in a and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
    links = np.array([[i == j or near(a, b) for j, b in rows] for i, a in rows])
    assert [got[i].n_links for i, _ in rows] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i, _ in rows] == _groups(links, [i for i, _ in rows])


def test_a_link_at_the_edge_of_a_block_counts_once(spark):
    edge = 0.2 / embedding_dedup.BLOCKS + 1.5 * embedding_dedup.SLACK
    apart = np.array([0, edge**0.5, 0, 0.1, 0, 0, 0, 0]) / 2
    middle = np.array([0] * 7 + [(1 - apart @ apart) ** 0.5])
    vectors = [middle + apart, middle - apart]
    # lengths met more often get fitted axes, so that this one keeps its own
    vectors += [np.eye(size)[i] for size in range(3, 3 + embedding_dedup.FITTED) for i in range(3)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embedding_dedup.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: int(i < 2) for i, _ in rows}


def plain_fingerprint(text: str, size: int) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)})) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_fingerprints_are_the_majority_of_all_shingle_hashes(monkeypatch, block_bytes):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block_bytes)
    draw = random.Random(3)
    # made-up texts of few different words, with white space of all kinds between and around them
    texts = ["", " \n", *["".join(draw.choices(["A", "b", "é", "\u00a0", " ", "  ", "\t", "\n"], k=draw.randrange(60))) for _ in range(150)]]
    for text in texts:
        for size in (1, 3, 6):
            assert simhash.fingerprint(text.encode(), size) == plain_fingerprint(text, size), (text, size)
