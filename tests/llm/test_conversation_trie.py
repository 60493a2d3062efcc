"""Trie of rebuilt conversations against a plain dictionary of openings. All turns are made up for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kibble.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _plain(turns: list[tuple]) -> Counter:
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    rebuilt = {c: tuple(talks.get(c - c % 5, [])[: c % 3] + rows[c % 3 :]) for c, rows in talks.items()}
    members = defaultdict(list)
    for c, rows in rebuilt.items():
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(c)
    children = Counter(key[:-1] for key in members if key)
    leaves, saved = Counter(), Counter()
    for key, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        for depth in range(len(key) + 1):
            saved[key[:depth]] += (len(own) - 1) * words
            leaves[key[:depth]] += key not in children
    return Counter(
        (min(own), len(key), min(members[key[:-1]]) if key else None, len(own), children[key], leaves[key], saved[key],
         hashlib.sha256(",".join(str(c) for c in sorted(own) if rebuilt[c] == key).encode()).hexdigest())
        for key, own in members.items()
    )


def _trie(spark, turns: list[tuple]) -> Counter:
    talks = spark.createDataFrame(turns, SCHEMA)
    rows = conversation_trie.prefix_trie(talks, F.col("conv_id") - F.col("conv_id") % 5, F.col("conv_id") % 3, longest_head=2)
    return Counter(tuple(r) for r in rows.collect())


def test_trie_equals_a_dictionary_of_openings(spark):
    rng = random.Random(2)
    said = ["yes", "no  thanks", "", None, "tell me\tmore", "a" * 20000 + " b", "yes no"]
    turns = []
    for conv_id in rng.sample(range(120), 90):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 8])):
            turns.append((conv_id, turn if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(said[: rng.randint(1, 7)]), 1))
    turns += turns[:20] + [(None, 0, "user", "nobody's turn", 1)]
    assert _trie(spark, turns) == _plain(turns)


def test_a_long_conversation_fills_many_partitions(spark):
    long = [(c, turn, "user", f"turn {turn % 7}", 1) for c in (10, 15, 3) for turn in range(900)]
    turns = long + [(c, 0, "user", "turn 0", 1) for c in range(16, 400)]
    assert _trie(spark, turns) == _plain(turns)


def test_ids_that_end_at_one_node_are_hashed_in_order(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        turns = [(c, 0, "user", "the same", 1) for c in range(0, 3000, 5)]
        assert _trie(spark, turns) == _plain(turns)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_give_no_nodes(spark):
    assert not _trie(spark, [])
