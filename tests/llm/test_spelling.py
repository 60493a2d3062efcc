"""Spelling groups against a comparison of all pairs of words, on a vocabulary with slips and odd rows."""

import random
import re
import zlib
from collections import Counter

from kibble.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(docs: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = check % len(run)
            counts[run if check % 97 else run[:at] + run[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(others, key=lambda v: (-words[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choice("aeiorstnÉéöß") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    docs = []
    for doc_id in range(300):
        words = []
        for _ in range(40):
            word = list(rng.choice(stems[: rng.randint(1, 60)]))
            if rng.random() < 0.2:  # a slip made up for the test
                word[rng.randrange(len(word))] = rng.choice("aeiorst")
            words.append("".join(word))
        docs.append((doc_id, rng.choice([" ", "7", ", "]).join(words)))
    odd = [(None, "Colour colour COLOUR colours color"), (5, None), (5, ""), (7, "zzzzzz" * 3000 + " " + "é" * 5), (8, "12 34"), (9, "x" * 5 + "×" + "y" * 5)]
    docs += odd * 3
    rows = spelling.group_spellings(spelling.vocabulary(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, word int")))
    assert {tuple(r) for r in rows.collect()} == _plain(docs)


def test_no_documents_give_no_words(spark):
    assert spelling.group_spellings(spelling.vocabulary(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_blocks_of_a_long_text_cut_no_word(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 10)
    text = "several words, some-longer than_a_block andoneoverlongword at the end"
    blocks = list(spelling._blocks(text))
    assert len(blocks) > 3 and "".join(blocks) == text
    assert [w for b in blocks for w in re.findall("[a-z]+", b)] == re.findall("[a-z]+", text)
