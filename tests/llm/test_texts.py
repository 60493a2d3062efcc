"""Classifier, language model, tokens, licences and source mix on small tables made for the tests."""

import json
import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kibble.llm import bpe, language_model, licences, mixing, quality


def test_classifier_tells_noise_from_prose_it_has_not_seen(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    def text(good):
        line = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        return " ".join(line if good else [w + "***" for w in line])
    docs = [(i, text(i % 4 > 0)) for i in range(400)] + [(900, None), (901, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    net = quality.train(table, labels, "quality")
    scores = {r.doc_id: r.score for r in quality.with_quality(table, net).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= quality.ACCEPT) == (i % 4 > 0) for i in range(300, 400)]
    assert sum(right) >= 95


def test_base_score_is_exact_and_the_model_beats_it(spark):
    rng = random.Random(2)
    pairs = [("red", "fox"), ("blue", "sky"), ("old", "man")]
    texts = [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(60)] + [None, "", "Red unseen\twords"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = language_model.train(docs.where("doc_id < 50").select("text"))
    got = {r.doc_id: r for r in language_model.score_texts(docs, model, counts).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(texts)}
    count = Counter(w for i in range(50) for w in tokens[i])
    total = sum(count.values())
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in count for w in words), total)
        assert got[i].base_score == pytest.approx(sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
    assert all(got[i].score > got[i].base_score for i in range(50, 60))


def _plain_score(model, words):
    """Log probability of one text, token by token."""
    total, before, skip = 0.0, language_model.END, language_model.END
    for token, ending in words:
        t = language_model.Tokens(np.array([token], np.uint64), np.array([ending]), np.array([0, 1]))
        (count,), (group,), (place,) = model.look_up(t)
        context = np.array([before], np.uint64), np.array([skip], np.uint64)
        logits = sum(model.classes.weights[r[0]].astype(float) for r in model.rows(*context))
        total += (logits[group] - np.log(np.exp(logits).sum())) / np.log(10)
        if place >= 0:
            logits = sum(model.inside.weights[r[0]].astype(float) for r in model.rows(*context, np.array([group])))
            total += (logits[place] - np.log(np.exp(logits).sum())) / np.log(10)
        else:
            total += np.log10(count + 1) - model.tail_space[group - language_model.HEAD_CLASSES]
        before, skip = token, before
    return total


def test_a_text_scores_the_same_after_any_other(spark):
    texts = ["red fox runs", "blue sky", "", "one", "old man red fox", "red fox runs", None, "red fox runs"]
    model, counts = language_model.train(spark.createDataFrame([(t,) for t in texts * 9], "text string"))
    one_batch = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score for r in language_model.score_texts(one_batch, model, counts).collect()}
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        t = language_model.tokens(data, np.array([0, len(data)]))
        assert got[i] == pytest.approx(_plain_score(model, list(zip(t.hashes, t.endings))), abs=1e-4)


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_tokenizer() if "TOKENIZER_DIR" in os.environ else pytest.skip("no tokenizer files")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(1)
    alphabet = ["the", "ing", " ", "  ", "\n", "é", "漢", "😀", "'s", "12", "x", "Q", "<|endoftext|>", "́", "...", "\x00"]
    texts = ["", *("".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)), "a" * 5000]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r.ids for r in bpe.with_token_ids(rows, path).collect()}
    assert got.pop(-1) == []
    assert got == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    with open(path, encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    assert all(encoder.decode(got[i]) == t for i, t in enumerate(texts))


def test_corpus_tokens_must_decode_to_their_text(spark, scratch_dir, monkeypatch):
    vocabulary = {c: b for c, b in bpe._byte_alphabet().items()} | {"ab": 256}
    # made up for the test: a special token takes the place of the letter Q, which is then decoded wrongly
    definition = {"model": {"vocab": vocabulary, "merges": ["a b"]}, "added_tokens": [{"content": "<end>", "id": ord("Q")}]}
    with open(os.path.join(scratch_dir, "byte_bpe_50k.json"), "w", encoding="utf-8") as file:
        json.dump(definition, file)
    monkeypatch.setenv("TOKENIZER_DIR", scratch_dir)
    docs = spark.createDataFrame([(1, "en", "web", "cab"), (2, "en", "web", "Q")], "doc_id long, lang string, source string, text string")
    assert [r.ids for r in corpus_pipeline.token_ids(spark, docs.where("doc_id = 1"), "").collect()] == [[ord("c"), 256]]
    with pytest.raises(Exception, match="does not come back unchanged"):
        corpus_pipeline.token_ids(spark, docs, "").collect()


@pytest.mark.parametrize(
    ("text", "labels", "places"),
    [
        ("Licensed under the Apache License, Version 2.0.", "apache-2.0", 0),
        ("Licensed under Apache License version 2.0 (the License)", "apache-2.0", 0),
        ("Licensed under the Apache Software License, Version 2.0.", "", 0),
        ("Copyright (c) 2020 Some Body. All rights reserved. ALL RIGHTS RESERVED", "copyright-notice,reserved", 2),
        ("under CC BY", "cc-by", 1),
        ("cc bye", "", 0),
        ("", "", 0),
    ],
)
def test_notices_need_their_mandatory_words(text, labels, places):
    found = licences.Scanner(licences.PHRASES, licences.TEMPLATES).scan(text)
    assert (found[5], found[1]) == (labels, places)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
        ("under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", "cc-by-nc-sa-3.0"),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation, version 3.", "gpl-3.0"),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License", "gpl-2.0"),
        ("under the terms of the GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
        ("under the GNU Affero General Public License v3.0", "agpl-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("“Licensed under the MIT License”", "mit"),
        ("It is GPLv3 code", "gpl-3.0-mention"),
        ("MIT licensed", "mit-mention"),
    ],
)
def test_standard_notices_and_mentions(text, label):
    found = licences.Scanner({}, licences.TEMPLATES).scan(text)
    assert (found[5], found[6]) == (label, 0.5 if label.endswith("mention") else 1)


def test_whole_licences_need_their_conditions_and_disclaimer():
    scanner = licences.Scanner({}, licences.TEMPLATES)
    for name, wording in licences.TEXTS.items():
        plain = wording
        while "[[" in plain or "<<" in plain:  # without optional words, and with the first of several wordings
            plain = re.sub(r"\[\[(?:(?!\[\[|\]\]|<<|>>).)*\]\]", "", plain, flags=re.DOTALL)
            plain = re.sub(r"<<((?:(?!\[\[|\]\]|<<|>>|\|).)*)(?:\|(?:(?!\[\[|\]\]|<<|>>).)*)?>>", r"\1", plain, flags=re.DOTALL)
        words = plain.replace("{{20}}", "the authors").split()
        texts = {n for n in scanner.scan(" ".join(words))[5].split(",") if n.endswith("-text")}
        assert texts == {f"{name}-text"}
        for altered in (words[: len(words) // 2], [*words[:-9], "not", *words[-9:]]):
            assert "-text" not in scanner.scan(" ".join(altered))[5]


def test_scan_of_null_text_and_positions(spark):
    rows = spark.createDataFrame([(1, None), (2, "a cc by b cc by")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.score > 0) for r in licences.scan_licences(rows).collect()}
    assert got == {1: (0, 0, None, None, False), 2: (6, 2, 1, 4, True)}


def test_flow_moves_shared_documents_to_the_source_in_need():
    # sources 0 and 1 share a pattern; source 0 can only be served by it, source 1 has its own
    taken = mixing.route_words([((0, 1), 100), ((1,), 100)], [100.0, 100.0])
    assert taken == pytest.approx([100.0, 100.0])
    assert mixing.route_words([((0,), 10)], [25.0]) == pytest.approx([25.0])
    assert mixing.shared_targets([100, 1, 0], [1, 1, 1]) == pytest.approx([98.0, 3.0, 0.0])


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "b", "b", "b", None])) for i in range(800)] + [(None, None, "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix_decisions(table, F.array("source")).collect()
    assert len(rows) == len(docs) and all(r.taken <= 3 * r.size for r in rows)
    source = {i: s for i, _, s in docs}
    for name in ("a", "b", None):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    mixed = Counter(r.doc_id for r in mixing.mixed(table, F.array("source")).collect())
    assert all(mixed[r.doc_id] * r.size == r.taken for r in rows)
