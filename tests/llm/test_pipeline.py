"""The corpus pipeline from documents to token ids, on a corpus made up for the test."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from kibble.llm import bpe


def test_good_documents_reach_the_mix_once_and_decode_to_their_text(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = {i: " ".join(rng.choice(words) for _ in range(60)) for i in range(300)}
    texts |= {i: " ".join(w + "***" for w in texts[i].split()) for i in range(0, 300, 4)}
    texts |= {300: texts[1] + "\n", 301: texts[2], 302: " " + texts[1].replace(" ", "  ")}
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents")
    labels = [(i, int(i % 4 > 0)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    taken = Counter(r.doc_id for r in found)
    good = {i for i in range(300) if i % 4}
    heaviest = {i for i in good if i % 3 == 2}  # its source has more weight than words, so that all of it is taken
    assert len(taken.keys() & heaviest) >= 0.95 * len(heaviest) and len(taken.keys() - good) <= 4 and not taken.keys() & {300, 301, 302}
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    assert all(encoder.decode(r.ids) == texts[r.doc_id] and r.n_tokens == len(r.ids) for r in found)
