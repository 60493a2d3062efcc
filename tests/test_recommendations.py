"""Recommended products: blocks of customers and names give the same best names, and only those leave a block."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

from kibble.plans.recommendations import best_in_blocks, name_likeness

CUSTOMERS, NAMES, BEST = 30, 40, 5


def test_only_the_best_names_leave_a_block(spark):
    # Made-up purchases: every customer owns about a quarter of the names.
    owned = {c: {n for n in range(NAMES) if crc32(b"%d:%d" % (c, n)) % 7 < 2} for c in range(CUSTOMERS)}
    rows = spark.createDataFrame([(c, n) for c, names in owned.items() for n in names], "sale_customer_id bigint, name bigint")
    likeness = name_likeness(rows).localCheckpoint()
    scores = defaultdict(int)
    for r in likeness.collect():
        for c, names in owned.items():
            if r.owned_name in names and r.name not in names:
                scores[c, r.name] += r.likeness
    want = {c: sorted((-s, n) for (who, n), s in scores.items() if who == c)[:BEST] for c in owned}
    assert len(scores) > 2 * CUSTOMERS * BEST

    for customers_together, cells in ((1000, 1 << 20), (7, 400)):
        found = defaultdict(list)
        for r in best_in_blocks(rows, likeness, NAMES, BEST, customers_together, cells).collect():
            found[r.sale_customer_id].append((-r.score, r.name))
        blocks = -(-NAMES * NAMES // cells)
        assert all(len(f) <= BEST * blocks for f in found.values())
        assert {c: sorted(found[c])[:BEST] for c in owned} == want
