"""Pairs of names in crowded baskets, which are made block by block."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from kibble.plans.baskets import pairs_in_baskets


def test_blocks_give_every_pair_once(spark):
    sizes = {1: 1, 2: 2, 3: 40}
    rows = [(c, date(2024, 1, c), f"name {i:02d}") for c, size in sizes.items() for i in range(size)]
    names = spark.createDataFrame(rows, "sale_customer_id long, sale_date date, product_name string")
    expected = sorted(pair for size in sizes.values() for pair in combinations([f"name {i:02d}" for i in range(size)], 2))
    for block_names in (7, 512):
        assert sorted(map(tuple, pairs_in_baskets(names, block_names).collect())) == expected
