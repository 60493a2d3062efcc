"""Connected components of a graph held in a DataFrame of links.

Alternates two steps until nothing changes: every node hands its larger neighbours its smallest
neighbour, then every node links its smaller neighbours to the smallest of them. The number of
rounds grows with the logarithm of the graph; no list of links or nodes leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component_id``.

    ``links`` may repeat a link, give it in either direction or link a node with itself. Nodes
    without a link to another node, and the smallest node of each component, get no row: they
    are their own component.
    """
    links = links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    links = cut_lineage(links.where("hi > lo").distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        outward = both.join(least, "node").where("near > node").select(F.col("near").alias("hi"), F.col("low").alias("lo"))
        outward = outward.distinct()
        least = outward.groupBy("hi").agg(F.min("lo").alias("low"))
        pairs = F.array(F.struct("hi", F.col("low").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))
        inward = outward.join(least, "hi").select(F.inline(pairs)).where("hi > lo").distinct()
        links = cut_lineage(inward)
        now = _signature(links)
        if now == before:
            break
        before = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component_id"))
