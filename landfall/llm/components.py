"""Connected components of a table of links, by alternating stars.

Each pass links every node's larger neighbours to its smallest one, and then
every node to its smallest smaller neighbour, until nothing changes: all nodes
of a component then point to its smallest node. The passes needed grow with
the logarithm of the longest chain; links are only ever grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _one_pass(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = (both.join(smallest, "node").where("other > node")
             .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
    roots = large.groupBy("high").agg(F.min("low").alias("root"))
    small = large.join(roots, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return small.union(roots.select("high", F.col("root").alias("low"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that is not its component's smallest."""
    links = staged(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high != low").distinct(), "links")
    before = _state(links)
    while before[0]:
        links = staged(_one_pass(links), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
