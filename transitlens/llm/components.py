"""Connected components of a graph given as links, by alternating star contraction.

Each round joins every node's links with the least node it can see, first
through its larger and then through its smaller neighbours, until every node
points straight at the least node of its component.  Only per-node minima are
grouped, so a node with very many links costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.storage import stored


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other"), F.col("node")))
    least = _least(both).select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = _least(links)
    moved = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), "least")
    return moved.union(least).distinct().select("node", F.col("least").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of comparable ids; returns ``node, component``.

    ``component`` is the least id reachable from ``node``.  Nodes that are the
    least of their own component, or have no link, are left out.
    """
    a, b = links.columns[:2]
    now = stored(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    sign = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == sign or not seen[0]:
            return now.select("node", F.col("other").alias("component"))
        sign = seen
        now = stored(_small_star(_large_star(now)), "links")
