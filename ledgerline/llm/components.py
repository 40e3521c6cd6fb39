"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import saved


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
    return (both.filter("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (links.join(least, "node").filter("root > least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two comparable columns ``node`` and ``root``, in any direction;
    self links are ignored.  Returns ``node, root`` for every node that is not
    itself a root.  Each round hangs all neighbours of a node on the smallest one:
    minima are pre-aggregated before the shuffle and no neighbour list is ever
    collected, so a node with a third of all links costs no single task.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = saved(links.filter("node <> root")
                  .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
                  .distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = saved(_small_star(_large_star(links)), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links
