"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``links``.

    ``links`` has two columns of node numbers, ``low`` < ``high``. Each round
    ties every neighbour of a node to the smallest one, first the larger
    neighbours, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. Nodes' links are never
    gathered in one row, and each round is kept in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("low", "high").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        larger = (both.filter("high > low").join(smallest, "low")
                  .select(F.col("root").alias("low"), "high").distinct())
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        links = (larger.join(smallest, "high")
                 .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .filter("low < high").select("low", "high").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
