"""Connected components of a graph held in a DataFrame.

Links are rewritten into stars, alternately around each node's smallest
neighbour among all and among the smaller ones, until every component is one
star around its smallest node.  The number of links never grows, and rounds
grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _around_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (larger ones, or smaller ones and itself) to its smallest neighbour."""
    both = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("c"))
    joined = both.join(centre, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("c").alias("b")).unionByName(
            centre.select("a", F.col("c").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("c").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node reaches, as (``node``, ``component``).

    ``links`` has two columns of node ids.  Nodes that are the smallest of
    their component, or have no link, do not appear.  Null ends are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _around_smallest(_around_smallest(links, smaller_only=False), smaller_only=True).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
