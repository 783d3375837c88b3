"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``edges`` has node ids in columns ``a`` and ``b``; direction, repeats and
    loops don't matter. Returns one row (node, component) for each node that
    has an edge to another. Each pass points every node's neighbours at the
    smallest of them, first among larger then among smaller neighbours, so a
    chain shortens by a factor and the number of passes grows with the
    logarithm of the longest path. All steps are joins and aggregates by node.
    """
    links = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        down = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .distinct())
        down = stored(down)
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        joined = down.join(low, "a")
        links = stored(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
