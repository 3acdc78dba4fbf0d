"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item can reach: item, component.

    ``links`` has a and b. Rounds of two steps turn every component into a
    star: each item passes its smallest neighbour on, first to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the longest path. Smallest neighbours are found by partial
    aggregation and joined back, so an item with very many links can be split
    over tasks.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = checkpointed(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Here a > b throughout: a's smallest neighbour takes over a and a's other neighbours.
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(inward.union(lowest.select("a", "low")).distinct())
