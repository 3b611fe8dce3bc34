"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import stored


def _pointed_at_least(pairs: DataFrame, onward: Column) -> DataFrame:
    """For each ``node``: its smallest neighbour or itself becomes the neighbour of those for which ``onward`` holds."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return pairs.join(least, "node").filter(onward).select(F.col("other").alias("node"), F.col("least").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has node and other, both long. Every round points nodes at the
    smallest neighbour, first from each node's larger neighbours and then from
    its smaller ones, until all point straight at the smallest of their
    component. Rounds grow with the logarithm of the longest path, and nothing
    but a count and a checksum reaches the driver. Links of a node to itself
    are ignored.

    Returns node and component, without nodes that have no link.
    """
    down = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
    links = stored(links.filter("node != other").select(*down).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.withColumnRenamed("other", "component").unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _pointed_at_least(both, F.col("other") > F.col("node")).filter("node != other").select(*down).distinct()
        own = large.unionByName(large.groupBy("node").agg(F.min("other").alias("other")).select(F.col("node"), F.col("node").alias("other")))
        links = stored(_pointed_at_least(own, F.lit(True)).filter("node != other").select(*down).distinct(), "links")
