"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """For each linked node but the smallest of its component: `node` and that smallest, `component`.

    `links` has the columns `a` and `b`. Each round points every node's neighbours to the smallest
    node around it, first the larger neighbours and then the others, until nothing changes. The number
    of rounds grows with the logarithm of a component's size, and no round adds links.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = saved(links.where("node > component").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        turned = links.select(F.col("component").alias("node"), F.col("node").alias("component"))
        both = links.unionByName(turned)
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        nearer = both.join(lowest, "node").where("component > node")
        nearer = nearer.select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct()

        lowest = nearer.groupBy("node").agg(F.min("component").alias("low"))
        others = nearer.join(lowest, "node").where("component > low").select(F.col("component").alias("node"), "low")
        links = saved(others.unionByName(lowest).distinct().withColumnRenamed("low", "component"), "links")
