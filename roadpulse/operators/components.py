"""Connected components of a graph given as links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.plans.workspace import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``) but those smallest.

    Each round hangs the larger neighbours of every node on its smallest one, then
    every node and its smaller neighbours likewise, until all are stars.
    """
    def stored(rows: DataFrame) -> DataFrame:
        return write_and_read(rows, "links")

    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(smallest, "a").select("a", "b", "m")
        hung = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(joined.select("a", F.col("m").alias("b")))
        links = stored(hung.where("a <> b").distinct())
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
