"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once


def components(links: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every end of ``links`` (``a, b``); the component is the
    smallest id that can be reached.

    Alternating star contraction: every node first points its larger neighbours, then
    itself and its smaller ones, at the smallest node it knows. Links only shrink, a star
    is stable, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = kept_once(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        large = kept_once(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = kept_once(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .filter("a != b")
            .distinct()
        )
        # Done when every node has one link and no link leads on to another.
        ends = after.select(F.col("b").alias("a")).distinct()
        single = after.count() == after.select("a").distinct().count()
        if single and after.join(ends, "a", "left_semi").isEmpty():
            break
        edges = after
    roots = after.select(F.col("b").alias("id")).distinct()
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("id"))
    )
