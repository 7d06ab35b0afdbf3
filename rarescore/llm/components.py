"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.llm.tables import stored


def connected_components(edges: DataFrame, name: str = "links") -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node of ``edges (a, b)``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it sees, then its smaller ones.  This
    shortens all paths at once, so the number of steps grows with the
    logarithm of the graph.  Each step is stored, so a lost executor repeats
    one step only.  Nodes without edges do not appear.
    """

    def signature(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    links = stored(ordered.distinct(), name)
    seen = signature(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), name)
        before, seen = seen, signature(links)
        if seen == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
