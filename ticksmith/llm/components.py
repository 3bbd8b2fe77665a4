"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link ``a, b``; a component is
    named by its smallest id.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Links are
    combined by grouping, so a node with very many neighbours needs no list of
    them. Every round is written to the shared work folder.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u != v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("u", "v"))
        low = both.groupBy("v").agg(F.min("u").alias("least"))
        large = both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.least("v", "least").alias("u"))
        large = large.where("u != v").distinct()
        low = large.groupBy("v").agg(F.min("u").alias("least"))
        joined = large.join(low, "v")
        small = joined.select("v", F.col("least").alias("u")).union(
            joined.where("u != least").select(F.col("u").alias("v"), F.col("least").alias("u"))
        )
        edges = stored(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("id"), F.col("u").alias("component"))
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(roots).distinct()
