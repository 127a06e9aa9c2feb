"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics.llm.storage import written


def connected_components(links: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """The smallest id that each linked node reaches, as (node, component).

    Nodes without links, and nulls, are not in the result. Each pass hangs
    every node's larger neighbours, then its smaller ones, below the smallest
    neighbour, until only stars around the smallest nodes remain; the number of
    passes grows with the logarithm of the longest path. Minimums are
    aggregated before they are shuffled, so a node with very many links is no
    hot spot, and every pass is written to the shared folder.
    """
    edges = written(
        links.where(F.col(source) != F.col(target))
        .select(F.greatest(source, target).alias("u"), F.least(source, target).alias("v"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(lowest, "u")
        edges = written(
            hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest).distinct(), "links"
        )
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
