"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of `links` (a, b: longs); a component is named by
    its smallest node.

    Alternating large and small stars: each node's neighbours are linked to the smallest
    one, first the larger neighbours, then the others, until only stars are left. That
    takes few rounds even for long chains, and minima are pre-aggregated before each
    shuffle, so a node may have any number of links."""
    def pairs(rows: DataFrame) -> DataFrame:
        return rows.where("u > v").distinct()

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()

    edges = pairs(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))).checkpoint()
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = pairs(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))).checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = pairs(small.unionByName(least.withColumnRenamed("m", "v"))).checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
