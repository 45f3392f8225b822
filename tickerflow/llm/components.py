"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (a, b).

    The two alternating steps turn each component into a star in a number of rounds that
    grows with the logarithm of its size.  A count and a checksum, taken while the links of a
    round are written, tell when they no longer change.
    """
    def kept(edges: DataFrame) -> tuple[DataFrame, dict]:
        state = Observation()
        table = stored(edges.observe(state, F.count("*").alias("n"), F.sum(
            F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")), "components")
        return table, state.get

    edges, state = kept(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while state != seen:
        seen = state
        edges, state = kept(_smaller_to_smallest(_larger_to_smallest(edges)))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` (node, component) after more ``links`` (a, b).

    Only the links between components are followed, so the work grows with the new links.
    """
    for end in ("a", "b"):
        place = groups.select(F.col("node").alias(end), F.col("component").alias("placed"))
        links = links.join(place, end, "left").withColumn(end, F.coalesce("placed", end)).drop("placed")
    moved = stored(connected_components(links).withColumnsRenamed({"node": "old", "component": "new"}), "components")
    fresh = moved.join(groups, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), F.col("new").alias("component"))
    return stored(groups.join(moved, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component")).unionByName(fresh), "components")
