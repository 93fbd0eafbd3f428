"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.stored import settled


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's lowest neighbour or itself."""
    both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
    low = both.groupBy("id").agg(F.min("to").alias("low")).select(
        "id", F.least("id", "low").alias("low"))
    return (both.join(low, "id").where("to > id")
            .select(F.col("to").alias("id"), F.col("low").alias("to")))


def _neighbours_to_lowest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the lowest of them."""
    low = links.groupBy("id").agg(F.min("to").alias("low"))
    return (links.join(low, "id").where("to <> low")
            .select(F.col("to").alias("id"), F.col("low").alias("to"))
            .unionByName(low.select("id", F.col("low").alias("to"))))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node: ``id``, ``component``.

    ``links`` holds two node columns, in any direction, repeated or not. Alternates the two
    star steps above until nothing changes; each needs only grouped minima, so a node with
    very many links is combined before the shuffle. Nodes that are their component's
    smallest, and nodes without links, have no row.
    """
    a, b = links.columns
    state, before = settled(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct()), None
    while True:
        state = settled(_neighbours_to_lowest(_to_lowest(state)).distinct())
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if now == before:
            return state.withColumnRenamed("to", "component")
        before = now
