"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolake.session import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Links (a, b) with the lowest b of each a beside them."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): root is the smallest id it is connected to.

    Every round hangs the neighbours of each id on their lowest one, first the higher and then
    the lower neighbours, until the links form stars.  Long chains halve per round, and no
    task holds a component.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, state = None, _state(links)
    while state != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (_lowest_neighbour(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        near = _lowest_neighbour(higher)
        links = stored(near.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                       .union(near.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
