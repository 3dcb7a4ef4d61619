"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgap.llm.tables import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Add to each (a, b) the least of a and all its neighbours b."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its least neighbour."""
    both = links.union(links.select("b", "a"))
    return _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them."""
    found = _to_least(links)
    moved = found.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return found.select("a", F.col("m").alias("b")).union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node of its component: (node, root).

    ``links`` has columns a and b, in any order; null ends and links from a
    node to itself are ignored. Large-star and small-star steps alternate
    until the links no longer change; each component is then a star around its
    root. Links only ever get fewer or shorter, minima are combined before the
    shuffle, and nothing is gathered per component.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b"), F.col("b"))
            ).distinct()
        before, now = state, stored(_small_star(_large_star(now)), "links")
