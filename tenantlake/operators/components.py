"""Connected components of an edge list, by alternating large-star and small-star steps.

Every step replaces a node's edges with edges to its smallest neighbour, so a
chain of n links is resolved in a logarithmic number of steps, not in n. The
edge list never grows, a node with very many links is an ordinary (splittable)
join key, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import stored


def _neighbours(edges: DataFrame) -> DataFrame:
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    return edges.select(F.inline(both))


def _star(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``m``, the smallest of u and all its neighbours in ``links``."""
    low = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(low, "u")


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link only, to a node that itself has no smaller neighbour."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node with a link.

    Links with a null end and links of a node to itself connect nothing.
    """
    current = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "edges"
    )
    # Done when every link leads straight to a node that has no smaller neighbour itself.
    while not _settled(current):
        large = _star(_neighbours(current)).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = _star(large.where("a > b").select(F.col("a").alias("u"), F.col("b").alias("v")))
        ends = F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")), F.struct(F.col("u").alias("a"), F.col("m").alias("b")))
        current = stored(small.select(F.inline(ends)).where("a > b").distinct(), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
