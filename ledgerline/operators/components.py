"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) rewires edges until
every node points straight at the smallest node of its component.  Each step
is a grouped minimum and a join, so no node's neighbourhood is ever gathered
into one list, and it converges in O(log^2 n) rounds.  Every round is
checkpointed into the session's checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1024  # of the neighbours of one node


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without duplicates or loops."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def with_least_neighbour(edges: DataFrame) -> DataFrame:
    """The edges (u, v) with ``m``, the smallest neighbour of u.

    A node may have a large share of all edges.  Its neighbours are dealt into
    ``PARTS`` parts, each with a minimum of its own, so neither the minimum nor
    the join brings all edges of a node to one task.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    minima = dealt.groupBy("u", "part").agg(F.min("v").alias("m"))
    least = minima.groupBy("u").agg(F.min("m").alias("m"))
    return dealt.join(minima.select("u", "part").join(least, "u"), ["u", "part"]).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    rewired = with_least_neighbour(_both_ways(edges)).filter(F.col("v") > F.col("u"))
    return _normalise(rewired.select(F.col("v").alias("a"), F.least("m", "u").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = with_least_neighbour(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    ends = F.explode(F.array("u", "v")).alias("a")
    return _normalise(smaller.select(ends, F.col("m").alias("b")))


def _checksum(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and two sums over hashes."""
    sums = [F.sum(F.xxhash64(*pair).cast("decimal(38,0)")) for pair in (("a", "b"), ("b", "a"))]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node with at least one edge: (node, component),
    the component named by its smallest node.

    ``edges`` has columns a and b of one comparable type.  The session needs
    a checkpoint folder (``spark.checkpoint.dir``).
    """
    current = _normalise(edges).checkpoint()
    before, now = None, _checksum(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _checksum(current)
    sym = _both_ways(current)
    return sym.groupBy(F.col("u").alias("node")).agg(
        F.least(F.min("v"), F.col("u")).alias("component")
    )
