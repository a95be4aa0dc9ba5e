"""Connected components of a large graph with DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014) turn every component into a star around its smallest node in
O(log^2 n) rounds, each a grouped minimum and a join; a node of huge degree is reduced by the
partial aggregation of the minimum and split by adaptive skew-join handling. Each round's
edges are checkpointed to the shared checkpoint folder, which keeps plans short and lets a lost
executor's work be recomputed from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, without self loops or repeats."""
    return (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    j = e.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v")))
    return _canonical(out)


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, root) for every node on an edge; root is the smallest node of its component."""
    e = _canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    while not _same(nxt := _small_star(_large_star(e)).checkpoint(), e):
        e = nxt
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots).distinct()
