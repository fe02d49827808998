"""Connected components of a large graph of 64-bit ids.

Alternating star steps: every node first points its larger neighbours to the
smallest node it knows, then its smaller neighbours and itself.  The edges turn
into stars around each component's smallest node within a few rounds.  Minima
are combined before each shuffle, so a node with very many edges is no burden,
and every round is settled in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.llm.common import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``edges`` (columns ``a`` and ``b``);
    ``root`` is the component's smallest node.  No edges give no rows."""
    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = settled(edges.where("a <> b").select(down.alias("e")).select("e.*").distinct())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if now == before or not now["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = edges.join(least, edges.b == least.u).select("a", F.col("m").alias("b")).union(
            edges.select("b", "a").join(least, F.col("a") == least.u).where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(small.union(smallest.select("a", F.col("m").alias("b"))).distinct())
