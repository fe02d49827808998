"""Connected components of a graph whose nodes are values of any orderable type.

Alternating star steps: every node first points its larger neighbours to the
smallest node it knows, then its smaller neighbours and itself.  The links turn
into stars around each component's smallest node, in a number of rounds that
grows with the logarithm of the longest chain.  Minima are combined before each
shuffle, and each round is written as a table, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``, in either
    direction); ``root`` is the smallest node of its component.  Links with a null
    end or of a node to itself connect nothing, and their nodes are left out."""
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    before = None
    while (now := _content(stars)) != before:
        before = now
        stars = written(_to_smallest_above(_to_smallest_around(stars)), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())


def _content(links: DataFrame) -> tuple:
    """Number and hash of the links, equal only for equal sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the smallest of the node and its neighbours."""
    around = links.union(links.select("b", "a"))
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
    return around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("top"))
    others = links.join(smallest, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return others.union(smallest).distinct()
