"""Mixing sources to target weights, to the word where document lengths allow.

Each source gets a share of the budget by its weight, at most ``MOST`` times what
it holds; what it can't use goes to the others.  A source repeats all its
documents as often as they fit whole.  The rest of its target is a subset-sum
problem over its histogram of document lengths: lengths are taken in proportion
first, long ones fill most of what is left, and bounded-knapsack dynamic
programming settles the last few thousand words.  Which documents of a length
are taken is decided by a seeded hash of their id.

Defined results: a null text has no words; a null source is a source of its own;
documents without words are never taken; repeated rows count each; an empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import stored
from logmend.operators.running import SUM, running
from logmend.sources.tables import read_table, spread

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST = 3
# Words left open for the dynamic program.
WINDOW = 4096


def nearest_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each of ``sizes``, at most ``counts``, come nearest to ``budget``
    together; less is preferred to more."""
    most = 2 * budget
    last = np.full(most + 1, -1)
    reached = np.zeros(most + 1, bool)
    reached[0] = True
    for i, (size, count) in enumerate(zip(sizes, counts)):
        front = reached
        for _ in range(count if size <= most and not reached[budget] else 0):
            new = np.zeros(most + 1, bool)
            new[size:] = front[:-size]
            new &= ~reached
            if not new.any():
                break
            last[new] = i
            reached = reached | new
            front = new
    sums = np.flatnonzero(reached)
    at = sums[np.abs(sums - budget).argmin()]
    taken = np.zeros(len(sizes), np.int64)
    while at:
        taken[last[at]] += 1
        at -= sizes[last[at]]
    return taken


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for about ``budget`` words."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        more = min(int(counts[i] - taken[i]), max(0, left - WINDOW) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    return taken + nearest_sum(sizes, counts - taken, max(0, left))


def targets(sources: DataFrame, share: float = 1.0, most: int = MOST) -> DataFrame:
    """``sources`` (``source_size``, ``weight`` and more) with ``target``: ``share`` of
    all words dealt out by weight, where no source gets over ``most`` times its size.

    Every source gets a common level times its weight, or its most.  If the sources
    that fill up first are set aside, one after the other, the level that the rest
    would need is never above the true one and meets it once."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * most
    sorted_out = running(sources.withColumn("_fills_at", limit / F.col("weight")), [], ["_fills_at"],
                         {"_limits": (SUM, F.col("source_size") * most), "_weights": (SUM, F.col("weight"))})
    weights = sources.agg(F.sum("weight")).first()[0] or 1
    level = sorted_out.agg(F.max((F.lit(total * share) - (F.col("_limits") - limit)) / (
        F.lit(weights) - (F.col("_weights") - F.col("weight"))))).first()[0] or 0.0
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, most: int = MOST, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` per row of ``docs``
    (``doc_id``, ``source``, ``text``): how often the mix repeats it.  Sources in the
    order of their names, null last, have ``weights``, repeated as needed."""
    sized = stored(spread(docs.select("doc_id", "source", "text")).select(
        "doc_id", F.struct(F.col("source").isNull().alias("none"), "source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    numbered = running(sized.groupBy("source").agg(F.sum("size").alias("source_size")), [], ["source"], {"number": (SUM, F.lit(1))})
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = stored(targets(numbered.withColumn("weight", weight), share, most), "targets")

    def choose(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("size")
        rest = round(histogram["target"].iloc[0] - histogram["whole"].iloc[0] * histogram["source_size"].iloc[0])
        return histogram[["number", "size"]].assign(chosen=fit(histogram["size"].to_numpy(), histogram["n"].to_numpy(), rest))

    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    known = sized.join(sources.select("source", "number", "source_size", "target", whole.alias("whole")), "source")
    chosen = known.where("size > 0").groupBy("number", "size").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("source_size", "target", "whole"))).groupBy("number").applyInPandas(
        choose, "number long, size long, chosen long")
    placed = running(known.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id")), ["number", "size"], ["_draw", "doc_id"],
                     {"_place": (SUM, F.lit(1))})
    extra = (F.col("_place") <= F.coalesce("chosen", F.lit(0))).cast("long")
    return placed.join(chosen, ["number", "size"], "left").select(
        "doc_id", "source.source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document gives to a mix as large as all documents together."""
    return mixed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
