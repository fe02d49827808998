"""Empirical-Bayes rates of nested groups, each shrunk toward the group above."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the prior's weight in observations.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


def strength(groups: DataFrame) -> float:
    """The beta prior's weight that fits how far the rates of ``groups`` (``n``
    observations, ``hits``) spread beyond chance, by the method of moments."""
    rate = F.col("hits") / F.col("n")
    s = groups.where("n > 1").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("n") * rate * rate).alias("squares")).first()
    if not s["n"] or s["k"] < 2:
        return MAX_STRENGTH
    mean = s["hits"] / s["n"]
    chance = mean * (1 - mean)
    between = (s["squares"] - s["n"] * mean * mean - (s["k"] - 1) * chance) / (s["n"] - s["nn"] / s["n"])
    return min(MAX_STRENGTH, max(MIN_STRENGTH, chance / between - 1)) if between > 0 else MAX_STRENGTH


def nested_rates(groups: DataFrame, levels: list[str]) -> DataFrame:
    """``groups`` (``levels`` from the widest to the narrowest, all non-null, with
    ``n`` and ``hits``) with the posterior ``rate`` of the narrowest level and its
    standard deviation ``spread``.  The widest level is shrunk toward the rate of
    all, every other toward the posterior of the level above."""
    total = groups.agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).first()
    above = None
    for i in range(len(levels)):
        on = levels[:i + 1]
        level = groups.groupBy(*on).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        weight = strength(level)
        if above is None:
            level = level.withColumn("prior", F.lit((total["hits"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5))
        else:
            level = level.join(above, on[:-1]).withColumnRenamed("rate", "prior")
        level = level.withColumn("rate", (F.col("hits") + weight * F.col("prior")) / (F.col("n") + weight)).withColumn(
            "spread", F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + weight + 1)))
        above = level.select(*on, "rate")
    return level.select(*levels, "n", "hits", "rate", "spread")
