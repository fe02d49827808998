"""Detection of hot groups, so operators that must see a group in order can
split it instead of handing it to one task.

Hot groups are found from a Bernoulli sample: a group holding ``threshold``
rows shows up with about ``threshold * fraction`` sampled rows.  Sampling only
decides *how* rows are partitioned; every operator that uses it returns the
same rows whether a group is flagged or not, so a missed or spurious hot group
costs time, never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmend.session import written

# Sampled rows expected from a group at the threshold.
SAMPLED_ROWS_AT_THRESHOLD = 400

# Most chunks of one group.
MAX_CHUNKS = 256

# Largest hot-group table joined by broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_ROWS = 200_000


def hot_keys(rows: DataFrame, group: Sequence[str], threshold: int,
             order: str | None = None, chunk_rows: int | None = None,
             seed: int = 17) -> DataFrame:
    """Groups estimated to hold more than ``threshold`` rows.

    The result has the ``group`` columns and, when ``order`` (an integral
    arrival-order column) is given, ``_edges``: the first ``order`` of every
    chunk but the first (see :func:`chunk_of`).  Edges are quantiles of the
    sample, so a group whose rows arrive in bursts still gets chunks of about
    ``chunk_rows`` rows, or :data:`MAX_CHUNKS` equal ones if that is more.  At
    most ``2 * N / threshold`` groups can qualify, so the table is small
    relative to the data.
    """
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / max(threshold, 1))
    sampled = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    least = F.lit(threshold * fraction / 2.0)
    counts = sampled.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    if order is None:
        return counts.select(*group)
    shares = F.array(*(F.lit(i / MAX_CHUNKS) for i in range(1, MAX_CHUNKS)))
    hot = sampled.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col(order).cast("long"), shares).alias("_all")).where(F.col("_n") >= least)
    chunks = F.ceil(F.col("_n") / F.lit(fraction * max(chunk_rows or threshold, 1)))
    step = F.greatest(F.lit(1), F.floor(F.lit(MAX_CHUNKS) / chunks))
    return hot.withColumn("_step", step).select(*group, F.array_distinct(
        F.filter("_all", lambda _, i: (i + 1) % F.col("_step") == 0)).alias("_edges"))


def chunk_of(order: str) -> Column:
    """Chunk of a row joined with its group's ``_edges``; 0 for other groups."""
    passed = F.size(F.filter("_edges", lambda edge: edge <= F.col(order)))
    return F.when(F.col("_edges").isNotNull(), passed).otherwise(F.lit(0)).cast("long")


def detect(rows: DataFrame, group: Sequence[str], threshold: int, order: str | None = None,
           chunk_rows: int | None = None, row_bound: int | None = None) -> DataFrame | None:
    """Hot groups of ``rows`` (see :func:`hot_keys`), or None when there are
    none.  The table is written once, since all uses in a plan must agree on it.
    ``row_bound``, an upper bound of the row count (a Parquet footer count,
    say), skips the sample when no group can reach ``threshold``."""
    if row_bound is not None and row_bound <= threshold:
        return None
    hot = written(hot_keys(rows, group, threshold, order=order, chunk_rows=chunk_rows), "hot-keys")
    return None if hot.isEmpty() else hot


def join_small(rows: DataFrame, small: DataFrame, on: Sequence[str],
               how: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` into ``rows``, broadcasting it only after checking that it
    holds at most ``max_broadcast_rows`` rows; otherwise shuffle-join."""
    n = small.count()
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return rows.join(side, list(on), how)
