"""Event-time and count windows over keyed values.

Time windows are Spark's own ``window`` and ``session_window`` groupings: the
sums are partial aggregates, so a hot key is pre-reduced in every task before
the shuffle.  Count windows need each row's position within its key, which
:mod:`logmend.operators.ordinal` computes without giving a hot key to one task.
The per-row watermark needs the largest event time of all earlier arrivals, a
global running maximum that is computed as a two-level prefix scan over
arrival-ordered chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators import ordinal, skew

MICROS = 1_000_000

# Rows per chunk of the arrival-ordered watermark scan.
WATERMARK_CHUNK_ROWS = 2_000_000


def _sum_or_null(v: str) -> Column:
    """Sum of non-NULL values as BIGINT, NULL when all are NULL."""
    return F.sum(F.col(v).cast("bigint"))


def tumbling_sum(rows: DataFrame, key: str, ts: str, v: str, size: str) -> DataFrame:
    """Per key, the sum of ``v`` in consecutive event-time windows of ``size``."""
    return (rows.groupBy(key, F.window(ts, size).alias("_w"))
            .agg(_sum_or_null(v).alias("sum_v"))
            .select(key, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "sum_v"))


def sliding_sum(rows: DataFrame, key: str, ts: str, v: str, size: str, slide: str) -> DataFrame:
    """Per key, row count and sum of ``v`` in overlapping windows."""
    return (rows.groupBy(key, F.window(ts, size, slide).alias("_w"))
            .agg(F.count(F.lit(1)).alias("n"), _sum_or_null(v).alias("sum_v"))
            .select(key, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "n", "sum_v"))


def session_sum(rows: DataFrame, key: str, ts: str, v: str, gap_s: int,
                bucket_s: int = 3600) -> DataFrame:
    """Per key, sessions that close after ``gap_s`` seconds without activity;
    events exactly one gap apart stay in one session.  A session runs from its
    first event to its last event plus the gap.

    Spark's session window sends all of a key's events to one task.  Here the
    events are first sessionized per key and ``bucket_s`` time bucket (so a
    hot key is spread over its buckets); a session that is neither the first
    nor the last of its bucket cannot touch another bucket and is final.  The
    first and last sessions of each bucket, at most two per bucket, are then
    merged per key wherever one starts before the previous one ends.
    """
    gap = f"{gap_s} seconds"
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_s * MICROS))
    local = (rows.where(F.col(ts).isNotNull())
             .groupBy(key, bucket.alias("_b"), F.session_window(ts, gap).alias("_s"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(v).cast("bigint")).alias("sum_v"),
                  F.count(v).alias("n_v"))
             .select(key, "_b", F.col("_s.start").alias("_start"), F.col("_s.end").alias("_end"),
                     "n", "sum_v", "n_v"))
    wb = Window.partitionBy(key, "_b").orderBy("_start")
    edge = (F.row_number().over(wb) == 1) | F.lead(F.lit(1)).over(wb).isNull()
    marked = local.withColumn("_edge", edge)
    final = marked.where(~F.col("_edge"))
    edges = marked.where(F.col("_edge"))
    wk = Window.partitionBy(key).orderBy("_start")
    reach = F.max("_end").over(wk.rowsBetween(Window.unboundedPreceding, -1))
    starts = edges.withColumn("_new", F.coalesce(F.col("_start") > reach, F.lit(True)).cast("int"))
    grouped = starts.withColumn("_sid", F.sum("_new").over(
        wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = (grouped.groupBy(key, "_sid")
              .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                   F.sum("n").alias("n"), F.sum("sum_v").alias("sum_v"),
                   F.sum("n_v").alias("n_v")))
    cols = [key, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"),
            F.col("n").cast("bigint").alias("n"),
            F.when(F.col("n_v") > 0, F.col("sum_v")).cast("bigint").alias("sum_v")]
    return final.select(*cols).unionByName(merged.select(*cols))


def keyed_reduce(rows: DataFrame, key: str, v: str) -> DataFrame:
    """Per key: rows, non-NULL values, their sum, minimum and maximum."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count(v).alias("n_v"),
        _sum_or_null(v).alias("sum_v"), F.min(v).alias("min_v"), F.max(v).alias("max_v"))


def count_groups(rows: DataFrame, key: str, order: str, size: int,
                 hot_group_rows: int | None = ordinal.HOT_GROUP_ROWS,
                 row_bound: int | None = None) -> DataFrame:
    """Rows with ``_grp``: the index of their window of ``size`` rows within
    the key, in ``order``."""
    numbered = ordinal.row_numbers(rows, [key], order, out="_rn", hot_group_rows=hot_group_rows,
                                   row_bound=row_bound)
    return numbered.withColumn("_grp", F.floor((F.col("_rn") - 1) / size))


def count_window_sum(rows: DataFrame, key: str, order: str, v: str, size: int,
                     hot_group_rows: int | None = ordinal.HOT_GROUP_ROWS,
                     row_bound: int | None = None) -> DataFrame:
    """Per key, consecutive windows of ``size`` rows in ``order``; only full
    windows emit, with their first and last ``order`` and the sum of ``v``."""
    grouped = count_groups(rows, key, order, size, hot_group_rows, row_bound)
    return (grouped.groupBy(key, "_grp")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("first_seq"),
                 F.max(order).alias("last_seq"), F.sum(F.col(v).cast("bigint")).alias("sum_v"))
            .where(F.col("_n") == size)
            .select(key, "first_seq", "last_seq", "sum_v"))


def count_window_average(rows: DataFrame, key: str, order: str, v: str, size: int = 2,
                         hot_group_rows: int | None = ordinal.HOT_GROUP_ROWS,
                         row_bound: int | None = None) -> DataFrame:
    """After every ``size`` values of a key, their integer mean (truncated
    toward zero) with the ``order`` of the last one; a partial window emits
    nothing."""
    grouped = count_groups(rows, key, order, size, hot_group_rows, row_bound)
    return (grouped.groupBy(key, "_grp")
            .agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias(order),
                 F.sum(F.col(v).cast("bigint")).alias("_s"))
            .where(F.col("_n") == size)
            .select(key, order, F.expr(f"_s div {size}").alias("avg_v")))


def window_end_micros(ts: Column, size_s: int) -> Column:
    """End of the epoch-aligned window of ``size_s`` seconds holding ``ts``,
    in microseconds."""
    t = F.unix_micros(ts)
    size = size_s * MICROS
    return t - F.pmod(t, F.lit(size)) + F.lit(size)


def prior_max(rows: DataFrame, order: str, value: str, out: str,
              chunk_rows: int = WATERMARK_CHUNK_ROWS, initial: Column | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows with a smaller
    ``order`` and ``initial`` (the maximum seen before these rows; NULL for
    none).

    The running maximum is global, so it is computed in arrival-ordered
    chunks: a window per chunk, plus the maximum of all earlier chunks from a
    table with one row per chunk (bounded by rows / ``chunk_rows``).
    """
    bounds = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if initial is None:
        initial = F.lit(None).cast(rows.schema[value].dataType)
    if bounds is None or bounds["n"] == 0:
        return rows.withColumn(out, initial)
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    chunks = max(1, -(-n // chunk_rows))
    width = max(1, -(-(hi - lo + 1) // chunks))
    chunked = rows.withColumn("_chunk", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    w = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_max", F.max(value).over(w))
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    # One row per chunk: a single ordered window over it is small.
    wc = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_chunk", F.max("_chunk_max").over(wc).alias("_carry"))
    joined = skew.join_small(local, carry, ["_chunk"], "left")
    return joined.select(*rows.columns,
                         F.greatest(F.col("_carry"), F.col("_local_max"), initial).alias(out))


def late_flags(rows: DataFrame, ts: str, arrival: str, delay_s: int, size_s: int,
               chunk_rows: int = WATERMARK_CHUNK_ROWS, initial_max: Column | None = None) -> DataFrame:
    """Add ``late``: whether the row's window had closed when it arrived.

    The watermark at a row's arrival is the largest ``ts`` of the rows that
    arrived before it minus ``delay_s``; a row is late when the end of its
    ``size_s`` window is at or before that watermark.  A row behind the
    watermark whose window is still open is not late.  ``initial_max`` is the
    largest ``ts`` that arrived before ``rows`` (a stream's earlier batches).
    """
    with_max = prior_max(rows, arrival, ts, "_prior_max", chunk_rows, initial_max)
    wm = F.unix_micros(F.col("_prior_max")) - F.lit(delay_s * MICROS)
    late = F.coalesce(window_end_micros(F.col(ts), size_s) <= wm, F.lit(False))
    return with_max.withColumn("late", late).drop("_prior_max")
