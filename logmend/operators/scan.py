"""Pairing over split hot keys: a two-level prefix scan.

The pairing state of a row depends only on prefix values of its key: the row
number, and the running maximum of the row numbers that start a segment.  Both
are associative, so a key can be cut into arrival-ordered chunks that are
scanned in parallel and stitched together:

1. rows of a hot key go to chunks between sampled quantiles of their arrival;
   other keys stay whole in chunk 0;
2. one window over ``(route, key, chunk)`` gives local row numbers, local lags
   and local segment starts;
3. per hot chunk a one-row summary (row count, first and last line, last
   standalone flag, last local segment start) is reduced, and a window over
   the few chunks of each hot key turns the summaries into carries (rows
   before the chunk, the previous chunk's last line, the latest segment start
   before the chunk);
4. carries join back by chunk and give each row its global ``pos``.

Only the hot keys' chunk summaries are ever gathered per key, and there are
about ``rows / chunk_rows`` of them, so no task holds a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators import skew


def annotate_pairs_split(routed: DataFrame, order: str, hot_keys: DataFrame,
                         chunk_rows: int, ttl: int | None = None) -> DataFrame:
    """Same columns as the single-window annotation (``pos``, ``prev_pos``,
    ``prev_line``, ``prev_order``), computed with hot keys split into chunks.

    ``hot_keys`` has ``route``, ``key`` and ``_edges`` as made by
    :func:`logmend.operators.skew.hot_keys` with ``order``.  ``ttl`` adds the
    expiry rule (a gap above ``ttl`` starts afresh) and ``_gap_expired``.
    """
    group = ["route", "key"]
    with_hot = skew.join_small(routed, hot_keys, group, "left")
    rows = with_hot.withColumn("_chunk", skew.chunk_of(order)).withColumn("_hot", F.col("_edges").isNotNull()) \
        .drop("_edges")

    w = Window.partitionBy("route", "key", "_chunk").orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (
        rows.withColumn("_lrn", F.row_number().over(w))
        .withColumn("_lprev_line", F.lag("line").over(w))
        .withColumn("_lprev_order", F.lag(order).over(w))
        .withColumn("_lprev_sa", F.lag("standalone").over(w))
    )
    if ttl is None:
        local = local.withColumn("_lgap", F.lit(False))
    else:
        local = local.withColumn("_lgap", F.coalesce(
            F.col(order) - F.col("_lprev_order") > F.lit(ttl), F.lit(False)))
    lstart = (F.col("_lrn") > 1) & ((F.col("line") == F.col("_lprev_line"))
                                    | F.coalesce(F.col("_lprev_sa"), F.lit(False))
                                    | F.col("_lgap"))
    local = (
        local.withColumn("_lstart_rn", F.when(lstart, F.col("_lrn")))
        .withColumn("_lseg", F.max("_lstart_rn").over(upto))
        .withColumn("_lseg_before", F.max("_lstart_rn").over(before))
    )

    summary = (
        local.where(F.col("_hot"))
        .groupBy("route", "key", "_chunk")
        .agg(F.count(F.lit(1)).alias("_n"),
             F.min_by("line", order).alias("_first_line"),
             F.max_by("line", order).alias("_last_line"),
             F.max(order).alias("_last_order"),
             F.min(order).alias("_first_order"),
             F.max_by("standalone", order).alias("_last_sa"),
             F.max("_lstart_rn").alias("_last_lseg"))
    )
    wk = Window.partitionBy("route", "key").orderBy("_chunk")
    carry = (
        summary
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_prev_last_line", F.lag("_last_line").over(wk))
        .withColumn("_prev_last_order", F.lag("_last_order").over(wk))
        .withColumn("_prev_last_sa", F.lag("_last_sa").over(wk))
    )
    first_gap = (F.lit(False) if ttl is None else F.coalesce(
        F.col("_first_order") - F.col("_prev_last_order") > F.lit(ttl), F.lit(False)))
    carry = carry.withColumn("_first_gap", first_gap)
    first_is_start = (F.col("_prev_last_line").isNull()
                      | (F.col("_first_line") == F.col("_prev_last_line"))
                      | F.coalesce(F.col("_prev_last_sa"), F.lit(False))
                      | F.col("_first_gap"))
    carry = (
        carry.withColumn("_first_start", first_is_start)
        .withColumn("_chunk_seg", F.greatest(
            F.when(F.col("_first_start"), F.col("_offset") + 1),
            F.col("_last_lseg") + F.col("_offset")))
        .withColumn("_seg_carry", F.max("_chunk_seg").over(
            wk.rowsBetween(Window.unboundedPreceding, -1)))
        .select("route", "key", "_chunk", "_offset", "_prev_last_line", "_prev_last_order",
                "_first_gap", "_first_start", "_seg_carry")
    )

    joined = local.join(carry, ["route", "key", "_chunk"], "left")
    offset = F.coalesce(F.col("_offset"), F.lit(0))
    first_start = F.coalesce(F.col("_first_start"), F.lit(True))
    first_seg = F.when(first_start, offset + 1)
    rn = offset + F.col("_lrn")
    seg = F.greatest(F.col("_seg_carry"), first_seg, F.col("_lseg") + offset)
    seg_before = F.when(
        F.col("_lrn") == 1, F.col("_seg_carry")
    ).otherwise(F.greatest(F.col("_seg_carry"), first_seg, F.col("_lseg_before") + offset))
    prev_line = F.when(F.col("_lrn") == 1, F.col("_prev_last_line")).otherwise(F.col("_lprev_line"))
    prev_order = F.when(F.col("_lrn") == 1, F.col("_prev_last_order")).otherwise(F.col("_lprev_order"))
    return joined.select(
        *routed.columns,
        (rn - seg).alias("pos"),
        (rn - 1 - seg_before).alias("prev_pos"),
        prev_line.alias("prev_line"),
        prev_order.alias("prev_order"),
        F.when(F.col("_lrn") == 1, F.coalesce(F.col("_first_gap"), F.lit(False)))
        .otherwise(F.col("_lgap")).alias("_gap_expired"),
    )
