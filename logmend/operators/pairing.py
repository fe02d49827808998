"""Pairing of master and detail halves in arrival order, as window functions.

Each ``(route, key)`` holds at most one pending line.  For each line ``x`` in
arrival order:

* nothing pending, ``x`` standalone (an ordinary account): ``x`` is emitted
  alone and nothing becomes pending;
* nothing pending otherwise: ``x`` becomes pending;
* ``x`` equals the pending line as text: ``x`` is ignored (a repeat);
* ``x`` differs from the pending line ``p``: the pair is emitted and the key is
  cleared.  The master is ``p`` when ``p`` carries the route's master tag,
  else ``x``.

The state machine never needs to be run row by row.  A row *starts a segment*
when it is its key's first row, repeats the previous row's text, or follows a
standalone row; after a segment start the rows alternate pending, paired,
pending, paired...  With ``pos`` = row number minus the row number of the
latest segment start, an odd ``pos`` pairs with the previous row and an even
``pos`` is pending (or alone, for a standalone row).  Row numbers and running
maxima are prefix computations, so the whole operator is one shuffle on
``(route, key)`` followed by one sort, with every expression inside
whole-stage code generation.

Keys whose rows would overload one task (a hot account, say) are split by
:mod:`logmend.operators.scan` into arrival-ordered chunks whose prefix values
are stitched together afterwards; see :func:`annotate_pairs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions import fields as fl

# Row actions in the pairing state machine.
PENDING = "pending"
SUPPRESSED = "suppressed"
PAIRED = "paired"
ALONE = "alone"


def master_tag_of(route: Column) -> Column:
    """The master tag expected on a route."""
    expr = None
    for r, t in fl.MASTER_TAG_OF_ROUTE.items():
        expr = F.when(route == r, F.lit(t)) if expr is None else expr.when(route == r, F.lit(t))
    return expr


def _annotate_window(rows: DataFrame, group: list[str], order: str,
                     ttl: int | None = None) -> DataFrame:
    """Annotate rows with ``pos``, ``prev_line`` and ``prev_pos`` per group.

    With ``ttl``, a key's state is dropped when its next row arrives more than
    ``ttl`` (in ``order`` units) after its previous row, so that row starts
    afresh; ``_gap_expired`` marks it.
    """
    w = Window.partitionBy(*group).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stage1 = (
        rows
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("prev_line", F.lag("line").over(w))
        .withColumn("prev_order", F.lag(order).over(w))
        .withColumn("_prev_standalone", F.lag("standalone").over(w))
        .withColumn("_gap_expired", F.lit(False) if ttl is None else
                    F.coalesce(F.col(order) - F.lag(order).over(w) > F.lit(ttl), F.lit(False)))
    )
    start = ((F.col("_rn") == 1) | (F.col("line") == F.col("prev_line"))
             | F.coalesce(F.col("_prev_standalone"), F.lit(False)) | F.col("_gap_expired"))
    stage2 = (
        stage1
        .withColumn("_start_rn", F.when(start, F.col("_rn")))
        .withColumn("_seg", F.max("_start_rn").over(upto))
        .withColumn("_seg_before", F.max("_start_rn").over(before))
    )
    return (
        stage2
        .withColumn("pos", F.col("_rn") - F.col("_seg"))
        .withColumn("prev_pos", F.col("_rn") - 1 - F.col("_seg_before"))
        .drop("_rn", "_prev_standalone", "_start_rn", "_seg", "_seg_before")
    )


def classify_actions(annotated: DataFrame) -> DataFrame:
    """Turn ``pos`` / ``prev_pos`` into the row's action and its pair."""
    even = (F.col("pos") % 2) == 0
    fresh = F.col("_gap_expired") if "_gap_expired" in annotated.columns else F.lit(False)
    action = (
        F.when(~even, F.lit(PAIRED))
        .when(F.col("standalone"), F.lit(ALONE))
        .when((F.col("line") == F.col("prev_line")) & ((F.col("prev_pos") % 2) == 0) & ~fresh,
              F.lit(SUPPRESSED))
        .otherwise(F.lit(PENDING))
    )
    prev_is_master = fl.split_tag(F.col("prev_line")) == master_tag_of(F.col("route"))
    return (
        annotated
        .withColumn("action", action)
        .withColumn(
            "master_line",
            F.when(F.col("action") == ALONE, F.col("line"))
            .when(F.col("action") == PAIRED,
                  F.when(prev_is_master, F.col("prev_line")).otherwise(F.col("line"))),
        )
        .withColumn(
            "detail_line",
            F.when(F.col("action") == PAIRED,
                   F.when(prev_is_master, F.col("line")).otherwise(F.col("prev_line"))),
        )
    )


def annotate_pairs(routed: DataFrame, order: str = "seq",
                   hot_keys: DataFrame | None = None,
                   chunk_rows: int = 1_000_000, ttl: int | None = None) -> DataFrame:
    """Run the pairing state machine over routed lines.

    ``routed`` needs ``route``, ``key``, ``line`` (without trailing CR),
    ``standalone`` and the arrival-order column ``order``; it should already
    exclude rejected lines.  The result keeps every input column and adds
    ``action`` (pending, suppressed, paired or alone), ``master_line`` and
    ``detail_line`` (for paired and alone rows), ``prev_line`` and
    ``prev_order`` (the key's previous row, which a paired row pairs with).

    ``hot_keys`` (``route``, ``key``) names keys to split into chunks of about
    ``chunk_rows`` rows in arrival order so that no task holds a whole hot
    key; the result is the same with or without it.

    ``ttl`` expires a pending line when its key's next row arrives more than
    ``ttl`` later (in ``order`` units); see :func:`expired_halves`.
    """
    if hot_keys is None:
        return classify_actions(_annotate_window(routed, ["route", "key"], order, ttl))
    from logmend.operators.scan import annotate_pairs_split
    return classify_actions(annotate_pairs_split(routed, order, hot_keys, chunk_rows, ttl))


def emissions(actions: DataFrame, order: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """One row per emission: ``route, key, <order>, master_line, detail_line``
    and the columns ``keep`` of the line that completed it.

    An ordinary account emitted alone has a NULL ``detail_line``.
    """
    return (actions.where(F.col("action").isin(PAIRED, ALONE))
            .select("route", "key", order, "master_line", "detail_line", *keep))


def pending_at_end(actions: DataFrame, order: str = "seq") -> DataFrame:
    """Per ``(route, key)``, the line still waiting after the last row.

    A key ends pending when its last row leaves it pending; the pending line
    is then its latest row that became pending (later rows only repeated it).
    """
    state_after_pending = F.col("action").isin(PENDING, SUPPRESSED)
    became = F.when(F.col("action") == PENDING, F.col(order))
    agg = (
        actions.groupBy("route", "key")
        .agg(
            F.max_by(state_after_pending, F.col(order)).alias("_ends_pending"),
            F.max_by(F.struct(F.col(order).alias(order), F.col("line").alias("line")),
                     became).alias("_p"),
        )
        .where(F.col("_ends_pending"))
    )
    return agg.select("route", "key", F.col(f"_p.{order}").alias(order),
                      F.col("_p.line").alias("line"))


def suppressed_repeats(actions: DataFrame, order: str = "seq") -> DataFrame:
    """Rows ignored because they repeat their key's pending line."""
    return actions.where(F.col("action") == SUPPRESSED).select(order, "route", "key")


def expired_halves(actions: DataFrame, order: str, ttl: int, now: Column) -> DataFrame:
    """Pending lines dropped by a time-to-live: ``route, key, <order>, line,
    expired_by``.  Every arrival of a key refreshes its time-to-live, so a
    half is reported with its latest arrival (``order``, the pending line or
    its last repeat); ``expired_by`` is the row that found the key expired,
    NULL when the line was still waiting at ``now`` with its ttl passed.

    ``actions`` must come from :func:`annotate_pairs` with the same ``ttl``.
    The previous row of a row that starts afresh after a gap held the key
    pending exactly when its position was even and it was not an ordinary
    account (repeats of a pending line carry the same text), so no per-key
    window is needed here.
    """
    prev_alone = fl.is_standalone(fl.split_fields("prev_line")) & (F.col("route") == 2)
    held = (F.col("_gap_expired") & ((F.col("prev_pos") % 2) == 0) & ~prev_alone)
    by_gap = (actions.where(held)
              .select("route", "key", F.col("prev_order").alias(order),
                      F.col("prev_line").alias("line"), F.col(order).alias("expired_by")))
    last_row = F.max(F.col(order))
    tails = actions.groupBy("route", "key").agg(last_row.alias("_last"))
    waiting = pending_at_end(actions, order).drop(order).join(tails, ["route", "key"])
    at_end = (waiting.where(now - F.col("_last") > F.lit(ttl))
              .select("route", "key", F.col("_last").alias(order), "line",
                      F.lit(None).cast(actions.schema[order].dataType).alias("expired_by")))
    return by_gap.unionByName(at_end)
