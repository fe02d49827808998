"""Two-step event patterns: an event and the same group's directly next event.

"Directly next" is a ``lead`` over the group in event order.  A hot group
(one user producing a large share of events) is cut into event-time chunks:
``lead`` runs within each chunk, and the last event of a chunk takes the first
event of the group's next non-empty chunk from a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators import skew

# Events per group above which a group is split into event-time chunks.
HOT_GROUP_ROWS = 2_000_000


def with_next(rows: DataFrame, group: str, order: Sequence[str], chunk_by: Column,
              carry: Sequence[str], hot_group_rows: int | None = HOT_GROUP_ROWS,
              row_bound: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for every column ``c`` of ``carry``: its value on the
    group's next row in ``order`` (NULL for the last row).

    ``chunk_by`` is an integral expression that rises with ``order`` (event
    time in microseconds, say); it decides the chunks of hot groups.
    """
    rows = rows.withColumn("_cb", chunk_by.cast("long"))
    hot = None
    if hot_group_rows is not None:
        hot = skew.detect(rows, [group], hot_group_rows, order="_cb", chunk_rows=hot_group_rows,
                          row_bound=row_bound)
    if hot is None:
        w = Window.partitionBy(group).orderBy(*order)
        out = rows
        for c in carry:
            out = out.withColumn(f"next_{c}", F.lead(c).over(w))
        return out.drop("_cb")

    joined = skew.join_small(rows, hot, [group], "left")
    chunked = joined.withColumn("_chunk", skew.chunk_of("_cb")).withColumn("_hot", F.col("_edges").isNotNull()) \
        .drop("_edges", "_cb")
    w = Window.partitionBy(group, "_chunk").orderBy(*order)
    local = chunked.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    for c in carry:
        local = local.withColumn(f"next_{c}", F.lead(c).over(w))
    first = F.min(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_f_{c}") for c in carry]))
    heads = chunked.where(F.col("_hot")).groupBy(group, "_chunk").agg(first.alias("_first"))
    wk = Window.partitionBy(group).orderBy("_chunk")
    follow = heads.select(group, "_chunk", F.lead("_first").over(wk).alias("_following"))
    out = local.join(follow, [group, "_chunk"], "left")
    # The last row of a chunk has no local next row: take the next chunk's head.
    for c in carry:
        out = out.withColumn(f"next_{c}", F.when(F.col("_is_last"), F.col(f"_following._f_{c}"))
                             .otherwise(F.col(f"next_{c}")))
    return out.select(*[c for c in rows.columns if c != "_cb"], *[f"next_{c}" for c in carry])


def next_event_matches(events: DataFrame, group: str, ts: str, event_id: str, event_type: str,
                       within_s: float, first_type: str, next_type: str | None = None,
                       hot_group_rows: int | None = HOT_GROUP_ROWS,
                       row_bound: int | None = None) -> DataFrame:
    """Matches of "an event of ``first_type`` and the group's directly next
    event, less than ``within_s`` seconds later", the next event optionally
    required to be of ``next_type``.  Matches may overlap."""
    chunk_by = F.unix_micros(F.col(ts))
    nexts = with_next(events, group, [ts, event_id], chunk_by, [event_id, ts, event_type],
                      hot_group_rows, row_bound)
    gap = F.unix_micros(F.col(f"next_{ts}")) - F.unix_micros(F.col(ts))
    cond = ((F.col(event_type) == first_type) & F.col(f"next_{event_id}").isNotNull()
            & (gap < F.lit(int(within_s * 1_000_000))))
    if next_type is not None:
        cond = cond & (F.col(f"next_{event_type}") == next_type)
    return nexts.where(cond)
