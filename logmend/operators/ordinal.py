"""Dense row numbers within groups, without giving a hot group to one task.

``row_number()`` over a window needs a whole group in one task.  Groups that a
sample shows to be hot are instead cut into arrival-ordered chunks: each
chunk is numbered locally and shifted by the row count of the chunks before
it, a prefix sum over a table of one row per chunk.  Other groups use the
plain window.  The numbers are identical either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators import skew

# Rows per group above which the group is numbered in chunks.
HOT_GROUP_ROWS = 2_000_000


def row_numbers(rows: DataFrame, group: Sequence[str], order: str, out: str = "rn",
                hot_group_rows: int | None = HOT_GROUP_ROWS,
                row_bound: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its group by the
    integral, unique-within-group column ``order``.  ``row_bound`` (at least
    the number of rows) skips the search for hot groups when none can exist."""
    group = list(group)
    hot = None
    if hot_group_rows is not None:
        hot = skew.detect(rows, group, hot_group_rows, order=order, chunk_rows=hot_group_rows,
                          row_bound=row_bound)
    if hot is None:
        w = Window.partitionBy(*group).orderBy(order)
        return rows.withColumn(out, F.row_number().over(w).cast("long"))

    with_hot = skew.join_small(rows, hot, group, "left")
    chunked = with_hot.withColumn("_chunk", skew.chunk_of(order)).withColumn("_hot", F.col("_edges").isNotNull()) \
        .drop("_edges")
    w = Window.partitionBy(*group, "_chunk").orderBy(order)
    local = chunked.withColumn("_lrn", F.row_number().over(w).cast("long"))
    counts = (chunked.where(F.col("_hot")).groupBy(*group, "_chunk")
              .agg(F.count(F.lit(1)).alias("_n")))
    wk = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(wk), F.lit(0))) \
        .drop("_n")
    joined = local.join(offsets, [*group, "_chunk"], "left")
    return joined.select(*rows.columns,
                         (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_lrn")).alias(out))
