"""Running totals within groups of any size.

Rows are cut into ranges of their group and order, so a group that holds a large
part of all rows spreads over many tasks.  Totals run within each range; the
first group of a range goes on from what earlier ranges hold of it, which takes
one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.session import written

# An aggregate and how two of its results are put together.
SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))
# Nulls count as nothing.
MAX = (F.max, F.greatest)


def running(rows: DataFrame, group: list[str], order: list[str],
            totals: dict[str, tuple[tuple, Column]]) -> DataFrame:
    """``rows`` with a column for each of ``totals``: its aggregate (``SUM`` or
    ``XOR`` of a non-null value, or ``MAX``) over the group's rows up to and with this one.
    Nulls come first; rows equal in ``group`` and ``order`` may swap places."""
    ranges = written(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("_range", *group).agg(*(kind[0](value).alias(name) for name, (kind, value) in totals.items())).select(
        F.col("_range"), F.struct(F.lit(0), *group).alias("_group"),
        *(kind[0](name).over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items())).where(
        F.col(f"_{next(iter(totals))}").isNotNull())
    so_far = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranges.select("*", *(kind[0](value).over(so_far).alias(name) for name, (kind, value) in totals.items()))
    goes_on = F.col("_group").eqNullSafe(F.struct(F.lit(0), *group))
    # Only the first group of a range goes on, so there is at most a row per range.
    return local.join(F.broadcast(carried), "_range", "left").select(*rows.columns, *(
        F.when(goes_on, kind[1](F.col(f"_{name}"), F.col(name))).otherwise(F.col(name)).alias(name)
        for name, (kind, _) in totals.items()))
