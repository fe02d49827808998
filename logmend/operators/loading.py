"""Insert-if-absent loading: what a table with a unique key keeps when rows are
inserted with duplicates ignored.

Both steps are aggregations or joins on the unique key, so they partition on
that key.  ``first_per_key`` uses ``min_by``, which Spark evaluates as a
partial (map-side) aggregate: a hot key is reduced to one row per task before
the shuffle, so skew costs nothing here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank of a row among all loads into a table: the source it came from, then the time
# (microseconds) and the place there of the line that completed it.
RANK_TYPE = "struct<source:int,at:bigint,place:bigint>"
PRIOR, LOG, TOPIC, REPAIR = 0, 1, 2, 3


def rank(source: int, place: Column | str | None = None, at: Column | str | None = None) -> Column:
    """The rank of rows from ``source``: ``PRIOR``, ``LOG``, ``TOPIC`` or ``REPAIR``."""
    known = lambda c: F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c
    return F.struct(F.lit(source).alias("source"), known(at).cast("bigint").alias("at"),
                    known(place).cast("bigint").alias("place"))


def first_per_key(rows: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Per distinct ``key``, the row with the smallest ``order``.

    ``dropDuplicates`` would keep an arbitrary row; the first one is what a
    table keeps when later inserts of the same key are ignored.
    """
    others = [c for c in rows.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    return (rows.groupBy(*key).agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(*key, *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*rows.columns))


def new_rows(existing: DataFrame, rows: DataFrame, key: Sequence[str],
             order: str = "seq") -> DataFrame:
    """The rows an insert-if-absent load adds: the first row of each key that
    ``existing`` does not hold.  ``order`` is dropped from the result."""
    firsts = first_per_key(rows, key, order).drop(order)
    return firsts.join(existing.select(*key), list(key), "left_anti")


def insert_if_absent(existing: DataFrame, rows: DataFrame, key: Sequence[str],
                     order: str = "seq") -> DataFrame:
    """The table after the load: ``existing`` unchanged plus :func:`new_rows`.

    Loading the same rows again adds nothing, because every key they carry is
    then present.
    """
    added = new_rows(existing, rows, key, order).select(*existing.columns)
    return existing.unionByName(added)
