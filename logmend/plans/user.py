"""Caller-supplied functions applied to log records and keyed values.

Column expressions are the fast path and stay in the JVM.  A Python function
runs through Arrow batches for maps, flat maps and folds, or from SQL as a table
function.  A fold must be associative, as any parallel reduce requires, but need
not be commutative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmend.plans.events import timed_values
from logmend.plans.parsing import parsed_log


def map_filter(df: DataFrame, columns: dict[str, Column] | None = None,
               predicate: Column | None = None) -> DataFrame:
    """Keep the rows matching ``predicate`` and map each to ``columns``."""
    out = df if predicate is None else df.where(predicate)
    return out if columns is None else out.select(*[c.alias(n) for n, c in columns.items()])


def map_in_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a pandas function to every Arrow batch; it may return any number
    of rows per input row (a flat map) or exactly one (a map)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def register_flat_map(spark: SparkSession, name: str, fn: Callable[[Row], Iterable[tuple]], schema: str) -> None:
    """Make ``fn``, which turns a row into zero or more tuples of ``schema``, a table
    function of ``spark.sql``, for whole tables in any partitioning and order:

        SELECT * FROM name(TABLE(log_lines) PARTITION BY file_name ORDER BY seq)
    """
    class FlatMap:
        def eval(self, row: Row) -> Iterator[tuple]:
            yield from fn(row)

    spark.udtf.register(name, F.udtf(FlatMap, returnType=schema))


def fold_by_key(df: DataFrame, key: str, value: str, fn: Callable, schema: str,
                order: str | None = None) -> DataFrame:
    """Fold each key's non-NULL values, in the order of column ``order``, with an
    associative two-argument function.

    Rows are cut into ranges of key and order; every range folds its part of a
    key while it streams through Arrow batches, and the parts of a key, one per
    range, are folded in the order of the ranges.  A hot key spreads over ranges,
    and the result is that of one fold from the first value to the last."""
    by = [key, *([order] if order else [])]
    ranges = df.where(F.col(value).isNotNull()).select(*by, value).repartitionByRange(*by).sortWithinPartitions(*by)
    names = StructType.fromDDL(schema).fieldNames()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, rows = TaskContext.get().partitionId(), (r for b in batches for r in zip(b[key].tolist(), b[value].tolist()))
        for k, own in groupby(rows, key=lambda r: r[0]):
            yield pd.DataFrame([(at, k, reduce(fn, (v for _, v in own)))], columns=["_range", *names])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("_range")
        return pd.DataFrame([(parts[names[0]].iloc[0], reduce(fn, parts[names[1]].tolist()))], columns=names)

    return ranges.mapInPandas(parts, f"_range int, {schema}").groupBy(names[0]).applyInPandas(whole, schema)


def user_map_filter(spark: SparkSession, data_dir: str,
                    columns: dict[str, Column] | None = None,
                    predicate: Column | None = None) -> DataFrame:
    """Apply a caller's map and predicate to every log record.  By default:
    keyed transaction lines, mapped to their key and field count."""
    parsed = parsed_log(spark, data_dir)
    if predicate is None:
        predicate = F.col("key").isNotNull() & (F.col("route") == 3)
    if columns is None:
        columns = {"seq": F.col("seq"), "key": F.col("key"), "n_fields": F.size("fields")}
    return map_filter(parsed, columns, predicate)


def user_flat_map(spark: SparkSession, data_dir: str,
                  fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  schema: str = "seq bigint, pos int, field string") -> DataFrame:
    """Apply a caller's function that turns each record into zero or more
    records.  By default: each log line into its raw comma-separated fields
    with their positions."""
    log = parsed_log(spark, data_dir).select("seq", "line")
    if fn is None:
        return log.select("seq", F.posexplode(F.split("line", ",")).alias("pos", "field"))
    return map_in_batches(log, fn, schema)


def user_reduce(spark: SparkSession, data_dir: str, fn: Callable | None = None) -> DataFrame:
    """Fold each terminal's values, in the order of their arrival, with a caller's
    two-argument function; by default their sum."""
    values = timed_values(spark, data_dir).select("key", "arrival", F.col("v").cast("bigint").alias("v"))
    if fn is None:
        return values.where("v is not null").groupBy("key").agg(F.sum("v").alias("folded"))
    return fold_by_key(values, "key", "v", fn, "key string, folded bigint", "arrival")

