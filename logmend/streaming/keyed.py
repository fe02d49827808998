"""Keyed stream operators: count windows, a caller's fold, and the keyed
reduce in update mode.

Count windows and folds depend on arrival order within a key, so they run in
``transformWithStateInPandas``: each micro-batch's rows of a key are sorted by
their arrival column and folded into the key's checkpointed state.  A window
that completes is emitted and its state cleared, so the result does not
depend on where micro-batches are cut.  Means are emitted as a sum and a
count and divided by a column expression, which truncates toward zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import FractionalType, IntegralType, LongType, StructField, StructType

from logmend.streaming.ordering import in_order

WINDOW_STATE = StructType([
    StructField("n", LongType()), StructField("first_seq", LongType()),
    StructField("sum_v", LongType()),
])


class CountWindowProcessor(StatefulProcessor):
    """Cuts each key's values, in arrival order, into windows of ``size``;
    emits every full window and keeps the partial one in state."""

    def __init__(self, size: int, key_type=LongType()):
        self.size = size
        self.out = StructType([
            StructField("key", key_type), StructField("first_seq", LongType()),
            StructField("last_seq", LongType()), StructField("sum_v", LongType()),
        ])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.window = handle.getValueState("window", WINDOW_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n, first, total = self.window.get() if self.window.exists() else (0, None, 0)
        for batch in in_order(rows):
            out = []
            for seq, v in zip(batch["seq"], batch["v"]):
                if n == 0:
                    first, total = int(seq), 0
                n += 1
                total += int(v)
                if n == self.size:
                    out.append((key[0], first, int(seq), total))
                    n, first, total = 0, None, 0
            if out:
                yield pd.DataFrame(out, columns=self.out.fieldNames())
        if n == 0:
            self.window.clear()
        else:
            self.window.update((n, first, total))

    def close(self) -> None:
        pass


def count_windows(values: DataFrame, size: int, key: str = "key", order: str = "seq",
                  value: str = "v") -> DataFrame:
    """Full count windows of a stream: ``key, first_seq, last_seq, sum_v``."""
    rows = values.select(F.col(key).alias("key"), F.col(order).alias("seq"),
                         F.col(value).cast("long").alias("v"))
    proc = CountWindowProcessor(size, rows.schema["key"].dataType)
    return rows.groupBy("key").transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=proc.out, outputMode="Append", timeMode="None")


def count_window_averages(values: DataFrame, size: int = 2, key: str = "key", order: str = "seq",
                          value: str = "v") -> DataFrame:
    """After every ``size`` values of a key, their mean truncated toward zero:
    ``key, seq`` (of the last value) ``, avg_v``."""
    windows = count_windows(values, size, key, order, value)
    return windows.select("key", F.col("last_seq").alias("seq"),
                          F.expr(f"sum_v div {size}").alias("avg_v"))


class FoldProcessor(StatefulProcessor):
    """Folds each key's values, in arrival order, with a two-argument function
    and emits the key's folded value after every batch that touched it."""

    def __init__(self, fn: Callable, value_type, key_type):
        self.fn = fn
        # pandas widens an integer column holding NULLs to floats; convert back.
        self.convert = int if isinstance(value_type, IntegralType) else (
            float if isinstance(value_type, FractionalType) else (lambda x: x))
        self.state_schema = StructType([StructField("acc", value_type)])
        self.out = StructType([StructField("key", key_type), StructField("folded", value_type)])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.state_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        acc = self.acc.get()[0] if self.acc.exists() else None
        for v in (v for batch in in_order(rows) for v in batch["v"]):
            if v is None or pd.isna(v):
                continue
            v = self.convert(v.item() if hasattr(v, "item") else v)
            acc = v if acc is None else self.fn(acc, v)
        if acc is None:
            return
        self.acc.update((acc,))
        yield pd.DataFrame([(key[0], acc)], columns=["key", "folded"])

    def close(self) -> None:
        pass


def fold_stream(values: DataFrame, fn: Callable, key: str = "key", order: str = "seq",
                value: str = "v") -> DataFrame:
    """The running fold of each key's non-NULL values with ``fn``; every batch
    emits the new value of each key it touched (update semantics)."""
    rows = values.select(F.col(key).alias("key"), F.col(order).alias("seq"),
                         F.col(value).alias("v"))
    proc = FoldProcessor(fn, rows.schema["v"].dataType, rows.schema["key"].dataType)
    return rows.groupBy("key").transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=proc.out, outputMode="Update", timeMode="None")


def keyed_reduce_updates(values: DataFrame, key: str = "key", value: str = "v") -> DataFrame:
    """Per key: rows, non-NULL values, sum, minimum and maximum, as a
    streaming aggregation to run in ``update`` mode (each batch emits the keys
    it changed)."""
    return values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("n_v"),
        F.sum(F.col(value).cast("bigint")).alias("sum_v"),
        F.min(value).alias("min_v"), F.max(value).alias("max_v"))


class LatestPerKey:
    """``foreachBatch`` writer of an update-mode stream: each batch's rows go
    under ``folder/batch_id=N`` (a replay overwrites them); :meth:`read`
    gives every key's latest row."""

    def __init__(self, folder: str, key: str = "key"):
        self.folder = folder.rstrip("/")
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self, spark) -> DataFrame:
        rows = spark.read.parquet(self.folder)
        cols = [c for c in rows.columns if c not in (self.key, "batch_id")]
        latest = F.max_by(F.struct(*cols), F.col("batch_id"))
        return (rows.groupBy(self.key).agg(latest.alias("_l"))
                .select(self.key, *[F.col(f"_l.{c}").alias(c) for c in cols]))
