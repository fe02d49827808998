"""Joining each key's first master line with its first detail line on a stream.

A key's first line opens a round that takes in the lines of the next
``max_wait_s`` seconds; the line after that opens a new one.  A round keeps only
its first master and first detail line and ends, with its state, once the
watermark has passed it.  Lines wait in a buffer until the watermark says that
no earlier one can come, so neither disorder within ``delay`` nor the cutting of
micro-batches changes the result.  Records without a timestamp have no place in
time and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from logmend.functions import fields as fl
from logmend.operators import routing
from logmend.sources import topic as tp
from logmend.streaming.groups import KEY_GROUPS, group_of
from logmend.streaming.jobs import use_rocksdb

MAX_WAIT_S = 24 * 60 * 60

LINE = StructType([
    StructField("us", LongType()), StructField("seq", LongType()),
    StructField("route", IntegerType()), StructField("key", StringType()), StructField("line", StringType()),
    StructField("master", BooleanType()), StructField("standalone", BooleanType())])

# The first master and detail line of a round; an empty line stands for none.
ROUND = StructType([
    StructField("route", IntegerType()), StructField("key", StringType()),
    StructField("start_us", LongType()),
    StructField("master_us", LongType()), StructField("master_line", StringType()),
    StructField("standalone", BooleanType()),
    StructField("detail_us", LongType()), StructField("detail_line", StringType())])

OPEN = StructType([StructField("lines", ArrayType(LINE)), StructField("rounds", ArrayType(ROUND))])

JOINED = StructType([
    StructField("route", IntegerType()), StructField("key", StringType()),
    StructField("master_us", LongType()), StructField("master_line", StringType()),
    StructField("detail_us", LongType()), StructField("detail_line", StringType())])


class RoundProcessor(StatefulProcessor):
    """Rounds of a group of keys (see :mod:`logmend.streaming.groups`)."""

    def __init__(self, max_wait_us: int):
        self.max_wait_us = max_wait_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", OPEN)

    def _advance(self, watermark_ms: int, new: list) -> Iterator[pd.DataFrame]:
        final_us = watermark_ms * 1000
        buffered, held = self.open.get() if self.open.exists() else ((), ())
        lines = sorted([*(tuple(x) for x in buffered), *(x for x in new if x[0] >= final_us)])
        rounds = {(route, key): tuple(rest) for route, key, *rest in held}
        out = []

        def close(key: tuple) -> None:
            _, master_us, master, standalone, detail_us, detail = rounds.pop(key)
            if master and detail:
                out.append((*key, master_us, master, detail_us, detail))
            elif master and standalone:
                out.append((*key, master_us, master, None, None))

        waiting = [x for x in lines if x[0] >= final_us]
        for us, _, route, k, line, master, standalone in lines[:len(lines) - len(waiting)]:
            key = route, k
            if key in rounds and us > rounds[key][0] + self.max_wait_us:
                close(key)
            current = rounds.get(key, (us, 0, "", False, 0, ""))
            if master and not current[2]:
                current = (current[0], us, line, standalone, *current[4:])
            elif not master and not current[5]:
                current = (*current[:4], us, line)
            rounds[key] = current
        for key in [k for k, r in rounds.items() if r[0] + self.max_wait_us < final_us]:
            close(key)

        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if waiting or rounds:
            self.open.update((waiting, [(*k, *r) for k, r in rounds.items()]))
            # No round ends before the earliest line has waited its time.
            first_us = min([x[0] for x in waiting[:1]] + [r[0] for r in rounds.values()])
            self.handle.registerTimer((first_us + self.max_wait_us) // 1000 + 1)
        else:
            self.open.clear()
        if out:
            yield pd.DataFrame(out, columns=JOINED.fieldNames(), dtype=object)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [x for frame in rows for x in zip(*(frame[c].tolist() for c in LINE.fieldNames()))]
        yield from self._advance(timerValues.getCurrentWatermarkInMs(), new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(timerValues.getCurrentWatermarkInMs(), [])

    def close(self) -> None:
        pass


def first_of_each_role(records: DataFrame, max_wait_s: int = MAX_WAIT_S, delay: str = "20 seconds",
                       key_groups: int = KEY_GROUPS) -> DataFrame:
    """``route, key, master_ts, master_line, detail_ts, detail_line`` per round of a
    stream of topic records (Kafka's columns) that come up to ``delay`` late.
    Ordinary accounts need no detail line."""
    usable = records.where("key is not null and value is not null and timestamp is not null")
    decoded = usable.withWatermark("timestamp", delay).select(
        "timestamp", tp.arrival_order().alias("seq"), tp.decode_utf8("key").alias("_wire_key"),
        fl.strip_cr(tp.decode_utf8("value")).alias("line"))
    master = F.col("tag").isin(*fl.MASTER_TAG_OF_ROUTE.values())
    lines = routing.pairable_lines(routing.parse_lines(decoded)).where(F.col("tag").isin(*fl.ROUTE_OF_TAG)).select(
        "timestamp", "route", F.col("_wire_key").alias("key"), F.unix_micros("timestamp").alias("us"),
        "seq", "line", master.alias("master"), "standalone")
    joined = lines.select(group_of(key_groups), "*").groupBy("key_group").transformWithStateInPandas(
        statefulProcessor=RoundProcessor(max_wait_s * 1_000_000), outputStructType=JOINED,
        outputMode="Append", timeMode="EventTime")
    return joined.select("route", "key", F.timestamp_micros("master_us").alias("master_ts"), "master_line",
                         F.timestamp_micros("detail_us").alias("detail_ts"), "detail_line")


def start_role_join(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                    max_wait_s: int = MAX_WAIT_S):
    """Append the joined lines of a stream of topic records to the Parquet folder ``sink``."""
    use_rocksdb(records.sparkSession)
    return (first_of_each_role(records, max_wait_s).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start())
