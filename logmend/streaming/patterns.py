"""Two-step event patterns on a stream whose events arrive out of order.

A user's events are buffered in keyed state until their order is final: with
a watermark, no event older than it can still arrive, so every buffered event
before the watermark has its final neighbours.  Final events are paired with
the previous final one in (time, id) order and each match is appended once.
An event-time timer at the newest buffered event makes a quiet user's buffer
drain as soon as the watermark passes it.  Repeated deliveries of one event
are dropped within the watermark before the state sees them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

EVENT = StructType([StructField("ts_us", LongType()), StructField("event_id", LongType()),
                    StructField("event_type", StringType())])

MATCH = StructType([
    StructField("user_id", LongType()), StructField("first_event_id", LongType()),
    StructField("first_us", LongType()), StructField("next_event_id", LongType()),
    StructField("next_us", LongType()), StructField("next_type", StringType()),
])


class NextEventProcessor(StatefulProcessor):
    """Matches "an event of ``first_type`` directly followed, less than
    ``within_us`` later, by the user's next event (of ``next_type``, if
    given)"."""

    def __init__(self, first_type: str, within_us: int, next_type: str | None = None):
        self.first_type = first_type
        self.within_us = within_us
        self.next_type = next_type

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", EVENT)
        self.last = handle.getValueState("last", EVENT)

    def _drain(self, user, watermark_ms: int, new: list) -> Iterator[pd.DataFrame]:
        cutoff = watermark_ms * 1000
        # An event older than the watermark arrived later than the allowed
        # delay: its neighbours may already be final, so it cannot be placed.
        new = [e for e in new if e[0] >= cutoff]
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        events = sorted(set(buffered) | set(new), key=lambda e: (e[0], e[1]))
        final = [e for e in events if e[0] < cutoff]
        waiting = [e for e in events if e[0] >= cutoff]
        out = []
        prev = self.last.get() if self.last.exists() else None
        for e in final:
            if (prev is not None and prev[2] == self.first_type
                    and e[0] - prev[0] < self.within_us
                    and (self.next_type is None or e[2] == self.next_type)):
                out.append((user, prev[1], prev[0], e[1], e[0], e[2]))
            prev = e
        if prev is not None:
            self.last.update(prev)
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        if waiting:
            self.buffer.put(waiting)
            self.handle.registerTimer(waiting[-1][0] // 1000 + 1)
        else:
            self.buffer.clear()
        if out:
            yield pd.DataFrame(out, columns=MATCH.fieldNames())

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [(int(t), int(i), None if y is None or (isinstance(y, float) and pd.isna(y)) else y)
               for batch in rows for t, i, y in zip(batch["ts_us"], batch["event_id"], batch["event_type"])]
        yield from self._drain(int(key[0]), timerValues.getCurrentWatermarkInMs(), new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._drain(int(key[0]), timerValues.getCurrentWatermarkInMs(), [])

    def close(self) -> None:
        pass


def next_event_matches(events: DataFrame, first_type: str, within_s: float,
                       next_type: str | None = None, delay: str = "1 hour") -> DataFrame:
    """Pattern matches of a stream of ``event_id, user_id, event_type, ts``
    whose events may arrive up to ``delay`` late; the result equals the batch
    pattern over the same events when no event is later than that."""
    rows = (events.withWatermark("ts", delay)
            .dropDuplicatesWithinWatermark(["event_id"])
            .select("user_id", F.unix_micros("ts").alias("ts_us"), "event_id", "event_type", "ts"))
    proc = NextEventProcessor(first_type, int(within_s * 1_000_000), next_type)
    out = rows.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=MATCH, outputMode="Append", timeMode="EventTime")
    return out.select("user_id", "first_event_id", F.timestamp_micros("first_us").alias("first_ts"),
                      "next_event_id", F.timestamp_micros("next_us").alias("next_ts"), "next_type")
