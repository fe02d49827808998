"""Stream form of the pairing: keyed state holding one pending line per key.

``transformWithStateInPandas`` groups each micro-batch by buckets of ``(route,
key)``; the processor sorts a group's rows by arrival order and runs the pairing
state machine from the pending lines kept in a ``ValueState``.  The state lives in
the query's checkpoint (RocksDB when configured), so a restart resumes with
every pending half, and a replayed micro-batch starts again from the state of
the previous one.  State never expires unless ``ttl_ms`` is given; then every key is
a group of its own, since Spark counts the time-to-live for each state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from logmend.streaming.groups import KEY_GROUPS, pair_in_groups, step
from logmend.streaming.ordering import in_order

PENDING_SCHEMA = StructType([StructField("seq", LongType()), StructField("line", StringType())])

EMISSION_SCHEMA = StructType([
    StructField("route", IntegerType()), StructField("key", StringType()),
    StructField("seq", LongType()), StructField("master_line", StringType()),
    StructField("detail_line", StringType()),
])


class PairingProcessor(StatefulProcessor):
    """Pairs master and detail lines of one ``(route, key)``."""

    def __init__(self, ttl_ms: int | None = None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getValueState("pending", PENDING_SCHEMA, self.ttl_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pending = self.pending.get() if self.pending.exists() else None
        for batch in in_order(rows):
            out, pending = step(int(key[0]), key[1], pending,
                                zip(batch["seq"], batch["line"], batch["standalone"]))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in EMISSION_SCHEMA.fields])
        if pending is None:
            self.pending.clear()
        else:
            self.pending.update(pending)

    def close(self) -> None:
        pass


def pair_stream(lines: DataFrame, ttl_ms: int | None = None, key_groups: int = KEY_GROUPS) -> DataFrame:
    """Emissions of a stream of pairable lines (``route, key, seq, line,
    standalone``): ``route, key, seq, master_line, detail_line``."""
    lines = lines.select("route", "key", "seq", "line", "standalone")
    if ttl_ms is None:
        steps = pair_in_groups(lines.withColumns({"at": F.lit(0).cast("long"), "reason": F.lit(None).cast("string")}),
                               key_groups=key_groups)
        return steps.select(*EMISSION_SCHEMA.fieldNames())
    grouped = lines.groupBy("route", "key")
    return grouped.transformWithStateInPandas(
        statefulProcessor=PairingProcessor(ttl_ms), outputStructType=EMISSION_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime")
