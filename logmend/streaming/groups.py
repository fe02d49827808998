"""Pairing state of many keys held together.

A stateful operator pays for every group of a micro-batch: a call into Python, a
frame, and several exchanges with the state store.  Most keys bring one or two
lines, so with a group per key that is nearly all the time a stream takes.  Here a
group holds the keys of one hash bucket.  Its lines run through the pairing rules
in arrival order, each against the pending line of its own key, and the pending
lines of the whole group are read and written at once.

``key_groups`` weighs two costs: a large micro-batch pays for each group, a small
one for the pending lines that share a group with its own.  A checkpoint ties a
stream to it; a savepoint doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from logmend.functions import fields as fl
from logmend.streaming.ordering import in_order

KEY_GROUPS = 256

STEP_SCHEMA = StructType([
    StructField("route", IntegerType()), StructField("key", StringType()),
    StructField("seq", LongType()), StructField("at", LongType()),
    StructField("master_line", StringType()),
    StructField("detail_line", StringType()), StructField("line", StringType()),
    StructField("reason", StringType()),
])

WAITING_LINE = StructType([
    StructField("route", IntegerType()), StructField("key", StringType()),
    StructField("seq", LongType()), StructField("line", StringType())])
WAITING = StructType([StructField("lines", ArrayType(WAITING_LINE))])


def step(route: int, key: str, pending: tuple | None, rows) -> tuple[list, tuple | None]:
    """Run the pairing rules over one key's ``(seq, line, standalone)`` rows in
    arrival order, starting from ``pending`` (``(seq, line)`` or None).
    Returns the emissions ``(route, key, seq, master, detail)`` and the line
    left pending."""
    master_tag = fl.MASTER_TAG_OF_ROUTE.get(route)
    out = []
    for seq, line, standalone in rows:
        if pending is None:
            if standalone:
                out.append((route, key, int(seq), line, None))
            else:
                pending = (int(seq), line)
        elif pending[1] == line:
            continue
        else:
            p_line = pending[1]
            if p_line.split(",", 1)[0] == master_tag:
                out.append((route, key, int(seq), p_line, line))
            else:
                out.append((route, key, int(seq), line, p_line))
            pending = None
    return out, pending


class KeyGroupProcessor(StatefulProcessor):
    """Pairs the lines of a group of keys in the order of the columns ``order``; rows
    that carry a reason are passed through as rejects without touching the state."""

    def __init__(self, order: Sequence[str] = ("seq",)):
        self.order = list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getValueState("pending", WAITING)

    def _waiting(self) -> dict:
        lines = self.pending.get()[0] if self.pending.exists() else ()
        return {(route, key): (seq, line) for route, key, seq, line in lines}

    def _keep(self, waiting: dict) -> None:
        if waiting:
            self.pending.update(([(*k, *v) for k, v in waiting.items()],))
        else:
            self.pending.clear()

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        columns = (initialState[c].tolist() for c in WAITING_LINE.fieldNames())
        self._keep(self._waiting() | {(route, k): (seq, line) for route, k, seq, line in zip(*columns)})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        waiting = before = None
        for batch in in_order(rows, self.order):
            if waiting is None:
                waiting = self._waiting()
                before = dict(waiting)
            out = []
            columns = (batch[c].tolist() for c in ("route", "key", "seq", "at", "line", "standalone", "reason"))
            for route, k, seq, at, line, standalone, reason in zip(*columns):
                if isinstance(reason, str):
                    out.append((None, None, seq, None, None, None, line, reason))
                    continue
                emitted, pending = step(route, k, waiting.pop((route, k), None), ((seq, line, standalone),))
                if pending:
                    waiting[route, k] = pending
                out += [(r, k, s, at, master, detail, None, None) for r, k, s, master, detail in emitted]
            if out:
                yield pd.DataFrame(out, columns=STEP_SCHEMA.fieldNames(), dtype=object)
        if waiting != before:
            self._keep(waiting)

    def close(self) -> None:
        pass


def group_of(key_groups: int) -> Column:
    """``key_group``: the group of a row's ``route`` and ``key``."""
    return F.pmod(F.xxhash64("route", "key"), F.lit(key_groups)).cast("int").alias("key_group")


def pair_in_groups(lines: DataFrame, order: Sequence[str] = ("seq",), pending: DataFrame | None = None,
                   key_groups: int = KEY_GROUPS) -> DataFrame:
    """Pairing steps (:data:`STEP_SCHEMA`) of a stream of ``route, key, seq, at, line,
    standalone, reason``, which begins with the halves ``pending`` (``route, key, seq,
    line``)."""
    waiting = None if pending is None else pending.select(
        F.col("route").cast("int").alias("route"), "key", "seq", "line").select(
        group_of(key_groups), "*").groupBy("key_group")
    return lines.select(group_of(key_groups), "*").groupBy("key_group").transformWithStateInPandas(
        statefulProcessor=KeyGroupProcessor(order), outputStructType=STEP_SCHEMA,
        outputMode="Append", timeMode="None", initialState=waiting)
