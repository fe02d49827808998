"""Loading the tables from a topic, or from growing log files, as one streaming query.

records -> decode -> parse -> keyed pairing state -> ``foreachBatch`` load.

Lines rejected before pairing travel through the stateful operator untouched
(grouped by their own record position, so they never meet real state) and
reach the batch writer with their reason; NULL records are rejected the same
way.  One query therefore reads the topic once.  Each micro-batch writes its
side tables under its batch id (a replay overwrites them) and loads the three
targets insert-if-absent (a replay finds its rows present and adds none), so
a batch that ran but was not recorded as done can simply run again.  Rows carry
their rank, so tables that keep it end the same wherever batches are cut.

The pairing can start from halves that another job left pending: those of a
batch load of the log, or the savepoint of an earlier stream.  A savepoint is a
plain table read from the stopped query's state; the new query may use another
number of partitions, which a checkpoint fixes for good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logmend.functions import fields as fl
from logmend.operators import entities, loading, routing
from logmend.session import together
from logmend.sources import topic as tp
from logmend.sources.targets import ParquetTables, TableStore
from logmend.streaming.groups import KEY_GROUPS, STEP_SCHEMA, pair_in_groups, step
from logmend.streaming.ordering import in_order
from logmend.streaming.pairing import PENDING_SCHEMA


class PairOrRejectProcessor(StatefulProcessor):
    """Pairs the lines of one ``(route, key)`` in the order of the columns
    ``order``; rows that carry a reason are passed through as rejects without
    touching the state.  For streams with a time-to-live, which Spark counts for each
    state by itself; others hold the keys in groups."""

    def __init__(self, ttl_ms: int | None = None, order: Sequence[str] = ("seq",)):
        self.ttl_ms = ttl_ms
        self.order = list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getValueState("pending", PENDING_SCHEMA, self.ttl_ms)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.pending.update((int(initialState["seq"].iloc[0]), initialState["line"].iloc[0]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        paired, pending = False, None
        for batch in in_order(rows, self.order):
            rejects = batch[batch["reason"].notna()]
            good = batch[batch["reason"].isna()]
            out = [(None, None, int(s), None, None, None, line, reason)
                   for s, line, reason in zip(rejects["seq"], rejects["line"], rejects["reason"])]
            if len(good):
                if not paired and self.pending.exists():
                    pending = self.pending.get()
                paired = True
                emitted, pending = step(int(key[0]), key[1], pending,
                                        zip(good["seq"], good["line"], good["standalone"]))
                at = dict(zip(good["seq"], good["at"]))
                out += [(r, k, s, int(at[s]), m, d, None, None) for r, k, s, m, d in emitted]
            if out:
                yield pd.DataFrame(out, columns=STEP_SCHEMA.fieldNames())
        if paired and pending is None:
            self.pending.clear()
        elif paired:
            self.pending.update(pending)

    def close(self) -> None:
        pass


def consumer_steps(records: DataFrame, ttl_ms: int | None = None, pending: DataFrame | None = None,
                   order: Sequence[str] = ("seq",), key_groups: int = KEY_GROUPS) -> DataFrame:
    """Pairing steps of a stream of topic records (Kafka's columns): pairs
    and ordinary accounts (``reason`` NULL) and rejected records or lines.

    ``seq`` is a record's partition and offset, ``at`` its timestamp in
    microseconds.  ``pending`` (``route, key, seq, line``, one row per key) holds
    halves that wait when the stream begins; a query that goes on from its
    checkpoint takes no more from it."""
    with_seq = records.withColumn("seq", tp.arrival_order()).withColumn("at", F.unix_micros("timestamp"))
    null_reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
                   .when(F.col("value").isNull(), F.lit("null_value")))
    decoded = with_seq.select(
        "seq", "at", null_reason.alias("_null"),
        tp.decode_utf8("key").alias("_wire_key"),
        fl.strip_cr(tp.decode_utf8("value")).alias("line"))
    parsed = routing.parse_lines(decoded.withColumn("line", F.coalesce("line", F.lit(""))))
    return _paired(parsed, "_wire_key", F.coalesce("_null", "reject_reason"), ttl_ms, pending, order, key_groups)


def log_steps(lines: DataFrame, key_groups: int = KEY_GROUPS) -> DataFrame:
    """Pairing steps, as :func:`consumer_steps` gives them, of a stream of the lines
    of growing log files; ``seq`` is a line's arrival within its micro-batch."""
    parsed = routing.parse_lines(lines.select(
        F.col("arrival").alias("seq"), F.lit(0).cast("long").alias("at"), "line"))
    return _paired(parsed, "key", F.col("reject_reason"), key_groups=key_groups)


def _paired(parsed: DataFrame, key: str, reason: Column, ttl_ms: int | None = None,
            pending: DataFrame | None = None, order: Sequence[str] = ("seq",),
            key_groups: int = KEY_GROUPS) -> DataFrame:
    """Run parsed lines through the pairing state of their route and ``key``."""
    rejected = reason.isNotNull()
    keyed = parsed.select(
        # Rejected rows are grouped by their own position: no state, no hot group.
        F.when(rejected, F.lit(0)).otherwise(F.col("route")).alias("route"),
        F.when(rejected, F.concat(F.lit("#"), F.col("seq").cast("string")))
        .otherwise(F.col(key)).alias("key"),
        "seq", "at", "line", "standalone", reason.alias("reason"))
    if ttl_ms is None:
        return pair_in_groups(keyed, order, pending, key_groups)
    waiting = None if pending is None else pending.select(
        F.col("route").cast("int").alias("route"), "key", "seq", "line").groupBy("route", "key")
    return keyed.groupBy("route", "key").transformWithStateInPandas(
        statefulProcessor=PairOrRejectProcessor(ttl_ms, order), outputStructType=STEP_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime", initialState=waiting)


def pending_lines(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``route, key, seq, line``: the halves that wait in a stopped query's state."""
    state = spark.read.format("statestore").option("stateVarName", "pending").load(checkpoint)
    return state.select(F.inline("value.lines"))


class TableLoader:
    """``foreachBatch`` writer of the consumer: side tables per batch and the
    three targets insert-if-absent."""

    def __init__(self, store: TableStore, side: ParquetTables):
        self.store = store
        self.side = side

    def rank(self, batch_id: int) -> Column:
        """Rank of the batch's rows among all loads, from the record that completed each."""
        return loading.rank(loading.TOPIC, "seq", "at")

    def write_side(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.side.path(name)}/batch_id={batch_id}")

    def __call__(self, steps: DataFrame, batch_id: int) -> None:
        # Rejected lines stay beside the pairs, so the pairing runs once and one table is held.
        projected = entities.project(
            steps.select("route", "key", "seq", "master_line", "detail_line", self.rank(batch_id).alias("rank"),
                         "line", F.col("reason").alias("line_reason")),
            keep=["rank", "line", "line_reason"]).persist()
        try:
            self.write_side("rejected_lines", projected.where(F.col("line_reason").isNotNull())
                            .select("seq", "line", F.col("line_reason").alias("reason")), batch_id)
            pairs = projected.where(F.col("line_reason").isNull())
            together(steps.sparkSession,
                     partial(self.write_side, "rejected_pairs", entities.rejected_pairs(pairs), batch_id),
                     *[partial(self.store.load, t, entities.rows_of(pairs, t, "rank"), "rank")
                       for t in entities.TARGETS])
        finally:
            projected.unpersist()


class LogLoader(TableLoader):
    """The same for log lines, which arrive in the order that counts: by micro-batch,
    then by their place in it."""

    def rank(self, batch_id: int) -> Column:
        return loading.rank(loading.LOG, "seq", F.lit(batch_id))


def start_log_loading(lines: DataFrame, loader: LogLoader, checkpoint: str, trigger: dict | None = None):
    """Start loading a stream of growing log files (by default polled every 1.5 s)
    into the tables of ``loader``; returns the query.  File positions and pending
    halves are kept under ``checkpoint``."""
    return (log_steps(lines).writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1.5 seconds"})).start())


def start_consumer(spark: SparkSession, records: DataFrame, store: TableStore, side: ParquetTables,
                   checkpoint: str, trigger: dict | None = None, loader: TableLoader | None = None,
                   ttl_ms: int | None = None, pending: DataFrame | None = None):
    """Start the consumer on a stream of topic records, with the halves ``pending``
    from before it (see :func:`consumer_steps`); returns the query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (by default every
    200 ms, the loading interval).
    """
    steps = consumer_steps(records, ttl_ms, pending)
    writer = loader or TableLoader(store, side)
    return (steps.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "200 milliseconds"}))
            .start())
