"""Jobs on topic records: decoding, auditing, de-duplication, publishing and
the batch form of the topic-to-tables consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import fields as fl
from logmend.operators import entities, loading, ordinal, pairing, routing
from logmend.operators.running import SUM, running
from logmend.plans import tables as table_plans
from logmend.plans.pairing import pair_actions
from logmend.plans.parsing import parsed_log
from logmend.session import work_dir, written
from logmend.sources import topic as tp
from logmend.sources.tables import read_table
from logmend.sources.targets import ParquetTables

# Partitions of a topic created by topic_sink.
TOPIC_PARTITIONS = 6


def wire_records(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """All records of ``topic`` from the earliest offset, columns unchanged."""
    return tp.select_topic(read_table(spark, data_dir, "wire_records"), topic)


def topic_source(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """Subscribe to one topic from its earliest offsets."""
    return wire_records(spark, data_dir, topic)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded to keyed lines, trusting the record key; records
    without a key or value are written to a quarantine table instead."""
    written(wire_quarantine(spark, data_dir), "quarantined-records")
    return tp.decode(wire_records(spark, data_dir))


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with a NULL key or value, with the reason."""
    return tp.wire_rejects(wire_records(spark, data_dir))


def wire_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key disagrees with the key their line implies, or whose
    value is not valid UTF-8."""
    records = wire_records(spark, data_dir).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    decoded = records.select(
        "partition", "offset",
        tp.decode_utf8("key").alias("wire_key"),
        fl.strip_cr(tp.decode_utf8("value")).alias("_line"),
        tp.is_utf8("value").alias("valid_utf8"),
    )
    audited = decoded.withColumn("implied_key", fl.derive_key(fl.split_fields("_line")))
    return (audited.where(~F.col("wire_key").eqNullSafe(F.col("implied_key")) | ~F.col("valid_utf8"))
            .select("partition", "offset", "wire_key", "implied_key", "valid_utf8"))


def topic_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key and value repeat an earlier record of the same topic
    and partition, with the first offset holding them.

    The first offset comes from a partial aggregate per (topic, partition,
    key, value); joining it back is a plain equi-join that adaptive execution
    can split if one record is repeated very often.
    """
    records = read_table(spark, data_dir, "wire_records").where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    group = ["topic", "partition", "key", "value"]
    firsts = records.groupBy(*group).agg(F.min("offset").alias("first_offset"))
    return (records.join(firsts, group)
            .where(F.col("offset") > F.col("first_offset"))
            .select("topic", "partition", "offset", "first_offset"))


def published_records(keyed: DataFrame, topic: str = tp.DEFAULT_TOPIC,
                      partitions: int = TOPIC_PARTITIONS, row_bound: int | None = None) -> DataFrame:
    """Keyed lines as they land in a topic: every record of a key in one
    partition, offsets dense and rising with ``seq`` within a partition."""
    records = tp.encode(keyed, topic).withColumn("partition", tp.partition_of("key", partitions))
    numbered = ordinal.row_numbers(records, ["partition"], "seq", out="_rn", row_bound=row_bound)
    return numbered.select("seq", "topic", "partition", (F.col("_rn") - 1).alias("offset"),
                           "key", "value")


def topic_sink(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC,
               servers: str | None = None) -> DataFrame:
    """Publish the log's keyed lines to ``topic`` and return what was written.

    With ``servers`` the records go to Kafka, which assigns the offsets;
    otherwise to a Parquet topic folder under the checkpoint folder.
    """
    keyed = routing.keyed_lines(parsed_log(spark, data_dir)).select("seq", "key", "line")
    records = published_records(keyed, topic, row_bound=read_table(spark, data_dir, "app_log").count())
    if servers:
        tp.write_kafka(records, servers, topic)
        return records
    path = work_dir(spark, "topic_sink")
    records.write.partitionBy("partition").parquet(path)
    return (spark.read.parquet(path)
            .select("seq", "topic", F.col("partition").cast("int").alias("partition"),
                    "offset", "key", "value"))


def parsed_records(records: DataFrame) -> DataFrame:
    """Decoded records parsed like log lines, keyed by their wire key, with
    the arrival order ``seq`` packed from (partition, offset) and the ``rank``
    of rows that they complete: by timestamp, then partition and offset."""
    decoded = tp.decode(records, keep=["timestamp"]).withColumn("seq", tp.arrival_order())
    rank = loading.rank(loading.TOPIC, "seq", F.unix_micros("timestamp"))
    wire_key = decoded.select("seq", "line", F.col("key").alias("_wire_key"), rank.alias("rank"))
    return routing.parse_lines(wire_key).withColumn("key", F.col("_wire_key")).drop("_wire_key")


def consumed_tables(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC) -> ParquetTables:
    """The prior tables after loading every record of ``topic``."""
    records = wire_records(spark, data_dir, topic)
    store = table_plans.seeded_store(spark, data_dir, "consume")
    store.write_side("rejected_records", tp.wire_rejects(records))
    bound = read_table(spark, data_dir, "wire_records").count()
    table_plans.backfill(parsed_records(records), store, row_bound=bound, rank="rank")
    return store


def consume_topic_to_tables(spark: SparkSession, data_dir: str,
                            topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """Batch form of the consumer: the three tables after loading every record
    of ``topic`` over the prior rows."""
    return table_plans.combined_tables(consumed_tables(spark, data_dir, topic))


def recover(records: DataFrame, store: ParquetTables) -> DataFrame:
    """Load what the consumer missed in ``records`` and return those rows.

    The consumer trusts record keys and reads values as UTF-8, so a record with
    a missing or wrong key, or in the older Korean encoding, leaves its customer,
    account or transaction out.  Here the line alone gives the key, and lines
    pair in the order of their timestamps, as the partition of a wrong key says
    nothing.  Rows already in ``store`` stay; a second run finds nothing more.
    """
    lines = records.where("value IS NOT NULL").select(
        "timestamp", "partition", "offset", fl.strip_cr(tp.decode_korean("value")).alias("line"))
    numbered = running(lines, [], ["timestamp", "partition", "offset"], {"seq": (SUM, F.lit(1))}).select("seq", "line")
    actions = pair_actions(routing.parse_lines(numbered))
    projected = written(entities.project(pairing.emissions(actions)), "recovered-pairs")
    found = []
    for t in entities.TARGETS:
        rows = loading.new_rows(store.read(t), entities.rows_of(projected, t), list(t.key))
        found.append(written(rows.select(*t.column_names), f"recovered-{t.name}"))
        store.append(t, found[-1])
    widened = [entities.widen(rows, t) for rows, t in zip(found, entities.TARGETS)]
    return widened[0].unionByName(widened[1]).unionByName(widened[2])


def recover_topic_rejects(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """The rows that a second, more lenient reading of ``topic`` adds to the
    tables its consumer left."""
    return recover(wire_records(spark, data_dir, topic), consumed_tables(spark, data_dir, topic))


# DuckDB SQL stating each job's result over the input tables.
TOPIC_SOURCE_SQL = """SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       key, value FROM wire_records WHERE topic = 'AppEvent'"""
TOPIC_DUPLICATES_SQL = """WITH r AS (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset
  FROM wire_records WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT topic, "partition", "offset", first_offset FROM r WHERE "offset" > first_offset"""
