"""Topic records: reading, decoding, encoding and publishing.

A topic is either a Kafka topic (when bootstrap servers are given and the
Kafka connector is on the classpath) or, offline, a Parquet folder of records
with the same columns as Kafka's: ``topic, partition, offset, timestamp, key,
value``.  Decoding trusts the record key, as the consumer does.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import fields as fl

DEFAULT_TOPIC = "AppEvent"

# Offsets below 2**40 per partition let (partition, offset) pack into one
# BIGINT arrival order.
OFFSET_BITS = 40


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = False,
               starting_offsets: str = "earliest", max_records: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, reading only committed
    records; a stream takes at most ``max_records`` in one micro-batch."""
    reader = spark.readStream if stream else spark.read
    if stream and max_records:
        reader = reader.option("maxOffsetsPerTrigger", max_records)
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("kafka.isolation.level", "read_committed")
            .load())


def select_topic(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records of one topic with Kafka's reader columns."""
    return (records.where(F.col("topic") == topic)
            .select("partition", "offset", "timestamp", "key", "value"))


def decode_utf8(binary: Column | str) -> Column:
    """UTF-8 bytes to text, each invalid sequence becoming U+FFFD."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(b.cast("string"))


def is_utf8(binary: Column | str) -> Column:
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.is_valid_utf8(b.cast("string"))


def wire_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be consumed: a NULL key or value."""
    reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
              .when(F.col("value").isNull(), F.lit("null_value")))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason"))


def decode_korean(binary: str) -> Column:
    """Text of UTF-8 bytes or, where they are not valid UTF-8, of EUC-KR bytes;
    what is neither becomes U+FFFD.  Only the latter leave the JVM."""
    @F.pandas_udf("string")
    def euc_kr(values: pd.Series) -> pd.Series:
        return values.map(lambda b: None if b is None else bytes(b).decode("euc_kr", "replace"))

    valid = is_utf8(binary)
    return F.when(valid, F.col(binary).cast("string")).otherwise(euc_kr(F.when(~valid, F.col(binary))))


def decode(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records with a key and value as ``partition, offset, key, line`` and the
    columns ``keep``: both decoded as UTF-8, the line without one trailing CR."""
    usable = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return usable.select("partition", "offset",
                         decode_utf8("key").alias("key"),
                         fl.strip_cr(decode_utf8("value")).alias("line"), *keep)


def arrival_order(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """``(partition, offset)`` packed into one increasing BIGINT."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    packed = p.cast("long") * F.lit(1 << OFFSET_BITS) + o
    return F.when(o < F.lit(1 << OFFSET_BITS), packed).otherwise(
        F.raise_error(F.lit("topic offset too large to order")).cast("long"))


def encode(keyed: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed lines as records with UTF-8 key and value bytes."""
    return keyed.select("seq", F.lit(topic).alias("topic"),
                        F.col("key").cast("binary").alias("key"),
                        F.col("line").cast("binary").alias("value"))


def partition_of(key: Column | str, partitions: int) -> Column:
    """Topic partition of a record: a hash of its key bytes, so that every
    record of a key lands in the same partition."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(partitions)).cast("int")


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to Kafka (at-least-once)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
