"""Archiving a topic as Parquet files, one folder per route.

Records are kept byte for byte, so the archive can be replayed after the topic
has dropped them.  Spark's file sink logs the files of every finished batch next
to them: a batch that runs again after a stop adds nothing, and readers see only
logged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import fields as fl
from logmend.sources import topic as tp

ARCHIVE = "partition int, offset bigint, timestamp timestamp, key binary, value binary, route int"


def with_route(records: DataFrame) -> DataFrame:
    """``records`` with the ``route`` of their value's tag; NULL for a NULL value."""
    tag = fl.split_tag(fl.strip_cr(tp.decode_utf8("value")))
    return records.withColumn("route", F.when(F.col("value").isNotNull(), fl.route_of(tag)))


def start_archive(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream of topic records (Kafka's columns) to the archive in
    ``folder``; a new set of files every minute by default."""
    return (with_route(records).select("partition", "offset", "timestamp", "key", "value", "route")
            .writeStream.format("parquet").option("path", folder).partitionBy("route")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived records with their route; a filter on ``route`` reads only its folder."""
    return spark.read.schema(ARCHIVE).parquet(folder).select(
        "route", "partition", "offset", "timestamp", "key", "value")
