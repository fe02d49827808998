"""The log-to-topic producer as a streaming query.

Log lines (from files, or the growing-file source) are keyed and encoded;
keyless lines go to a quarantine table with their reason.  With bootstrap
servers the records are published to Kafka; otherwise to a Parquet topic
folder.  Each micro-batch writes its records under its batch id, and a replayed
batch whose records are complete is left alone, since consumers may have read
them; together with the checkpointed source offsets, a restart publishes no
line twice.  (Kafka's own
sink is at-least-once: a replay may send a batch again.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators import routing
from logmend.session import exists
from logmend.sources import topic as tp


class TopicPublisher:
    """``foreachBatch`` function publishing keyed lines of a batch of ``line``
    rows, keeping the position columns ``keep``.  ``strip_cr`` removes one
    trailing CR (sources that already did so pass False)."""

    def __init__(self, folder: str, topic: str = tp.DEFAULT_TOPIC, servers: str | None = None,
                 keep: tuple[str, ...] = ("seq",), strip_cr: bool = True, partitions: int = 6):
        self.folder = folder.rstrip("/")
        self.topic = topic
        self.servers = servers
        self.keep = keep
        self.strip_cr = strip_cr
        self.partitions = partitions

    def _next_offsets(self, spark, batch_id: int) -> DataFrame:
        """``partition, base``: where batch ``batch_id`` continues each partition."""
        return spark.read.schema("partition int, base long").parquet(f"{self.folder}/offsets/before={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records_path = f"{self.folder}/records/batch_id={batch_id}"
        if not self.servers and exists(spark, f"{records_path}/_SUCCESS"):
            return
        lines = routing.clean_lines(batch) if self.strip_cr else batch
        parsed = routing.parse_lines(lines).persist()
        try:
            (parsed.where(F.col("key").isNull())
             .select(*self.keep, "line", F.lit("no_key").alias("reason"))
             .write.mode("overwrite").parquet(f"{self.folder}/quarantine/batch_id={batch_id}"))
            keyed = parsed.where(F.col("key").isNotNull())
            records = keyed.select(*self.keep, F.lit(self.topic).alias("topic"),
                                   F.col("key").cast("binary").alias("key"),
                                   F.col("line").cast("binary").alias("value"))
            if self.servers:
                tp.write_kafka(records, self.servers, self.topic)
            else:
                # Kafka-shaped: a partition per key hash, offsets counting up
                # within a partition over all batches.
                self._write_numbered(records, batch_id)
        finally:
            parsed.unpersist()

    def _write_numbered(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch with its offsets.  Rows are numbered within ranges of
        their position and shifted by the rows of earlier ranges, so a large first
        batch is sorted by many tasks rather than one for each topic partition."""
        spark = records.sparkSession
        ranged = (records.withColumn("partition", tp.partition_of("key", self.partitions))
                  .repartitionByRange(*self.keep).withColumn("_range", F.spark_partition_id()).persist())
        try:
            counts = ranged.groupBy("partition", "_range").agg(F.count(F.lit(1)).alias("n"))
            bases = spark.range(self.partitions).select(
                F.col("id").cast("int").alias("partition"), F.lit(0).cast("long").alias("base"))
            if exists(spark, f"{self.folder}/offsets/before={batch_id}/_SUCCESS"):
                bases = self._next_offsets(spark, batch_id)
            totals = counts.groupBy("partition").agg(F.sum("n").alias("n"))
            (bases.join(totals, "partition", "left")
             .select("partition", (F.col("base") + F.coalesce("n", F.lit(0))).alias("base"))
             .coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/offsets/before={batch_id + 1}"))

            earlier = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            firsts = counts.join(bases, "partition").select(
                "partition", "_range", (F.col("base") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("_first"))
            within = Window.partitionBy("partition", "_range").orderBy(*self.keep)
            (ranged.withColumn("_n", F.row_number().over(within) - 1).join(firsts, ["partition", "_range"])
             .select(*self.keep, "topic", "key", "value", "partition", (F.col("_first") + F.col("_n")).alias("offset"),
                     F.current_timestamp().alias("timestamp"))
             .write.mode("overwrite").parquet(f"{self.folder}/records/batch_id={batch_id}"))
        finally:
            ranged.unpersist()

    def read_records(self, spark) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/records").drop("batch_id")

    @property
    def records_folder(self) -> str:
        """The Parquet topic: one sub-folder of records per batch."""
        return f"{self.folder}/records"


def start_producer(lines: DataFrame, publisher: TopicPublisher, checkpoint: str,
                   trigger: dict | None = None):
    """Start publishing a stream of log lines; polls every 1.5 s by default."""
    return (lines.writeStream.foreachBatch(publisher)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1.5 seconds"}))
            .start())
