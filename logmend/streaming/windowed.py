"""Watermarked event-time window sums on a stream, exact per row.

The watermark a row meets is the largest event time of all rows that arrived
before it, minus the allowed delay; a row whose window has already closed by
then is dropped (to a side output, not silently).  Spark's built-in watermark
only advances between micro-batches, so rows inside one batch would not see
each other; here each batch computes every row's own watermark with the
arrival-ordered prefix maximum of :func:`logmend.operators.windows.late_flags`,
seeded with the maximum of all earlier batches.

The state between batches is two small tables written per batch id under the
job's folder: the open windows (at most the windows younger than the delay,
per key) and the maximum event time.  A batch reads the state of the previous
batch id and overwrites its own outputs, so replaying a batch after a failure
gives the same files.  Windows close (are appended to the output) once the
watermark passes their end; :meth:`WatermarkedWindowSum.finish` closes the
rest when the input has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logmend.operators import windows

OPEN_SCHEMA = StructType([
    StructField("key", StringType()), StructField("window_start", TimestampType()),
    StructField("sum_v", LongType()), StructField("n_v", LongType()),
])
MAX_SCHEMA = StructType([StructField("max_us", LongType())])


class WatermarkedWindowSum:
    """``foreachBatch`` function summing ``v`` per ``key`` in tumbling
    windows of ``size_s`` seconds under a ``delay_s`` watermark.

    Input batches have ``key, v, ts`` and the arrival order ``arrival``.
    Outputs under ``folder``: ``windows/batch_id=N`` (closed windows),
    ``late/batch_id=N`` (dropped rows), ``state/...`` and ``max/...``.
    """

    def __init__(self, spark: SparkSession, folder: str, delay_s: int = 20, size_s: int = 5):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.delay_s = delay_s
        self.size_s = size_s
        self._own_state: set[int] = set()

    def _path(self, part: str, batch_id: int | str) -> str:
        return f"{self.folder}/{part}/batch_id={batch_id}"

    def _read(self, part: str, batch_id: int, schema: StructType) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(part, batch_id))

    def _windows(self, sums: DataFrame) -> DataFrame:
        end = sums["window_start"] + F.make_interval(secs=F.lit(self.size_s))
        return sums.select("key", "window_start", end.alias("window_end"),
                           F.when(F.col("n_v") > 0, F.col("sum_v")).alias("sum_v"))

    def _forget(self, batch_id: int) -> None:
        """Remove the open windows of a batch that can no longer be needed, if this
        object wrote them."""
        if batch_id in self._own_state:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path("state", batch_id))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._own_state.remove(batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch before is done, or this one would not run; only its state is read.
        self._forget(batch_id - 2)
        prev_max = self._read("max", batch_id - 1, MAX_SCHEMA).agg(F.max("max_us")).first()[0]
        initial = (F.lit(None).cast("timestamp") if prev_max is None
                   else F.timestamp_micros(F.lit(prev_max)))
        flagged = windows.late_flags(batch, "ts", "arrival", self.delay_s, self.size_s,
                                     initial_max=initial).persist()
        try:
            flagged.where(F.col("late")).select("key", "v", "ts", "arrival") \
                .write.mode("overwrite").parquet(self._path("late", batch_id))
            kept = flagged.where(~F.col("late"))
            start = F.window("ts", f"{self.size_s} seconds").start
            sums = (kept.groupBy("key", start.alias("window_start"))
                    .agg(F.coalesce(F.sum(F.col("v").cast("bigint")), F.lit(0)).alias("sum_v"),
                         F.count("v").alias("n_v")))
            merged = (self._read("state", batch_id - 1, OPEN_SCHEMA).unionByName(sums)
                      .groupBy("key", "window_start")
                      .agg(F.sum("sum_v").alias("sum_v"), F.sum("n_v").alias("n_v")))
            batch_max = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
            known = [m for m in (prev_max, batch_max) if m is not None]
            new_max = max(known) if known else None
            max_row = self.spark.range(1).select(F.lit(new_max).cast("long").alias("max_us"))
            watermark_us = F.lit(new_max).cast("long") - F.lit(self.delay_s * windows.MICROS)
            end_us = F.unix_micros("window_start") + F.lit(self.size_s * windows.MICROS)
            closed = F.coalesce(end_us <= watermark_us, F.lit(False))
            merged = merged.persist()
            self._windows(merged.where(closed)).write.mode("overwrite") \
                .parquet(self._path("windows", batch_id))
            merged.where(~closed).write.mode("overwrite").parquet(self._path("state", batch_id))
            self._own_state.add(batch_id)
            max_row.write.mode("overwrite").parquet(self._path("max", batch_id))
            merged.unpersist()
        finally:
            flagged.unpersist()

    def finish(self, last_batch_id: int) -> None:
        """Close every window still open after the last batch (end of input)."""
        state = self._read("state", last_batch_id, OPEN_SCHEMA)
        self._windows(state).write.mode("overwrite").parquet(self._path("windows", "final"))

    def read_windows(self) -> DataFrame:
        """All closed windows: ``key, window_start, window_end, sum_v``."""
        return (self.spark.read.parquet(f"{self.folder}/windows")
                .select("key", "window_start", "window_end", "sum_v"))

    def read_late(self) -> DataFrame:
        """All rows dropped as late."""
        return self.spark.read.parquet(f"{self.folder}/late").select("key", "v", "ts", "arrival")


def start_windowed_sum(values: DataFrame, job: WatermarkedWindowSum, checkpoint: str,
                       trigger: dict | None = None):
    """Start the window sum over a stream of ``key, v, ts, arrival``."""
    return (values.writeStream.foreachBatch(job)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start())
