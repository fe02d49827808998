"""Starting the streaming jobs: sources, state store and sinks.

Stateful queries use the RocksDB state store, which keeps per-key state on
local disk with its changes checkpointed, so state larger than memory and
restarts are both handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logmend.operators import routing
from logmend.streaming.pairing import pair_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Select the RocksDB state store for queries started afterwards."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_folder_stream(spark: SparkSession, folder: str, schema: StructType | str,
                       max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the files arriving under ``folder`` (one level of
    sub-folders, as written by Spark jobs), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder.rstrip('/')}/*/*.{fmt}")


def start_pairing(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                  trigger: dict | None = None, ttl_ms: int | None = None):
    """Pair a stream of ``seq, line`` log rows (lines without trailing CR)
    and append the emissions to the Parquet folder ``sink``."""
    use_rocksdb(spark)
    parsed = routing.pairable_lines(routing.parse_lines(lines))
    emitted = pair_stream(parsed, ttl_ms)
    return (emitted.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start())
