"""The long-running jobs, started from their settings.

``producer_job`` follows growing log files and publishes each complete keyed
line to a topic; ``consumer_job`` reads the topic from the earliest offset
and loads customers, accounts and transactions insert-if-absent.
``log_loading_job`` does both in one, without a topic between.  Every
setting (paths, topic, servers, database) comes from the caller; all jobs
checkpoint under ``checkpoint`` and resume from it after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmend.operators import loading, routing
from logmend.plans.tables import backfill
from logmend.session import exists
from logmend.sources import logfiles
from logmend.sources import topic as tp
from logmend.sources.targets import JdbcTables, ParquetTables, RankedTables, TableStore
from logmend.streaming.consumer import LogLoader, start_consumer, start_log_loading
from logmend.streaming.producer import TopicPublisher, start_producer

POLL = {"processingTime": "1.5 seconds"}
LOAD_EVERY = {"processingTime": "200 milliseconds"}


def producer_job(spark: SparkSession, log_folder: str, checkpoint: str, topic: str = tp.DEFAULT_TOPIC,
                 servers: str | None = None, topic_folder: str | None = None,
                 pattern: str = "*", trigger: dict | None = None):
    """Start publishing the complete lines appended to the log files under
    ``log_folder`` (polled every 1.5 s) to ``topic`` on ``servers``, or to the
    Parquet ``topic_folder``.  Keyless lines are quarantined next to the
    topic folder (or under the checkpoint when publishing to Kafka)."""
    logfiles.register(spark)
    lines = (spark.readStream.format("growing_log").option("path", log_folder)
             .option("pattern", pattern).load())
    folder = topic_folder or f"{checkpoint.rstrip('/')}/published"
    publisher = TopicPublisher(folder, topic, servers, keep=("file_name", "byte_offset"),
                               strip_cr=False)
    return start_producer(lines, publisher, f"{checkpoint.rstrip('/')}/producer", trigger or POLL)


def table_store(spark: SparkSession, jdbc_url: str | None = None,
                jdbc_properties: dict[str, str] | None = None,
                table_folder: str | None = None, buckets: int = 256) -> TableStore:
    """The target tables: a database when ``jdbc_url`` is given, else Parquet
    folders under ``table_folder`` in ``buckets`` key-hash buckets, so each
    micro-batch checks only the buckets it touches."""
    if jdbc_url:
        return JdbcTables(spark, jdbc_url, jdbc_properties)
    if not table_folder:
        raise ValueError("give jdbc_url or table_folder")
    return RankedTables(spark, table_folder, buckets)


def consumer_job(spark: SparkSession, checkpoint: str, store: TableStore,
                 topic: str = tp.DEFAULT_TOPIC, servers: str | None = None,
                 topic_folder: str | None = None, trigger: dict | None = None,
                 max_records: int = 5_000_000, max_files: int = 200, pending: DataFrame | None = None):
    """Start loading ``topic`` (from Kafka ``servers``, or a Parquet
    ``topic_folder`` with the same columns) into ``store`` every 200 ms.
    One micro-batch takes at most ``max_records`` Kafka records or ``max_files``
    files, so that a first start works through a long topic in steps.
    Rejected records, lines and pairs go to side tables under the checkpoint.
    ``pending`` holds halves that wait when the topic begins, as
    :func:`load_log_once` leaves them."""
    from logmend.streaming import jobs
    jobs.use_rocksdb(spark)
    if servers:
        records = tp.read_kafka(spark, servers, topic, stream=True, max_records=max_records)
    elif topic_folder:
        schema = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "key binary, value binary")
        records = jobs.read_folder_stream(spark, topic_folder, schema, max_files)
        records = tp.select_topic(records, topic)
    else:
        raise ValueError("give servers or topic_folder")
    side = ParquetTables(spark, f"{checkpoint.rstrip('/')}/side")
    return start_consumer(spark, records, store, side, f"{checkpoint.rstrip('/')}/consumer",
                          trigger or LOAD_EVERY, pending=pending)


def log_loading_job(spark: SparkSession, log_folder: str, checkpoint: str, store: TableStore,
                    pattern: str = "*", trigger: dict | None = None, loader: LogLoader | None = None):
    """Start loading the complete lines appended to the log files under
    ``log_folder`` (polled every 1.5 s) into ``store``.  Rejected lines and pairs go
    to side tables under the checkpoint.  Files must be named in the order in
    which they are written."""
    from logmend.streaming import jobs
    jobs.use_rocksdb(spark)
    logfiles.register(spark)
    lines = (spark.readStream.format("growing_log").option("path", log_folder)
             .option("pattern", pattern).option("arrival", True).load())
    loader = loader or LogLoader(store, ParquetTables(spark, f"{checkpoint.rstrip('/')}/side"))
    return start_log_loading(lines, loader, f"{checkpoint.rstrip('/')}/loading", trigger or POLL)


def load_log_once(log: DataFrame, store: RankedTables, row_bound: int | None = None) -> DataFrame:
    """Load the whole ``log`` (``seq, line``) into ``store`` and return the halves
    left pending, to start a consumer of the topic that follows the log.

    A load that ended is not repeated; one that was stopped begins again, which
    adds nothing twice.  Rows from the log rank before any from the topic."""
    spark = log.sparkSession
    if not exists(spark, f"{store.path('loaded_log')}/_SUCCESS"):
        parsed = routing.parse_lines(routing.clean_lines(log)).withColumn("rank", loading.rank(loading.LOG, "seq"))
        backfill(parsed, store, row_bound=row_bound, rank="rank")
        store.write_side("loaded_log", store.read_side("pending_lines").groupBy("route").count())
    return store.read_side("pending_lines")
