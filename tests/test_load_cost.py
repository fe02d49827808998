"""What a load does for each row and table, which decides how long large ones take."""

from __future__ import annotations

from threading import Barrier

from pyspark.sql import functions as F

from logmend.functions import casts
from logmend.operators import entities, loading
from logmend.plans import tables, topic
from logmend.sources.targets import ParquetTables, RankedTables
from logmend.streaming.consumer import TableLoader
from tests.test_topic_loads import RECORDS, record


class MeetingTables(ParquetTables):
    """Tables whose loads wait until all three have begun."""

    def __init__(self, *args):
        super().__init__(*args)
        self.begun = Barrier(len(entities.TARGETS), timeout=60)

    def load(self, target, rows, order="seq"):
        self.begun.wait()
        super().load(target, rows, order)


def meeting_tables(spark, path):
    store = MeetingTables(spark, str(path))
    for t in entities.TARGETS:
        store.create(t, spark.createDataFrame([], t.ddl))
    return store


def test_timestamp_text_is_taken_apart_once(spark):
    parsed = spark.createDataFrame([("2026-3-1 04:05:06.1234567",)], "t string").select(casts.to_timestamp_ntz("t").alias("at"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 1
    assert parsed.select(F.col("at").cast("string")).first()[0] == "2026-03-01 04:05:06.123456"


def test_backfill_loads_the_tables_at_the_same_time(spark, tmp_path):
    rows = [record(0, 1, 1, "7", "고객,7,x,a"), record(0, 2, 2, "7", "고객상세,7,x,M,1")]
    store = meeting_tables(spark, tmp_path)
    tables.backfill(topic.parsed_records(spark.createDataFrame(rows, RECORDS)), store, rank="rank")
    assert [r.cust_nm for r in store.read(entities.CUSTOMER).collect()] == ["a"]


def test_micro_batch_loads_the_tables_at_the_same_time(spark, tmp_path):
    # Made-up pairing steps: a pair, a pair without its fields and a rejected line.
    steps = spark.createDataFrame(
        [(1, "7", 2, 5, "고객,7,x,a", "고객상세,7,x,M,1", None, None), (1, "8", 3, 6, "고객,8", "고객상세,8", None, None),
         (None, None, 4, None, None, None, "bad", "no_key")],
        "route int, key string, seq long, at long, master_line string, detail_line string, line string, reason string")
    store, side = meeting_tables(spark, tmp_path / "tables"), ParquetTables(spark, str(tmp_path / "side"))
    TableLoader(store, side)(steps, 0)
    assert [r.cust_nm for r in store.read(entities.CUSTOMER).collect()] == ["a"]
    assert [tuple(r)[:3] for r in side.read_side("rejected_lines").collect()] == [(4, "bad", "no_key")]
    assert [(r.key, r.reason) for r in side.read_side("rejected_pairs").collect()] == [("8", "missing_field")]


def test_load_does_not_aggregate_the_stored_rows(spark, tmp_path):
    written = []

    class Watched(RankedTables):
        def _write(self, target, rows, mode):
            written.append(rows._jdf.queryExecution().optimizedPlan().toString())
            super()._write(target, rows, mode)

    store = Watched(spark, str(tmp_path))
    store.create(entities.CUSTOMER, spark.createDataFrame([("1", "prior", "", "", "")], entities.CUSTOMER.ddl))
    rows = spark.createDataFrame([("1", "x", "", "", ""), ("2", "y", "", "", "")], entities.CUSTOMER.ddl)
    store.load(entities.CUSTOMER, rows.withColumn("rank", loading.rank(loading.TOPIC, F.lit(0), F.lit(1))))
    assert written[-1].count("Aggregate") == 1
    assert {r.cust_no: r.cust_nm for r in store.read(entities.CUSTOMER).collect()} == {"1": "prior", "2": "y"}
