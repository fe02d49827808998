"""Loads of the topic into tables against the sequential model, and the order
in which rows for one table key count."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from logmend.operators import entities, loading
from logmend.plans import tables, topic
from logmend.sources.targets import ParquetTables, RankedTables
from pyspark.sql import functions as F
from tests import model
from tests.helpers import assert_tables, prior_tables, wire_records

RECORDS = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_tables_after_the_topic(spark, data_dir):
    emitted, _ = model.consume(wire_records(data_dir))
    assert_tables(topic.consume_topic_to_tables(spark, data_dir), model.final_tables(emitted, prior_tables(data_dir)))


def test_recovered_rows(spark, data_dir):
    records, priors = wire_records(data_dir), prior_tables(data_dir)
    loaded = model.final_tables(model.consume(records)[0], priors)
    more, _ = model.consume(records, order=("timestamp", "partition", "offset"), lenient=True)
    complete = model.final_tables(more, loaded)
    want = {name: rows[len(loaded[name]):] for name, rows in complete.items()}
    assert any(want.values())
    store = topic.consumed_tables(spark, data_dir)
    source = topic.wire_records(spark, data_dir)
    assert_tables(topic.recover(source, store), want)
    assert_tables(tables.combined_tables(store), complete)
    assert topic.recover(source, store).count() == 0


def record(partition, offset, second, key, line, encoding="utf-8"):
    """A made-up topic record."""
    return partition, offset, datetime(2026, 3, 1, 0, 0, second), key and key.encode(), line.encode(encoding)


def test_one_customer_under_two_record_keys(spark, tmp_path):
    rows = [record(0, 1, 30, "a", "고객,7,x,late"), record(0, 2, 40, "a", "고객상세,7,x,M,1"),
            record(3, 1, 10, "b", "고객,7,x,early"), record(3, 2, 20, "b", "고객상세,7,x,F,2")]
    store = ParquetTables(spark, str(tmp_path))
    for t in entities.TARGETS:
        store.create(t, spark.createDataFrame([], t.ddl))
    tables.backfill(topic.parsed_records(spark.createDataFrame(rows, RECORDS)), store, rank="rank")
    assert [r.cust_nm for r in store.read(entities.CUSTOMER).collect()] == ["early"]


def test_keyless_and_older_records_are_recovered(spark, tmp_path):
    rows = [record(0, 1, 2, None, "고객상세,8,x,M,1"), record(1, 1, 1, "8", "고객,8,x,김철수", "euc_kr"),
            record(2, 9, 5, "wrong", "계좌,9,x,8,입출금\r")]
    store = ParquetTables(spark, str(tmp_path))
    for t in entities.TARGETS:
        store.create(t, spark.createDataFrame([], t.ddl))
    found = topic.recover(spark.createDataFrame(rows, RECORDS), store).collect()
    assert {(r.target, r.cust_no, r.cust_nm, r.acct_no) for r in found} == {("customer", "8", "김철수", None), ("account", "8", None, "9")}


@pytest.mark.parametrize("buckets", [None, 4])
def test_earlier_row_that_comes_later_counts(spark, tmp_path, buckets):
    store = RankedTables(spark, str(tmp_path), buckets)
    store.create(entities.CUSTOMER, spark.createDataFrame([("1", "prior", "", "", "")], entities.CUSTOMER.ddl))

    def load(*rows):
        frame = spark.createDataFrame([(at, no, name, "", "", "") for at, no, name in rows], f"at long, {entities.CUSTOMER.ddl}")
        store.load(entities.CUSTOMER, frame.withColumn("rank", loading.rank(loading.TOPIC, F.lit(0), "at")))
        return {r.cust_no: r.cust_nm for r in store.read(entities.CUSTOMER).collect()}

    assert load((5, "1", "x"), (5, "2", "five"), (6, "2", "six")) == {"1": "prior", "2": "five"}
    assert load((3, "2", "three"), (7, "3", "seven")) == {"1": "prior", "2": "three", "3": "seven"}
    # A repeated batch changes nothing.
    assert load((5, "2", "five"), (6, "2", "six")) == {"1": "prior", "2": "three", "3": "seven"}
