"""Replays, replaced files, expiry and reports on small made-up rows."""

from __future__ import annotations

import os

import pytest

from logmend.operators import reconcile
from logmend.plans import files, pairing, tables, user
from logmend.sources import logfiles, targets
from logmend.streaming.pairing import pair_stream
from logmend.streaming.producer import TopicPublisher
from tests.helpers import table


def test_replayed_batch_is_left_alone_and_late_batches_stay_readable(spark, tmp_path):
    from logmend.sources.topic import arrival_order
    publisher = TopicPublisher(str(tmp_path / "topic"), partitions=2)
    lines = spark.createDataFrame([(i, f"고객,{i % 5},x,name{i}") for i in range(40)], "seq long, line string")
    for batch in (0, 1, 2):
        publisher(lines, batch)
    os.rename(tmp_path / "topic/offsets/before=3", tmp_path / "topic/offsets/before=300")
    publisher(lines, 300)
    before = sorted(str(p) for p in (tmp_path / "topic/records").rglob("*.parquet"))
    publisher(lines, 300)
    assert sorted(str(p) for p in (tmp_path / "topic/records").rglob("*.parquet")) == before
    rows = publisher.read_records(spark).select("partition", "offset", arrival_order().alias("at")).collect()
    for p in {r.partition for r in rows}:
        own = sorted(r.offset for r in rows if r.partition == p)
        assert own == list(range(len(own)))
    assert len({r["at"] for r in rows}) == 160


def test_longer_replacement_with_the_same_first_line_is_read_from_its_start(tmp_path):
    reader = logfiles.GrowingLogStreamReader({"path": str(tmp_path)})
    log = tmp_path / "a.log"
    log.write_bytes(b"header\none\ntwo\n")
    first = reader.latestOffset()
    log.write_bytes(b"header\none\ntwo\nthree\n")
    grown = reader.latestOffset()
    log.write_bytes(b"header\nfour\nfive\nsix\nseven\n")
    replaced = reader.latestOffset()

    def lines(start, end):
        return [x for p in reader.partitions(start, end) for _, _, x in reader.read(p)]

    assert lines(grown, replaced) == ["header", "four", "five", "six", "seven"]
    log.write_bytes(b"header\none\ntwo\nthree\n")
    assert lines(first, grown) == ["three"]
    assert lines(grown, grown) == []


def test_failed_load_is_retried_five_times():
    calls = []

    def fail():
        calls.append(1)
        raise OSError("made up")

    with pytest.raises(OSError):
        targets.with_retries(fail, backoff_s=0)
    assert len(calls) == 6


def test_names_match_by_simple_lower_case(spark):
    manifest = spark.createDataFrame([("m", 1, "İx"), ("m", 2, "AΣ")], "mirror string, line_no long, name string")
    listing = spark.createDataFrame([("m", "ix-1.whl"), ("m", "aσ-2.whl")], "mirror string, file_name string")
    assert {r.line_no: r.status for r in reconcile.reconcile_manifest(manifest, listing).collect()} == {1: "ok", 2: "ok"}


def test_gap_counts_from_the_first_arrival_of_the_waiting_half(spark, tmp_path):
    master, detail = "고객,1,x,Kim", "고객상세,1,x,M,VIP"
    log = spark.createDataFrame([(i, "f", i, t) for i, t in [(1, master), (5, master), (9, detail)]],
                                "seq long, file_name string, byte_offset long, line string")
    log.write.parquet(str(tmp_path / "app_log.parquet"))
    row = pairing.pair_arrival_gap(spark, str(tmp_path)).first()
    assert (row.route, row.pairs, row.min_gap, row.max_gap) == (1, 1, 8, 8)


def test_default_question_sums_latest_balances(spark, sf0001):
    got = tables.sql_over_entities(spark, sf0001).toPandas()
    balances = tables.account_latest_balance(spark, sf0001).toPandas()
    accounts = spark.table("accounts").toPandas()
    known = accounts[accounts.cust_no.isin(set(got.cust_no))].merge(balances, on="acct_no")
    column = next(c for c in balances.columns if "bal" in c)
    assert got.sum_balance.sum() == known[column].astype(float).sum()
    assert got.n_accounts.sum() == accounts.cust_no.isin(set(got.cust_no)).sum()


def test_stream_half_expires(spark, tmp_path):
    from logmend.streaming import jobs
    jobs.use_rocksdb(spark)
    schema = "route int, key string, seq long, line string, standalone boolean"
    source, sink = str(tmp_path / "in"), str(tmp_path / "out-")

    def run(seq, line, ttl_ms):
        spark.createDataFrame([(1, "1", seq, line, False)], schema).coalesce(1).write.mode("append").parquet(source)
        (pair_stream(spark.readStream.schema(schema).parquet(source), ttl_ms).writeStream.format("parquet")
         .option("path", f"{sink}{ttl_ms}").option("checkpointLocation", str(tmp_path / f"state{ttl_ms}"))
         .trigger(once=True).start().awaitTermination(60))

    run(1, "고객,1,x,Kim", 1)
    run(2, "고객상세,1,x,M,VIP", 1)
    assert spark.read.schema("seq long").parquet(f"{sink}1").count() == 0
    run(3, "고객,1,x,Lee", 3_600_000)
    assert spark.read.schema("seq long").parquet(f"{sink}3600000").count() == 1


def test_caller_functions_and_their_defaults(spark, sf0001):
    log, values = table(sf0001, "app_log"), table(sf0001, "timed_values")
    lines = [x.removesuffix("\r") for x in log.line]
    fields = user.user_flat_map(spark, sf0001)
    assert fields.count() == sum(len(x.split(",")) for x in lines)
    want = values.dropna(subset=["v"]).groupby("key").v.sum().astype(int).to_dict()
    assert {r.key: r.folded for r in user.user_reduce(spark, sf0001).collect()} == want
    assert {r.key: r.folded for r in user.user_reduce(spark, sf0001, lambda a, b: a + b).collect()} == want
    mapped = user.user_map_filter(spark, sf0001)
    tags = ("거래내역", "상세거래내역")
    assert mapped.count() == sum(x.split(",")[0] in tags and len(x.rstrip(",").split(",")) >= 3 for x in lines)


def test_files_round_trip(spark, sf0001):
    from logmend.operators import routing
    from logmend.plans.parsing import parsed_log
    back = files.file_roundtrip(spark, sf0001)
    want = routing.keyed_lines(parsed_log(spark, sf0001)).select(*back.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
