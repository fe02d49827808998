"""Streams over a topic: the archive by route and the join of first lines."""

import os
from collections import Counter
from datetime import datetime, timedelta

from logmend.streaming import archive, jobs, roles

RECORDS = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
START = datetime(2026, 3, 1)
ONCE = {"availableNow": True}


def record(offset, second, key, value):
    """A made-up topic record."""
    at = START + timedelta(seconds=second)
    return 0, offset, at, key and key.encode(), value if value is None or isinstance(value, bytes) else value.encode()


def deliver(spark, folder, i, records):
    spark.createDataFrame(records, RECORDS).write.parquet(f"{folder}/batch-{i}")
    return jobs.read_folder_stream(spark, folder, RECORDS)


def test_archive_keeps_bytes_and_a_repeated_batch_adds_nothing(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / x) for x in ("src", "out", "ckpt"))
    batches = [[record(0, 0, "1", "고객,1,a"), record(1, 1, None, "연결계좌,2")],
               [record(2, 2, "3", None), record(3, 3, "4", b"\xff,broken"), record(4, 4, "5", "거래내역\r")]]
    for i, batch in enumerate(batches):
        archive.start_archive(deliver(spark, src, i, batch), out, ckpt, ONCE).awaitTermination()
    # As after a stop between writing the files and recording the batch.
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    archive.start_archive(jobs.read_folder_stream(spark, src, RECORDS), out, ckpt, ONCE).awaitTermination()

    rows = archive.read_archive(spark, out).collect()
    assert sorted((r.offset, r.route) for r in rows if r.route) == [(0, 1), (1, 2), (3, 1), (4, 3)]
    assert Counter((r.offset, r.key and bytes(r.key), r.value and bytes(r.value)) for r in rows) == Counter(
        (r[1], r[3], r[4]) for batch in batches for r in batch)


def test_first_lines_join_in_rounds_whatever_their_order(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / x) for x in ("src", "out", "ckpt"))
    batches = [
        [record(0, 10, "1", "고객상세,1,late master")],
        # Ten seconds out of order, but within the delay.
        [record(1, 0, "1", "고객,1,first"), record(2, 12, "1", "고객,1,second")],
        # The wait ends with second 60; the next line opens a round.
        [record(3, 60, "1", "고객상세,1,last of round"), record(4, 61, "1", "고객상세,1,new round"),
         record(5, 62, "A", "계좌,A,1,x,ordinary"), record(6, 62, "B", "계좌,B,1,x,세이프박스"),
         record(7, 63, "U", "unknown,U")],
        [record(8, 70, "1", "고객,1,new round")],
        [record(9, 1000, "end", "고객,end")]]
    for i, batch in enumerate(batches):
        stream = deliver(spark, src, i, batch)
        roles.start_role_join(stream, out, ckpt, ONCE, max_wait_s=60).awaitTermination()
    got = {(r.key, r.master_line, r.detail_line) for r in spark.read.parquet(out).collect()}
    assert got == {("1", "고객,1,first", "고객상세,1,late master"),
                   ("1", "고객,1,new round", "고객상세,1,new round"), ("A", "계좌,A,1,x,ordinary", None)}
