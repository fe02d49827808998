"""Streams hold many keys in one group, so that a micro-batch of many keys stays cheap."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd

from logmend.streaming import consumer, groups, jobs, pairing, roles
from tests import model
from tests.test_busy_keys import Value, frames

KEYS = 2000
START = datetime(2026, 3, 1)
RECORDS = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
ONCE = {"availableNow": True}


def run(steps, path, name):
    (steps.writeStream.format("parquet").option("path", str(path / f"{name}-out"))
     .option("checkpointLocation", str(path / name)).trigger(**ONCE).start().awaitTermination())


def state_rows(spark, path, name, variable):
    return spark.read.format("statestore").option("stateVarName", variable).load(str(path / name)).count()


def records(spark, tag, first_offset):
    """Made-up topic records, one per key."""
    return spark.createDataFrame(
        [(0, first_offset + i, START + timedelta(seconds=first_offset // KEYS), str(i).encode(), f"{tag},{i},x,y,z".encode())
         for i in range(KEYS)], RECORDS)


def test_a_group_pairs_each_key_by_itself():
    random.seed(1)
    # Made-up halves of eight accounts, with repeats.
    lines = [random.choice(("계좌,{},x,9,세이프박스", "계좌,{},x,9,입출금", "연결계좌,{},x,2", "연결계좌,{},x,3")).format(random.randrange(8))
             for _ in range(400)]
    rows = pd.DataFrame({"route": 2, "key": [x.split(",")[1] for x in lines], "seq": range(400), "at": range(400), "line": lines,
                         "reason": None, "standalone": [model.standalone(model.split_fields(x)) for x in lines]})
    p = groups.KeyGroupProcessor()
    p.pending = Value()
    found = []
    for part in (rows[:170], rows[170:]):
        for f in p.handleInputRows((0,), frames(part, 30), None):
            found += f[["route", "key", "seq", "master_line", "detail_line"]].itertuples(index=False, name=None)
    want, pending, _ = model.pair(enumerate(lines))
    assert sorted(found) == sorted(want)
    assert {(r, k): (s, x) for r, k, s, x in p.pending.value[0]} == pending


def test_pairing_keeps_many_keys_in_few_groups(spark, tmp_path):
    jobs.use_rocksdb(spark)
    schema = "route int, key string, seq long, line string, standalone boolean"
    for i, tag in enumerate(("고객", "고객상세")):
        spark.createDataFrame([(1, str(k), i * KEYS + k, f"{tag},{k}", False) for k in range(KEYS)], schema) \
            .write.parquet(str(tmp_path / f"in/{i}"))
        run(pairing.pair_stream(jobs.read_folder_stream(spark, str(tmp_path / "in"), schema)), tmp_path, "pairs")
        assert state_rows(spark, tmp_path, "pairs", "pending") == (0 if i else groups.KEY_GROUPS)
    assert spark.read.parquet(str(tmp_path / "pairs-out")).where("master_line = concat('고객,', key)").count() == KEYS


def test_consumer_hands_on_all_halves_of_few_groups(spark, tmp_path):
    jobs.use_rocksdb(spark)
    pending = None
    for i, tag in enumerate(("고객", "고객상세")):
        records(spark, tag, i * KEYS).write.parquet(str(tmp_path / f"in-{i}/0"))
        steps = consumer.consumer_steps(jobs.read_folder_stream(spark, str(tmp_path / f"in-{i}"), RECORDS), pending=pending)
        run(steps, tmp_path, f"job-{i}")
        assert state_rows(spark, tmp_path, f"job-{i}", "pending") == (0 if i else groups.KEY_GROUPS)
        pending = consumer.pending_lines(spark, str(tmp_path / f"job-{i}"))
        assert pending.count() == (0 if i else KEYS)
    assert spark.read.parquet(str(tmp_path / "job-1-out")).where("master_line is not null and reason is null").count() == KEYS


def test_role_join_keeps_many_keys_in_few_groups(spark, tmp_path):
    for i, tag in enumerate(("고객", "고객상세")):
        records(spark, tag, i * KEYS).write.parquet(str(tmp_path / f"in/{i}"))
        stream = jobs.read_folder_stream(spark, str(tmp_path / "in"), RECORDS)
        roles.start_role_join(stream, str(tmp_path / "out"), str(tmp_path / "roles"), ONCE).awaitTermination()
        assert state_rows(spark, tmp_path, "roles", "open") == groups.KEY_GROUPS
