"""Masked logs, gaps in transaction numbers and corrected window sums against
plain Python."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import defaultdict

import pytest

from logmend.operators import entities
from logmend.plans import events, gaps, masking, pairing, tables
from pyspark.sql import functions as F
from tests import model
from tests.helpers import assert_same, rows_from, rows_of, table

# Made up for the test.
SECRET = b"a secret of the test"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def mask(line: str) -> str:
    line, end = (line[:-1], "\r") if line.endswith("\r") else (line, "")
    f = line.split(",")
    kinds = {"고객": {1: "customer"}, "고객상세": {1: "customer"}, "계좌": {1: "account", 3: "customer"},
             "연결계좌": {1: "account", 3: "account"}, "거래내역": {1: "account"}, "상세거래내역": {1: "account"}}.get(f[0], {1: "customer"})
    names = {"고객": 3, "상세거래내역": 4}.get(f[0], 99999 if f[0] in model.ROUTE else 2)
    for i, x in enumerate(f):
        kind = kinds.get(i, "name" if i >= names else None)
        if x and kind:
            f[i] = hmac.new(SECRET, f"{kind}:{x}".encode(), hashlib.sha256).hexdigest()[:32]
    return ",".join(f) + end


def test_masked_log(spark, data_dir, tmp_path):
    log = table(data_dir, "app_log")
    got = masking.mask_log(spark, data_dir, SECRET)
    assert {r.seq: r.line for r in got.collect()} == {int(s): mask(l) for s, l in zip(log.seq, log.line)}
    got.write.parquet(f"{tmp_path}/app_log.parquet")
    for join in (pairing.customer_join, pairing.account_join, pairing.transaction_join):
        assert rows_of(join(spark, str(tmp_path)), ["seq"]) == rows_of(join(spark, data_dir), ["seq"])


def test_missing_transactions(spark, data_dir):
    loaded, tags = defaultdict(set), defaultdict(set)
    for r in tables.final_table(spark, data_dir, entities.TRANSACTION).select("acct_no", "tx_seq").collect():
        loaded[r.acct_no].add(r.tx_seq)
    for line in table(data_dir, "app_log").line:
        f = model.split_fields(model.strip_cr(line))
        if f and f[0] in (model.TX, model.TX_D) and model.to_int32(model.get(f, 2)) is not None:
            tags[f[1], int(f[2])].add(f[0])
    known = defaultdict(set)
    for acct, numbers in loaded.items():
        known[acct] |= numbers
    for acct, n in tags:
        known[acct].add(n)
    want = []
    for acct, numbers in known.items():
        inside = sorted({min(numbers) - 1, *loaded[acct], max(numbers) + 1})
        seen = sorted(numbers - loaded[acct])
        for a, b in zip(inside, inside[1:]):
            if b - a > 1:
                own = [len(tags[acct, n]) for n in seen if a < n < b]
                want.append(dict(acct_no=acct, from_seq=a + 1, to_seq=b - 1, n_missing=b - a - 1, n_half=own.count(1), n_both=own.count(2)))
    assert want
    assert_same(rows_of(gaps.missing_transactions(spark, data_dir)), rows_from(want, list(want[0])))


def test_corrected_sums_are_complete(spark, data_dir):
    changes = events.correct_window_sums(spark, data_dir)
    published, complete = events.watermarked_window_sum(spark, data_dir), events.tumbling_sum(spark, data_dir)
    table_now = events.corrected(published, changes)
    assert_same(rows_of(table_now, complete.columns), rows_of(complete))
    late = rows_of(events.watermark_late_data(spark, data_dir).groupBy("key", F.window("ts", "5 seconds").start.alias("s")).count())
    assert_same(rows_of(changes, ["key", "window_start", "n_late"]), late)
    again = events.corrections(table_now, events.flagged_values(spark, data_dir))
    assert again.where("NOT published_sum <=> sum_v").count() == 0
