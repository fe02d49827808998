import os

import pytest

from logmend.functions import fields as fl
from logmend.plans import parsing
from tests import model
from tests.helpers import assert_same, rows_from, rows_of, table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(data_dir):
    t = table(data_dir, "app_log")
    out = []
    for seq, line in zip(t.seq, t.line):
        line = model.strip_cr(line)
        f = model.split_fields(line)
        key = model.derive_key(f)
        tag = line.split(",", 1)[0]
        out.append(dict(seq=int(seq), line=line, fields=tuple(f), tag=tag, key=key,
                        route=model.ROUTE.get(f[0] if f else None, 1),
                        reason=model.reject_reason(f)))
    return out


def test_log_scan(spark, data_dir, log):
    assert_same(rows_of(parsing.log_scan(spark, data_dir)), rows_from(log, ["seq", "line"]))


def test_split_fields(spark, data_dir, log):
    assert_same(rows_of(parsing.split_fields(spark, data_dir)), rows_from(log, ["seq", "fields"]))


def test_split_tag(spark, data_dir, log):
    assert_same(rows_of(parsing.split_tag(spark, data_dir)), rows_from(log, ["seq", "tag"]))


def test_derive_key(spark, data_dir, log):
    assert_same(rows_of(parsing.derive_key(spark, data_dir)), rows_from(log, ["seq", "key"]))


def test_classify_and_route_filter(spark, data_dir, log):
    keyed = [r for r in log if r["key"] is not None]
    cols = ["seq", "key", "line", "route"]
    assert_same(rows_of(parsing.classify_records(spark, data_dir)), rows_from(keyed, cols))
    assert_same(rows_of(parsing.route_filter(spark, data_dir)),
                rows_from([r for r in keyed if r["route"] == 3], cols))


def test_key_by(spark, data_dir, log):
    groups = {}
    for r in sorted((r for r in log if r["key"] is not None), key=lambda r: r["seq"]):
        groups.setdefault((r["route"], r["key"]), []).append(r["line"])
    want = [dict(route=k[0], key=k[1], n=len(v), lines=v) for k, v in groups.items()]
    assert_same(rows_of(parsing.key_by(spark, data_dir)),
                rows_from(want, ["route", "key", "n", "lines"]))


def test_standalone_filter(spark, data_dir, log):
    want = [dict(seq=r["seq"], standalone=model.standalone(list(r["fields"])))
            for r in log if r["key"] is not None and r["route"] == 2]
    assert_same(rows_of(parsing.standalone_filter(spark, data_dir)),
                rows_from(want, ["seq", "standalone"]))


def test_optional_field(spark, data_dir, log):
    want = [dict(seq=r["seq"], rec_nm=model.get(r["fields"], 4) or "")
            for r in log if r["tag"] == fl.CUSTOMER_TAG]
    assert_same(rows_of(parsing.optional_field(spark, data_dir)), rows_from(want, ["seq", "rec_nm"]))


def test_casts(spark, data_dir, log):
    tx = [r for r in log if r["tag"] == fl.TRANSACTION_TAG]
    want = [dict(seq=r["seq"], tx_seq=model.to_int32(model.get(r["fields"], 2)),
                 aftr_bal=model.to_int32(model.get(r["fields"], 5))) for r in tx]
    assert_same(rows_of(parsing.cast_integers(spark, data_dir)),
                rows_from(want, ["seq", "tx_seq", "aftr_bal"]))
    want = [dict(seq=r["seq"], reg_dttm=model.to_timestamp(model.get(r["fields"], 3))) for r in tx]
    assert_same(rows_of(parsing.cast_timestamps(spark, data_dir)), rows_from(want, ["seq", "reg_dttm"]))


def test_format_records(spark, data_dir, log):
    want = [dict(seq=r["seq"], app_text=f"AppLog{{key='{r['key']}', value='{r['line']}'}}",
                 event_text=f"Event{{key='{r['key']}', value='{r['line']}', gubun='{r['route']}'}}")
            for r in log if r["key"] is not None]
    assert_same(rows_of(parsing.format_records(spark, data_dir)),
                rows_from(want, ["seq", "app_text", "event_text"]))


def test_tag_census(spark, data_dir, log):
    census = {}
    for r in log:
        c = census.setdefault(r["tag"], [0, 0])
        c[0] += 1
        c[1] += r["key"] is not None
    want = [dict(tag=t, route=model.ROUTE.get(t, 1), lines=c[0], keyed=c[1]) for t, c in census.items()]
    assert_same(rows_of(parsing.tag_census(spark, data_dir)),
                rows_from(want, ["tag", "route", "lines", "keyed"]))


def test_encode_records(spark, data_dir, log):
    want = [dict(seq=r["seq"], topic="AppEvent", key=r["key"].encode(), value=r["line"].encode())
            for r in log if r["key"] is not None]
    assert_same(rows_of(parsing.encode_records(spark, data_dir)),
                rows_from(want, ["seq", "topic", "key", "value"]))


def test_quarantine(spark, data_dir, log):
    want = [dict(seq=r["seq"], line=r["line"], reason=r["reason"]) for r in log if r["reason"]]
    assert_same(rows_of(parsing.quarantine_bad_lines(spark, data_dir)),
                rows_from(want, ["seq", "line", "reason"]))


def test_approx_keys_within_five_percent(spark, data_dir, log):
    exact = {}
    for r in log:
        if r["key"] is not None:
            exact.setdefault(r["route"], [0, set()])
            exact[r["route"]][0] += 1
            exact[r["route"]][1].add(r["key"])
    for row in parsing.approx_keys_per_route(spark, data_dir).collect():
        lines, keys = exact[row.route]
        assert row.lines == lines
        assert abs(row.est_keys - len(keys)) <= 0.05 * len(keys)


def test_split_fields_edge_cases(spark):
    # Made-up lines covering the splitting rules.
    lines = ["a,,b,,", ",,,", "", "x", ",a", "abc,\r", "a,b\r\r", " 고객,1"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [tuple(r[0]) for r in df.select(fl.split_fields("line")).collect()]
    assert got == [tuple(model.split_fields(x)) for x in lines]
