import datetime as dt
import os

import pytest

from logmend.operators import patterns, windows
from logmend.plans import events
from tests.helpers import assert_same, rows_from, rows_of, table

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _tv(data_dir):
    t = table(data_dir, "timed_values")
    return [dict(key=k, v=None if v != v else int(v), ts=ts.to_pydatetime().replace(tzinfo=None),
                 arrival=int(a)) for k, v, ts, a in zip(t.key, t.v, t.ts, t.arrival)]


def _us(ts):
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def _from_us(us):
    return EPOCH + dt.timedelta(microseconds=us)


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def test_tumbling_sum(spark, data_dir):
    win = {}
    for r in _tv(data_dir):
        s = _us(r["ts"]) // 5_000_000 * 5_000_000
        win.setdefault((r["key"], s), []).append(r["v"])
    want = [dict(key=k, window_start=_from_us(s), window_end=_from_us(s + 5_000_000), sum_v=_sum(v))
            for (k, s), v in win.items()]
    cols = ["key", "window_start", "window_end", "sum_v"]
    assert_same(rows_of(events.tumbling_sum(spark, data_dir)), rows_from(want, cols))


def test_sliding_window(spark, data_dir):
    win = {}
    for r in _tv(data_dir):
        t = _us(r["ts"])
        last = t // 5_000_000 * 5_000_000
        for s in (last, last - 5_000_000):
            win.setdefault((r["key"], s), []).append(r["v"])
    want = [dict(key=k, window_start=_from_us(s), window_end=_from_us(s + 10_000_000),
                 n=len(v), sum_v=_sum(v)) for (k, s), v in win.items()]
    cols = ["key", "window_start", "window_end", "n", "sum_v"]
    assert_same(rows_of(events.sliding_window(spark, data_dir)), rows_from(want, cols))


def test_session_window(spark, data_dir):
    by_key = {}
    for r in _tv(data_dir):
        by_key.setdefault(r["key"], []).append(r)
    want = []
    for k, rows in by_key.items():
        rows.sort(key=lambda r: r["ts"])
        cur = None
        for r in rows:
            if cur and r["ts"] - cur["last"] <= dt.timedelta(seconds=5):
                cur["last"] = r["ts"]
                cur["vals"].append(r["v"])
            else:
                if cur:
                    want.append(cur)
                cur = dict(key=k, first=r["ts"], last=r["ts"], vals=[r["v"]])
        want.append(cur)
    want = [dict(key=c["key"], session_start=c["first"],
                 session_end=c["last"] + dt.timedelta(seconds=5), n=len(c["vals"]),
                 sum_v=_sum(c["vals"])) for c in want]
    cols = ["key", "session_start", "session_end", "n", "sum_v"]
    assert_same(rows_of(events.session_window(spark, data_dir)), rows_from(want, cols))


@pytest.mark.parametrize("bucket_s", [1, 7, 3600])
def test_session_buckets_do_not_change_sessions(spark, data_dir, bucket_s):
    vals = events.timed_values(spark, data_dir)
    want = rows_of(windows.session_sum(vals, "key", "ts", "v", 5, bucket_s=10**9))
    assert rows_of(windows.session_sum(vals, "key", "ts", "v", 5, bucket_s=bucket_s)) == want


def test_keyed_reduce(spark, data_dir):
    by_key = {}
    for r in _tv(data_dir):
        by_key.setdefault(r["key"], []).append(r["v"])
    want = []
    for k, vals in by_key.items():
        nn = [v for v in vals if v is not None]
        want.append(dict(key=k, n=len(vals), n_v=len(nn), sum_v=sum(nn) if nn else None,
                         min_v=min(nn) if nn else None, max_v=max(nn) if nn else None))
    cols = ["key", "n", "n_v", "sum_v", "min_v", "max_v"]
    assert_same(rows_of(events.keyed_reduce(spark, data_dir)), rows_from(want, cols))


def _late(data_dir):
    rows = sorted(_tv(data_dir), key=lambda r: r["arrival"])
    best = None
    out = []
    for r in rows:
        end = _us(r["ts"]) // 5_000_000 * 5_000_000 + 5_000_000
        late = best is not None and end <= best - 20_000_000
        out.append((r, late))
        t = _us(r["ts"])
        best = t if best is None else max(best, t)
    return out


def test_watermark_late_data(spark, data_dir):
    want = [r for r, late in _late(data_dir) if late]
    assert_same(rows_of(events.watermark_late_data(spark, data_dir)),
                rows_from(want, ["key", "v", "ts", "arrival"]))


def test_watermarked_window_sum(spark, data_dir):
    win = {}
    for r, late in _late(data_dir):
        if not late:
            s = _us(r["ts"]) // 5_000_000 * 5_000_000
            win.setdefault((r["key"], s), []).append(r["v"])
    want = [dict(key=k, window_start=_from_us(s), window_end=_from_us(s + 5_000_000), sum_v=_sum(v))
            for (k, s), v in win.items()]
    cols = ["key", "window_start", "window_end", "sum_v"]
    assert_same(rows_of(events.watermarked_window_sum(spark, data_dir)), rows_from(want, cols))


def _counted(data_dir):
    t = table(data_dir, "counted_values").sort_values("seq")
    by_key = {}
    for s, k, v in zip(t.seq, t.key, t.v):
        by_key.setdefault(int(k), []).append((int(s), int(v)))
    return by_key


@pytest.mark.parametrize("hot", [None, 50])
def test_count_windows(spark, data_dir, hot):
    by_key = _counted(data_dir)
    want3, want2 = [], []
    for k, rows in by_key.items():
        for i in range(0, len(rows) - 2, 3):
            g = rows[i:i + 3]
            want3.append(dict(key=k, first_seq=g[0][0], last_seq=g[2][0], sum_v=sum(v for _, v in g)))
        for i in range(0, len(rows) - 1, 2):
            g = rows[i:i + 2]
            s = g[0][1] + g[1][1]
            want2.append(dict(key=k, seq=g[1][0], avg_v=int(s / 2) if abs(s) < 2**52 else
                              (abs(s) // 2) * (1 if s >= 0 else -1)))
    vals = events.counted_values(spark, data_dir)
    got3 = windows.count_window_sum(vals, "key", "seq", "v", 3, hot_group_rows=hot)
    got2 = windows.count_window_average(vals, "key", "seq", "v", 2, hot_group_rows=hot)
    assert_same(rows_of(got3), rows_from(want3, ["key", "first_seq", "last_seq", "sum_v"]))
    assert_same(rows_of(got2), rows_from(want2, ["key", "seq", "avg_v"]))


def _logins(data_dir):
    t = table(data_dir, "login_events").drop_duplicates("event_id")
    by_user = {}
    for e, u, ty, ts in zip(t.event_id, t.user_id, t.event_type, t.ts):
        by_user.setdefault(int(u), []).append(
            (ts.to_pydatetime().replace(tzinfo=None), int(e), None if ty is None else ty))
    return by_user


@pytest.mark.parametrize("hot", [None, 20])
def test_event_patterns(spark, data_dir, hot):
    want_any, want_ff = [], []
    for u, evs in _logins(data_dir).items():
        evs.sort(key=lambda e: (e[0], e[1]))
        for a, b in zip(evs, evs[1:]):
            if a[2] == "fail" and b[0] - a[0] < dt.timedelta(seconds=2):
                row = dict(user_id=u, first_event_id=a[1], first_ts=a[0], next_event_id=b[1],
                           next_ts=b[0], next_type=b[2])
                want_any.append(row)
                if b[2] == "fail":
                    want_ff.append(row)
    evs = events.login_events(spark, data_dir)
    got = patterns.next_event_matches(evs, "user_id", "ts", "event_id", "event_type", 2.0, "fail",
                                      None, hot_group_rows=hot)
    cols = ["user_id", "first_event_id", "first_ts", "next_event_id", "next_ts"]
    got = got.selectExpr("user_id", "event_id AS first_event_id", "ts AS first_ts",
                         "next_event_id", "next_ts", "next_event_type AS next_type")
    assert_same(rows_of(got), rows_from(want_any, cols + ["next_type"]))
    assert_same(rows_of(events.event_pattern(spark, data_dir)), rows_from(want_any, cols + ["next_type"]))
    assert_same(rows_of(events.fail_then_fail_pattern(spark, data_dir)), rows_from(want_ff, cols))


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_event_time_cases(spark):
    # Made-up values at small epoch seconds.
    def ts(s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    rows = [("k", 1, ts(1), 1), ("k", 2, ts(4), 2), ("k", 4, ts(5), 3), ("k", 8, ts(27), 4),
            ("k", 16, ts(2), 5), ("k", 32, ts(6), 6), ("k", 0, ts(100), 7)]
    df = _frame(spark, rows, "key string, v int, ts timestamp_ntz, arrival long") \
        .selectExpr("key", "v", "cast(ts as timestamp) as ts", "arrival")
    flagged = windows.late_flags(df, "ts", "arrival", 20, 5)
    kept = flagged.where("not late")
    got = {(r.window_start.second if r.window_start.minute == 0 else 60 + r.window_start.second, r.sum_v)
           for r in windows.tumbling_sum(kept, "key", "ts", "v", "5 seconds").collect()}
    assert {(0, 3), (5, 36), (25, 8)} <= got
    assert [r.v for r in flagged.where("late").collect()] == [16]
    sl = _frame(spark, [("k", 1, ts(11)), ("k", 2, ts(16))], "key string, v int, ts timestamp_ntz") \
        .selectExpr("key", "v", "cast(ts as timestamp) as ts")
    got = sorted((r.window_start.second, r.sum_v) for r in
                 windows.sliding_sum(sl, "key", "ts", "v", "10 seconds", "5 seconds").collect())
    assert got == [(5, 1), (10, 3), (15, 2)]
    se = _frame(spark, [("k", 1, ts(0)), ("k", 1, ts(5)), ("k", 1, ts(11))],
                "key string, v int, ts timestamp_ntz").selectExpr("key", "v", "cast(ts as timestamp) as ts")
    got = sorted((r.session_start.second, r.session_end.second, r.n) for r in
                 windows.session_sum(se, "key", "ts", "v", 5).collect())
    assert got == [(0, 10, 2), (11, 16, 1)]
    cv = _frame(spark, [(i, 1, v) for i, v in enumerate([3, 6, -1, -2, 9])], "seq long, key long, v long")
    got = [r.avg_v for r in windows.count_window_average(cv, "key", "seq", "v").orderBy("seq").collect()]
    assert got == [4, -1]
