"""Every arrival sequence of up to five lines over small alphabets, each under
its own key, against the sequential model."""

import itertools

import pytest

from logmend.operators import pairing, routing
from logmend.plans import pairing as plans
from tests import model
from tests.helpers import assert_same, rows_from, rows_of

# Made-up line templates; {k} is the sequence's own key.
ACCOUNT_LINES = ["계좌,{k},x,C1,세이프박스", "계좌,{k},x,C1,입출금", "연결계좌,{k},x,A9",
                 "계좌,{k},y,C2,입출금"]
CUSTOMER_LINES = ["고객,{k},x,Kim,Lee", "고객상세,{k},x,F,30", "고객,{k},x,Park", "memo,{k},x,a,b"]


def _sequences(templates, max_len):
    for n in range(1, max_len + 1):
        yield from itertools.product(range(len(templates)), repeat=n)


@pytest.fixture(scope="module")
def log_rows():
    rows, seq = [], 0
    for name, templates in (("A", ACCOUNT_LINES), ("C", CUSTOMER_LINES)):
        for i, s in enumerate(_sequences(templates, 5)):
            key = f"{name}{i}"
            for t in s:
                seq += 7
                rows.append((seq, templates[t].format(k=key)))
    return rows


@pytest.mark.parametrize("hot", [None, 2])
def test_all_short_sequences(spark, log_rows, hot):
    log = spark.createDataFrame(log_rows, "seq long, line string").repartition(8)
    actions = plans.pair_actions(routing.parse_lines(log), "seq", hot_key_rows=hot).cache()
    out, pending, suppressed = model.pair(sorted(log_rows))
    cols = ["route", "key", "seq", "master_line", "detail_line"]
    assert_same(rows_of(pairing.emissions(actions), cols),
                rows_from([dict(zip(cols, o)) for o in out], cols))
    got_pending = {(r.route, r.key): (r.seq, r.line) for r in pairing.pending_at_end(actions).collect()}
    assert got_pending == pending
    assert sorted(tuple(r) for r in pairing.suppressed_repeats(actions).collect()) == sorted(suppressed)
    actions.unpersist()


@pytest.mark.parametrize("hot", [None, 2])
def test_partner_positions(spark, log_rows, hot):
    log = spark.createDataFrame(log_rows, "seq long, line string")
    actions = plans.pair_actions(routing.parse_lines(log), "seq", hot_key_rows=hot)
    prev = {}
    want = []
    for seq, line in sorted(log_rows):
        f = model.split_fields(line)
        k = (model.ROUTE.get(f[0], 1), model.derive_key(f))
        want.append((seq, prev.get(k)))
        prev[k] = seq
    got = sorted((r.seq, r.prev_order) for r in actions.select("seq", "prev_order").collect())
    assert got == sorted(want)


@pytest.mark.parametrize("hot", [None, 2])
def test_time_to_live(spark, hot):
    import random
    rng = random.Random(11)
    rows, seq = [], 0
    for i in range(400):
        for _ in range(rng.randint(1, 6)):
            seq += rng.choice([1, 2, 30])
            rows.append((seq, rng.choice(ACCOUNT_LINES + CUSTOMER_LINES).format(k=f"K{i % 40}")))
    ttl = 25
    out, expired, pending, last = model.pair_with_ttl(sorted(rows), ttl)
    now = max(s for s, _ in rows)
    expired += [(k[0], k[1], last[k][0], p[1], None) for k, p in pending.items()
                if now - last[k][0] > ttl]
    log = spark.createDataFrame(rows, "seq long, line string")
    lines = routing.pairable_lines(routing.parse_lines(log)).select(
        "route", "key", "seq", "line", "standalone")
    hot_keys = None
    if hot:
        from logmend.operators import skew
        hot_keys = skew.detect(lines, ["route", "key"], hot, order="seq", chunk_rows=hot)
    actions = pairing.annotate_pairs(lines, "seq", hot_keys=hot_keys, chunk_rows=hot or 1, ttl=ttl)
    cols = ["route", "key", "seq", "master_line", "detail_line"]
    assert_same(rows_of(pairing.emissions(actions), cols),
                rows_from([dict(zip(cols, o)) for o in out], cols))
    from pyspark.sql import functions as F
    got = rows_of(pairing.expired_halves(actions, "seq", ttl, F.lit(now)),
                  ["route", "key", "seq", "line", "expired_by"])
    ecols = ["route", "key", "seq", "line", "expired_by"]
    assert_same(got, rows_from([dict(zip(ecols, e)) for e in expired], ecols))
