import os
import tempfile

import pytest

from logmend.functions import fields as fl
from logmend.operators import entities, pairing, routing
from logmend.plans import pairing as plans
from logmend.plans import tables
from tests import model
from tests.helpers import assert_same, rows_from, rows_of, table

TX_COLS = ["acct_no", "tx_seq", "reg_dttm", "tx_chnl", "aftr_bal", "recv_nm"]
CUST_COLS = ["cust_no", "cust_nm", "rec_nm", "sex_cd", "cust_attr"]
ACCT_COLS = ["acct_no", "cust_no", "gds_nm", "link_acct_no"]
COLS = {"customer": CUST_COLS, "account": ACCT_COLS, "transaction": TX_COLS}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def modelled(data_dir):
    t = table(data_dir, "app_log").sort_values("seq")
    rows = [(int(s), model.strip_cr(l)) for s, l in zip(t.seq, t.line)]
    out, pending, suppressed = model.pair(rows)
    projected = [(e, *model.project(e[0], e[3], e[4])) for e in out]
    priors = {}
    for name in ("customer", "account", "transaction"):
        p = table(data_dir, f"prior_{name}")
        recs = p.to_dict("records")
        if name == "transaction":
            for r in recs:
                r["tx_seq"] = int(r["tx_seq"])
                r["aftr_bal"] = int(r["aftr_bal"])
                r["reg_dttm"] = r["reg_dttm"].to_pydatetime()
        priors[name] = recs
    return dict(rows=rows, out=out, pending=pending, suppressed=suppressed,
                projected=projected, priors=priors)


def _joined(modelled, target):
    return [dict(seq=e[2], **row) for e, t, row, reason in modelled["projected"]
            if t == target and reason is None]


@pytest.mark.parametrize("target,fn", [("customer", plans.customer_join),
                                       ("account", plans.account_join),
                                       ("transaction", plans.transaction_join)])
def test_joins(spark, data_dir, modelled, target, fn):
    cols = ["seq"] + COLS[target]
    assert_same(rows_of(fn(spark, data_dir)), rows_from(_joined(modelled, target), cols))


def test_first_per_key(spark, data_dir, modelled):
    first = {}
    for r in sorted(_joined(modelled, "transaction"), key=lambda r: r["seq"]):
        first.setdefault((r["acct_no"], r["tx_seq"]), r)
    assert_same(rows_of(plans.first_per_key(spark, data_dir)),
                rows_from(first.values(), ["seq"] + TX_COLS))


def test_project_entities(spark, data_dir, modelled):
    all_cols = [c for c, _ in entities.ALL_COLUMNS]
    want = []
    for e, t, row, reason in modelled["projected"]:
        if reason is None:
            want.append(dict({c: None for c in all_cols}, seq=e[2], target=t, **row))
    assert_same(rows_of(plans.project_entities(spark, data_dir)),
                rows_from(want, ["seq", "target"] + all_cols))


def test_reject_bad_pairs(spark, data_dir, modelled):
    want = [dict(route=e[0], key=e[1], seq=e[2], master_line=e[3], detail_line=e[4], reason=reason)
            for e, t, row, reason in modelled["projected"] if reason]
    cols = ["route", "key", "seq", "master_line", "detail_line", "reason"]
    assert_same(rows_of(plans.reject_bad_pairs(spark, data_dir)), rows_from(want, cols))


def test_pending_and_repeats(spark, data_dir, modelled):
    want = [dict(route=k[0], key=k[1], seq=v[0], line=v[1]) for k, v in modelled["pending"].items()]
    assert_same(rows_of(plans.pending_lines_report(spark, data_dir)),
                rows_from(want, ["route", "key", "seq", "line"]))
    want = [dict(seq=s, route=r, key=k) for s, r, k in modelled["suppressed"]]
    assert_same(rows_of(plans.suppress_repeats(spark, data_dir)), rows_from(want, ["seq", "route", "key"]))


def test_pair_role_check(spark, data_dir, modelled):
    ok_pairs = {(fl.CUSTOMER_TAG, fl.CUSTOMER_DETAIL_TAG), (fl.ACCOUNT_TAG, fl.LINK_TAG),
                (fl.TRANSACTION_TAG, fl.TRANSACTION_DETAIL_TAG)}
    want = []
    for route, key, seq, m, d in modelled["out"]:
        if d is None:
            continue
        mt, dt = m.split(",", 1)[0], d.split(",", 1)[0]
        want.append(dict(route=route, key=key, seq=seq, master_tag=mt, detail_tag=dt,
                         roles_ok=(mt, dt) in ok_pairs))
    cols = ["route", "key", "seq", "master_tag", "detail_tag", "roles_ok"]
    assert_same(rows_of(plans.pair_role_check(spark, data_dir)), rows_from(want, cols))


def test_late_link_accounts(spark, data_dir, modelled):
    alone = {}
    for route, key, seq, m, d in modelled["out"]:
        if route == 2 and d is None:
            alone[key] = min(alone.get(key, seq), seq)
    want = []
    for (route, key), (seq, line) in modelled["pending"].items():
        if route == 2 and line.split(",", 1)[0] == fl.LINK_TAG and key in alone and alone[key] < seq:
            want.append(dict(acct_no=key, link_acct_no=model.get(model.split_fields(line), 3),
                             link_seq=seq))
    assert_same(rows_of(plans.late_link_accounts(spark, data_dir)),
                rows_from(want, ["acct_no", "link_acct_no", "link_seq"]))


def test_padded_key_mismatch(spark, data_dir, modelled):
    groups = {}
    for (route, key), (seq, line) in modelled["pending"].items():
        if route != 3:
            continue
        f = model.split_fields(line)
        s = model.get(f, 2)
        if s is None or not s.isascii() or not s.isdigit():
            continue
        groups.setdefault((f[1], int(s)), set()).add(key)
    want = [dict(acct_no=a, tx_seq=t, keys=sorted(k)) for (a, t), k in groups.items() if len(k) >= 2]
    assert_same(rows_of(plans.padded_key_mismatch(spark, data_dir)),
                rows_from(want, ["acct_no", "tx_seq", "keys"]))


def test_role_join(spark, data_dir, modelled):
    firsts = {}
    for seq, line in modelled["rows"]:
        f = model.split_fields(line)
        if model.reject_reason(f):
            continue
        route = model.ROUTE.get(f[0], 1)
        k = (route, model.derive_key(f))
        slot = firsts.setdefault(k, {})
        if f[0] == model.MASTER[route]:
            slot.setdefault("m", (seq, line))
        elif f[0] == fl.DETAIL_TAG_OF_ROUTE[route]:
            slot.setdefault("d", (seq, line))
    want = []
    for (route, key), slot in firsts.items():
        m, d = slot.get("m"), slot.get("d")
        if m and (d or (route == 2 and model.standalone(model.split_fields(m[1])))):
            want.append(dict(route=route, key=key, master_seq=m[0], master_line=m[1],
                             detail_seq=d[0] if d else None, detail_line=d[1] if d else None))
    cols = ["route", "key", "master_seq", "master_line", "detail_seq", "detail_line"]
    assert_same(rows_of(plans.role_join(spark, data_dir)), rows_from(want, cols))


@pytest.mark.parametrize("target,fn", [("customer", tables.customer_sink),
                                       ("account", tables.account_sink),
                                       ("transaction", tables.transaction_sink)])
def test_sinks(spark, data_dir, modelled, target, fn):
    want = model.final_tables(modelled["out"], modelled["priors"])[target]
    assert_same(rows_of(fn(spark, data_dir)), rows_from(want, COLS[target]))


def test_backfill_and_rerun(spark, data_dir, modelled):
    final = model.final_tables(modelled["out"], modelled["priors"])
    all_cols = [c for c, _ in entities.ALL_COLUMNS]
    want = [dict({c: None for c in all_cols}, target=t, **r) for t, rows in final.items() for r in rows]
    store = tables.seeded_store(spark, data_dir, "test_backfill")
    parsed = plans.parsed_log(spark, data_dir)
    tables.backfill(parsed, store)
    assert_same(rows_of(tables.combined_tables(store)), rows_from(want, ["target"] + all_cols))
    tables.backfill(parsed, store)
    assert_same(rows_of(tables.combined_tables(store)), rows_from(want, ["target"] + all_cols))


def test_conflicting_reloads(spark, data_dir, modelled):
    prior = {(r["acct_no"], r["tx_seq"]): r for r in modelled["priors"]["transaction"]}
    want = []
    for r in _joined(modelled, "transaction"):
        p = prior.get((r["acct_no"], r["tx_seq"]))
        if p is None:
            continue
        diff = [c for c in ("reg_dttm", "tx_chnl", "aftr_bal", "recv_nm") if p[c] != r[c]]
        if diff:
            want.append(dict(seq=r["seq"], acct_no=r["acct_no"], tx_seq=r["tx_seq"],
                             diff_columns=",".join(diff)))
    assert_same(rows_of(tables.conflicting_reloads(spark, data_dir)),
                rows_from(want, ["seq", "acct_no", "tx_seq", "diff_columns"]))


def test_reports(spark, data_dir, modelled):
    final = model.final_tables(modelled["out"], modelled["priors"])
    latest = {}
    for r in final["transaction"]:
        if r["acct_no"] not in latest or r["tx_seq"] > latest[r["acct_no"]]["tx_seq"]:
            latest[r["acct_no"]] = r
    assert_same(rows_of(tables.account_latest_balance(spark, data_dir)),
                rows_from(latest.values(), ["acct_no", "tx_seq", "reg_dttm", "aftr_bal"]))
    counts = {}
    for r in final["transaction"]:
        k = (r["reg_dttm"].date(), r["tx_chnl"])
        counts[k] = counts.get(k, 0) + 1
    want = [dict(day=k[0], tx_chnl=k[1], n=n) for k, n in counts.items()]
    assert_same(rows_of(tables.channel_daily_counts(spark, data_dir)), rows_from(want, ["day", "tx_chnl", "n"]))
    n_acc = {}
    for a in final["account"]:
        n_acc[a["cust_no"]] = n_acc.get(a["cust_no"], 0) + 1
    want = [dict(cust_no=c["cust_no"], cust_nm=c["cust_nm"], n_accounts=n_acc.get(c["cust_no"], 0))
            for c in final["customer"]]
    assert_same(rows_of(tables.customer_account_summary(spark, data_dir)),
                rows_from(want, ["cust_no", "cust_nm", "n_accounts"]))


# Named lines of the pairing cases (made-up values).
CM = "고객,C1,x,Kim,Lee"
CN = "고객,C1,x,Park,Choi"
CO = "고객,C1,x,Kim"
CP = "고객,C1,x,Kim,"
CD = "고객상세,C1,x,F,30"
CE = "고객상세,C1,x,M,40"
CF = "고객상세,C1,x,F,"
CU = "other,C1,x,u3,u4"
AS = "계좌,A1,x,C1,세이프박스"
AO = "계좌,A1,x,C1,입출금"
AL = "연결계좌,A1,x,A9"
AX = "연결계좌,C1,x,A9"
TM = "거래내역,A1,7,2023-07-01 09:00:00,ATM,5000"
TB = "거래내역,A1,7,2023-07-01 09:00:00,ATM,2147483648"
TT = "거래내역,A1,7,2023-07-01,ATM,5000"
TD = "상세거래내역,A1,7,x,Han"
TZ = "상세거래내역,A1,007,x,Han"

CASES = [
    ([CM, CD], ["C1,Kim,Lee,F,30"], []),
    ([CD, CM], ["C1,Kim,Lee,F,30"], []),
    ([CO, CD], ["C1,Kim,,F,30"], []),
    ([CD, CP], ["C1,Kim,,F,30"], []),
    ([CM, CM, CD], ["C1,Kim,Lee,F,30"], []),
    ([CM, CD, CM, CD], ["C1,Kim,Lee,F,30", "C1,Kim,Lee,F,30"], []),
    ([CM, CD, CN, CE], ["C1,Kim,Lee,F,30", "C1,Park,Choi,M,40"], []),
    ([CM, CM, CD, CD], ["C1,Kim,Lee,F,30"], [CD]),
    ([CM], [], [CM]),
    ([CM, CN], ["C1,Kim,Lee,Park,Choi"], []),
    ([CD, CE], ["C1,M,40,F,30"], []),
    ([CM, CU], ["C1,Kim,Lee,u3,u4"], []),
    ([CM, AX], [], [CM, AX]),
    ([AS], [], [AS]),
    ([AS, AL], ["A1,C1,세이프박스,A9"], []),
    ([AL, AS], ["A1,C1,세이프박스,A9"], []),
    ([AO, AO], ["A1,C1,입출금,", "A1,C1,입출금,"], []),
    ([AO, AL], ["A1,C1,입출금,"], [AL]),
    ([AL, AO], ["A1,C1,입출금,A9"], []),
    ([TM, TD], ["A1,7,2023-07-01 09:00:00,ATM,5000,Han"], []),
    ([TD, TM], ["A1,7,2023-07-01 09:00:00,ATM,5000,Han"], []),
    ([TM, TZ], [], [TM, TZ]),
    ([CM, CF], [], []),
    ([TB, TD], [], []),
    ([TT, TD], [], []),
]


def _render(row) -> str:
    vals = []
    for c in COLS[row["target"]]:
        v = row[c]
        vals.append(v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else str(v))
    return ",".join(vals)


@pytest.mark.parametrize("lines,emitted,pending", CASES)
@pytest.mark.parametrize("hot", [False, True])
def test_pairing_cases(spark, lines, emitted, pending, hot):
    log = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "seq long, line string")
    parsed = routing.parse_lines(log)
    actions = plans.pair_actions(parsed, "seq", hot_key_rows=1 if hot else None)
    projected = entities.project(pairing.emissions(actions))
    got = sorted(_render(r) for r in entities.valid_rows(projected).orderBy("seq").collect())
    assert got == sorted(emitted)
    got_pending = sorted(r.line for r in pairing.pending_at_end(actions).collect())
    assert got_pending == sorted(pending)


def test_lines_rejected_before_pairing(spark):
    # Made-up malformed lines.
    lines = ["", "고객", "거래내역,A1", "계좌,A1,x,C1"]
    log = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "seq long, line string")
    reasons = [r.reason for r in routing.rejected_lines(routing.parse_lines(log)).orderBy("seq").collect()]
    assert reasons == ["no_key", "no_key", "no_key", "no_product"]


def test_split_hot_key_matches_single_window(spark):
    # One made-up account carrying many repeated, reordered and changed halves.
    import random
    rng = random.Random(5)
    pool = [AS, AO, AL, "연결계좌,A1,x,B7", "계좌,A1,y,C2,입출금"]
    lines = [rng.choice(pool) for _ in range(3000)]
    log = spark.createDataFrame([(i * 3 + 1, x) for i, x in enumerate(lines)], "seq long, line string")
    parsed = routing.parse_lines(log)
    plain = pairing.emissions(plans.pair_actions(parsed, "seq", hot_key_rows=None))
    split = pairing.emissions(plans.pair_actions(parsed, "seq", hot_key_rows=50))
    out, _, _ = model.pair((i * 3 + 1, x) for i, x in enumerate(lines))
    assert rows_of(split) == rows_of(plain)
    assert_same(rows_of(plain), rows_from(
        [dict(route=o[0], key=o[1], seq=o[2], master_line=o[3], detail_line=o[4]) for o in out],
        ["route", "key", "seq", "master_line", "detail_line"]))


def test_strict_tags_and_fail_mode(spark, tmp_path):
    # Made-up lines: a customer pair, an unknown tag and a line without a key.
    lines = [CM, CU, CD, "고객"]
    log = spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "seq long, line string")
    strict = routing.parse_lines(log, strict_tags=True)
    reasons = {r.seq: r.reason for r in routing.rejected_lines(strict).collect()}
    assert reasons == {2: "unknown_tag", 4: "no_key"}
    emitted = pairing.emissions(plans.pair_actions(strict, "seq", hot_key_rows=None)).collect()
    assert [(r.master_line, r.detail_line) for r in emitted] == [(CM, CD)]
    from logmend.sources.targets import ParquetTables
    store = ParquetTables(spark, str(tmp_path / "t"))
    for t in entities.TARGETS:
        store.create(t, spark.createDataFrame([], t.ddl))
    with pytest.raises(tables.RejectedInput):
        tables.backfill(routing.parse_lines(log), store, fail_on_reject=True)
    assert store.read(entities.CUSTOMER).count() == 0
