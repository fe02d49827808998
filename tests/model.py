"""A small sequential model of the log reading and pairing rules, used to
check the Spark operators row by row."""

from __future__ import annotations

import re

CUSTOMER, CUSTOMER_D, ACCOUNT, LINK, TX, TX_D = (
    "고객", "고객상세", "계좌", "연결계좌", "거래내역", "상세거래내역")
ROUTE = {CUSTOMER: 1, CUSTOMER_D: 1, ACCOUNT: 2, LINK: 2, TX: 3, TX_D: 3}
MASTER = {1: CUSTOMER, 2: ACCOUNT, 3: TX}


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_fields(line: str) -> list[str]:
    if line == "":
        return [""]
    f = line.split(",")
    while f and f[-1] == "":
        f.pop()
    return f


def derive_key(f: list[str]):
    if len(f) < 2:
        return None
    if f[0] in (TX, TX_D):
        return f"{f[1]}-{f[2]}" if len(f) >= 3 else None
    return f[1]


def reject_reason(f: list[str]):
    if len(f) < 2 or (f[0] in (TX, TX_D) and len(f) < 3):
        return "no_key"
    if f[0] == ACCOUNT and len(f) < 5:
        return "no_product"
    return None


def standalone(f: list[str]) -> bool:
    return len(f) > 4 and f[0] == ACCOUNT and f[4] != "세이프박스"


def to_int32(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def pair(rows):
    """rows: iterable of (seq, line) in seq order (lines without CR).

    Returns (emissions, pending, suppressed): emissions are
    (route, key, seq, master, detail); pending maps (route, key) to
    (seq, line); suppressed lists (seq, route, key).
    """
    pending = {}
    out, suppressed = [], []
    for seq, line in rows:
        f = split_fields(line)
        if reject_reason(f):
            continue
        key = derive_key(f)
        route = ROUTE.get(f[0], 1)
        k = (route, key)
        p = pending.get(k)
        if p is None:
            if route == 2 and standalone(f):
                out.append((route, key, seq, line, None))
            else:
                pending[k] = (seq, line)
        elif p[1] == line:
            suppressed.append((seq, route, key))
        else:
            del pending[k]
            if split_fields(p[1])[0] == MASTER[route]:
                out.append((route, key, seq, p[1], line))
            else:
                out.append((route, key, seq, line, p[1]))
    return out, pending, suppressed


TX_PATTERN = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?")


def to_timestamp(s):
    import datetime as dt
    if s is None:
        return None
    m = TX_PATTERN.fullmatch(s)
    if not m or not s.isascii():
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or "")[:6].ljust(6, "0")
    if h > 23 or mi > 59 or se > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, se, int(frac))
    except ValueError:
        return None


def get(f, i):
    return f[i] if i < len(f) else None


def project(route, master, detail):
    """(target, row dict, reason) of one emission."""
    m = split_fields(master)
    d = split_fields(detail) if detail is not None else None
    if route == 1:
        if None in (get(m, 3), get(d, 3), get(d, 4)):
            return "customer", None, "missing_field"
        return "customer", dict(cust_no=m[1], cust_nm=m[3], rec_nm=get(m, 4) or "",
                                sex_cd=d[3], cust_attr=d[4]), None
    if route == 2:
        need = [get(m, 3), get(m, 4)] + ([] if d is None else [get(d, 3)])
        if None in need:
            return "account", None, "missing_field"
        return "account", dict(acct_no=m[1], cust_no=m[3], gds_nm=m[4],
                               link_acct_no="" if d is None else d[3]), None
    if None in (get(m, 2), get(m, 3), get(m, 4), get(m, 5), get(d, 4)):
        return "transaction", None, "missing_field"
    tx, bal = to_int32(m[2]), to_int32(m[5])
    if tx is None or bal is None:
        return "transaction", None, "bad_integer"
    ts = to_timestamp(m[3])
    if ts is None:
        return "transaction", None, "bad_timestamp"
    return "transaction", dict(acct_no=m[1], tx_seq=tx, reg_dttm=ts, tx_chnl=m[4],
                               aftr_bal=bal, recv_nm=d[4]), None


KEYS = {"customer": ("cust_no",), "account": ("acct_no",), "transaction": ("acct_no", "tx_seq")}


def final_tables(emissions, priors):
    """Target rows after loading ``emissions`` (in seq order) over ``priors``
    (dict target -> list of row dicts)."""
    out = {t: list(rows) for t, rows in priors.items()}
    seen = {t: {tuple(r[k] for k in KEYS[t]) for r in rows} for t, rows in priors.items()}
    for route, key, seq, master, detail in sorted(emissions, key=lambda e: e[2]):
        target, row, reason = project(route, master, detail)
        if reason:
            continue
        k = tuple(row[c] for c in KEYS[target])
        if k not in seen[target]:
            seen[target].add(k)
            out[target].append(row)
    return out


def pair_with_ttl(rows, ttl):
    """The pairing rules with a time-to-live: a key's state is dropped when
    its next row arrives more than ``ttl`` after its previous row.  Returns
    (emissions, expired) where expired lists (route, key, last arrival, line,
    expired_by) for halves dropped by a gap."""
    pending, last = {}, {}
    out, expired = [], []
    for seq, line in rows:
        f = split_fields(line)
        if reject_reason(f):
            continue
        key = derive_key(f)
        route = ROUTE.get(f[0], 1)
        k = (route, key)
        if k in last and seq - last[k][0] > ttl:
            if k in pending:
                expired.append((route, key, last[k][0], pending[k][1], seq))
                del pending[k]
        p = pending.get(k)
        if p is None:
            if route == 2 and standalone(f):
                out.append((route, key, seq, line, None))
            else:
                pending[k] = (seq, line)
        elif p[1] == line:
            pass
        else:
            del pending[k]
            if split_fields(p[1])[0] == MASTER[route]:
                out.append((route, key, seq, p[1], line))
            else:
                out.append((route, key, seq, line, p[1]))
        last[k] = (seq, line)
    return out, expired, pending, last


def consume(records, pending=None, order=("partition", "offset"), lenient=False):
    """The pairing rules over topic records (dicts) in ``order``, from the halves
    ``pending``: emissions whose third part is the rank of the record behind them,
    and the halves left.  ``lenient`` derives keys from the lines and reads values
    that are not UTF-8 as EUC-KR."""
    pending, out = dict(pending or {}), []
    for r in sorted(records, key=lambda r: tuple(r[c] for c in order)):
        if r["value"] is None or (r["key"] is None and not lenient):
            continue
        try:
            line = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            line = r["value"].decode(*(("euc_kr",) if lenient else ("utf-8",)), "replace")
        line = strip_cr(line)
        f = split_fields(line)
        if reject_reason(f):
            continue
        route = ROUTE.get(f[0], 1)
        k = route, derive_key(f) if lenient else r["key"].decode("utf-8", "replace")
        rank = r["timestamp"], r["partition"], r["offset"]
        p = pending.get(k)
        if p is None and route == 2 and standalone(f):
            out.append((*k, rank, line, None))
        elif p is None:
            pending[k] = line
        elif p != line:
            del pending[k]
            out.append((*k, rank, *((p, line) if split_fields(p)[0] == MASTER[route] else (line, p))))
    return out, pending
