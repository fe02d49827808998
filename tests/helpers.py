"""Shared helpers of the tests: reading tables with pandas and comparing
DataFrames as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None) -> Counter:
    """Multiset of rows of a Spark DataFrame."""
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_from(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def assert_same(got: Counter, want: Counter) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:3]}; "
        f"extra {sum(extra.values())}: {list(extra)[:3]}")


def wire_records(data_dir: str, topic: str = "AppEvent") -> list[dict]:
    t = table(data_dir, "wire_records")
    t = t[t.topic == topic]
    return [dict(partition=int(p), offset=int(o), timestamp=ts, key=None if k is None else bytes(k),
                 value=None if v is None else bytes(v))
            for p, o, ts, k, v in zip(t.partition, t.offset, t.timestamp, t.key, t.value)]


def prior_tables(data_dir: str) -> dict[str, list[dict]]:
    priors = {name: table(data_dir, f"prior_{name}").to_dict("records") for name in TABLE_COLUMNS}
    for r in priors["transaction"]:
        r["reg_dttm"] = r["reg_dttm"].to_pydatetime()
    return priors


TABLE_COLUMNS = {"customer": ["cust_no", "cust_nm", "rec_nm", "sex_cd", "cust_attr"],
                 "account": ["acct_no", "cust_no", "gds_nm", "link_acct_no"],
                 "transaction": ["acct_no", "tx_seq", "reg_dttm", "tx_chnl", "aftr_bal", "recv_nm"]}


def assert_tables(got, want: dict[str, list[dict]]) -> None:
    """``got``, the three tables in one frame, holds the rows ``want`` of each."""
    for name, columns in TABLE_COLUMNS.items():
        assert_same(rows_of(got.where(f"target = '{name}'"), columns), rows_from(want[name], columns))
