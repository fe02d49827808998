"""Projection of emitted pairs into typed customer, account and transaction rows.

A pair's master and detail lines are split and their fields picked by
position.  A pair whose fields fail the checks (a missing field, an invalid
integer or timestamp) becomes a reject with a reason instead of a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmend.functions import casts
from logmend.functions import fields as fl
from logmend.functions.pinning import pin


@dataclass(frozen=True)
class Target:
    """A target table: its name, columns with SQL types and unique key."""

    name: str
    route: int
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


CUSTOMER = Target(
    "customer", 1,
    (("cust_no", "string"), ("cust_nm", "string"), ("rec_nm", "string"),
     ("sex_cd", "string"), ("cust_attr", "string")),
    ("cust_no",),
)
ACCOUNT = Target(
    "account", 2,
    (("acct_no", "string"), ("cust_no", "string"), ("gds_nm", "string"),
     ("link_acct_no", "string")),
    ("acct_no",),
)
TRANSACTION = Target(
    "transaction", 3,
    (("acct_no", "string"), ("tx_seq", "int"), ("reg_dttm", "timestamp_ntz"),
     ("tx_chnl", "string"), ("aftr_bal", "int"), ("recv_nm", "string")),
    ("acct_no", "tx_seq"),
)
TARGETS = (CUSTOMER, ACCOUNT, TRANSACTION)

# Columns of the three tables side by side, in the order of a combined table.
ALL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("cust_no", "string"), ("cust_nm", "string"), ("rec_nm", "string"),
    ("sex_cd", "string"), ("cust_attr", "string"), ("acct_no", "string"),
    ("gds_nm", "string"), ("link_acct_no", "string"), ("tx_seq", "int"),
    ("reg_dttm", "timestamp_ntz"), ("tx_chnl", "string"), ("aftr_bal", "int"),
    ("recv_nm", "string"),
)


def _present(*cols: Column) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c.isNotNull()
    return out


def project(emitted: DataFrame, order: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Project emissions into the combined entity columns plus ``target``,
    ``reason`` (NULL for a valid row) and the columns ``keep`` as they are.

    ``emitted`` has ``route, key, <order>, master_line, detail_line``.
    """
    route = F.col("route")
    split = pin(emitted, {"_m": fl.split_fields("master_line"),
                          "_d": fl.split_fields("detail_line")})

    def mf(i: int) -> Column:
        return fl.field("_m", i)

    def df_(i: int) -> Column:
        return fl.field("_d", i)

    # Typed transaction values, parsed once per row.
    typed = pin(split, {"_tx_seq": F.when(route == 3, casts.to_int32(mf(2))),
                        "_bal": F.when(route == 3, casts.to_int32(mf(5))),
                        "_reg": F.when(route == 3, casts.to_timestamp_ntz(mf(3)))})
    tx_seq, aftr_bal, reg = F.col("_tx_seq"), F.col("_bal"), F.col("_reg")
    alone = F.col("detail_line").isNull()
    missing = (
        F.when(route == 1, ~_present(mf(3), df_(3), df_(4)))
        .when(route == 2, F.when(alone, ~_present(mf(3), mf(4)))
              .otherwise(~_present(mf(3), mf(4), df_(3))))
        .otherwise(~_present(mf(2), mf(3), mf(4), mf(5), df_(4)))
    )
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when((route == 3) & (tx_seq.isNull() | aftr_bal.isNull()), F.lit("bad_integer"))
        .when((route == 3) & reg.isNull(), F.lit("bad_timestamp"))
    )

    def on(r: int, c: Column) -> Column:
        return F.when(route == r, c)

    cols = {
        "cust_no": F.when(route == 1, mf(1)).when(route == 2, mf(3)),
        "cust_nm": on(1, mf(3)),
        "rec_nm": on(1, fl.optional_field("_m", 4)),
        "sex_cd": on(1, df_(3)),
        "cust_attr": on(1, df_(4)),
        "acct_no": F.when(route == 2, mf(1)).when(route == 3, mf(1)),
        "gds_nm": on(2, mf(4)),
        "link_acct_no": on(2, F.when(alone, F.lit("")).otherwise(df_(3))),
        "tx_seq": on(3, tx_seq),
        "reg_dttm": on(3, reg),
        "tx_chnl": on(3, mf(4)),
        "aftr_bal": on(3, aftr_bal),
        "recv_nm": on(3, df_(4)),
    }
    target = (F.when(route == 1, F.lit("customer")).when(route == 2, F.lit("account"))
              .when(route == 3, F.lit("transaction")))
    out = pin(typed, {"target": target,
                      **{c: cols[c].cast(t) for c, t in ALL_COLUMNS},
                      "reason": reason})
    return out.select("route", "key", order, "master_line", "detail_line", "target",
                      *[c for c, _ in ALL_COLUMNS], "reason", *keep)


def valid_rows(projected: DataFrame) -> DataFrame:
    """Projected rows that passed their field checks."""
    return projected.where(F.col("reason").isNull())


def rejected_pairs(projected: DataFrame, order: str = "seq") -> DataFrame:
    """Projected pairs that failed their field checks, with the reason."""
    return (projected.where(F.col("reason").isNotNull())
            .select("route", "key", order, "master_line", "detail_line", "reason"))


def rows_of(projected: DataFrame, target: Target, order: str = "seq") -> DataFrame:
    """The valid rows of one target, with its own columns and ``order``."""
    return (valid_rows(projected).where(F.col("route") == target.route)
            .select(order, *target.column_names))


def widen(rows: DataFrame, target: Target) -> DataFrame:
    """Place one table's rows in the combined column layout with ``target``."""
    own = set(target.column_names)
    return rows.select(
        F.lit(target.name).alias("target"),
        *[(F.col(c) if c in own else F.lit(None)).cast(t).alias(c) for c, t in ALL_COLUMNS],
    )
