"""Column expressions that read the tagged, comma-separated log lines.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation and never leaves
the JVM.  Fields are read by position: quotes, backslashes and spaces carry no
meaning, which is how the producing application writes its log.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type tags (field 0) of the six entity line kinds, in the order
# customer, customer detail, account, linked account, transaction,
# transaction detail.
CUSTOMER_TAG = "고객"
CUSTOMER_DETAIL_TAG = "고객상세"
ACCOUNT_TAG = "계좌"
LINK_TAG = "연결계좌"
TRANSACTION_TAG = "거래내역"
TRANSACTION_DETAIL_TAG = "상세거래내역"

# Product name of the only account type that waits for its linked account.
SAFE_BOX_PRODUCT = "세이프박스"

# Tags whose entity key is "field 1 - field 2" rather than field 1 alone.
COMPOSITE_KEY_TAGS = (TRANSACTION_TAG, TRANSACTION_DETAIL_TAG)

# Route numbers: 1 customers (and every unknown tag), 2 accounts,
# 3 transactions.
ROUTE_OF_TAG = {
    CUSTOMER_TAG: 1,
    CUSTOMER_DETAIL_TAG: 1,
    ACCOUNT_TAG: 2,
    LINK_TAG: 2,
    TRANSACTION_TAG: 3,
    TRANSACTION_DETAIL_TAG: 3,
}
DEFAULT_ROUTE = 1

MASTER_TAG_OF_ROUTE = {1: CUSTOMER_TAG, 2: ACCOUNT_TAG, 3: TRANSACTION_TAG}
DETAIL_TAG_OF_ROUTE = {1: CUSTOMER_DETAIL_TAG, 2: LINK_TAG, 3: TRANSACTION_DETAIL_TAG}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (a CR ends a line)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma and drop trailing empty fields.

    ``'a,,b,,'`` gives ``[a, '', b]``; a line of commas only gives ``[]`` and
    an empty line gives ``['']``.  The line is expected without its trailing
    carriage return (see :func:`strip_cr`).
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(","))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL when absent."""
    return F.get(_col(fields), i)


def optional_field(fields: Column | str, i: int) -> Column:
    """Field ``i`` of a split line, ``''`` when absent."""
    return F.coalesce(field(fields, i), F.lit(""))


def split_tag(line: Column | str) -> Column:
    """The text before the first comma, or the whole line without one."""
    return F.substring_index(_col(line), ",", 1)


def derive_key(fields: Column | str) -> Column:
    """Entity key: ``f1-f2`` for the two transaction tags, else ``f1``.

    NULL when the line has fewer than two fields, or is a transaction line
    with fewer than three.  Field texts are joined unchanged, so a padded
    sequence number stays padded.
    """
    fields = _col(fields)
    n = F.size(fields)
    tag = field(fields, 0)
    is_tx = tag.isin(*COMPOSITE_KEY_TAGS)
    return (
        F.when(n < 2, F.lit(None).cast("string"))
        .when(is_tx & (n < 3), F.lit(None).cast("string"))
        .when(is_tx, F.concat(field(fields, 1), F.lit("-"), field(fields, 2)))
        .otherwise(field(fields, 1))
    )


def route_of(tag: Column | str) -> Column:
    """Route 1, 2 or 3 by exact tag text; any other tag goes to route 1."""
    tag = _col(tag)
    expr = None
    for t, r in ROUTE_OF_TAG.items():
        expr = (F.when(tag == t, F.lit(r)) if expr is None
                else expr.when(tag == t, F.lit(r)))
    return expr.otherwise(F.lit(DEFAULT_ROUTE)).cast("int")


def is_standalone(fields: Column | str) -> Column:
    """True for an account line whose product (field 4) exists and is not the
    safe box: such an account needs no link and is loaded at once."""
    fields = _col(fields)
    return F.coalesce(
        (field(fields, 0) == ACCOUNT_TAG) & (field(fields, 4) != SAFE_BOX_PRODUCT),
        F.lit(False),
    )


def reject_reason(fields: Column | str, strict_tags: bool = False) -> Column:
    """Why a line cannot take part in pairing, or NULL when it can.

    ``no_key``: fewer than two fields, or a transaction line with fewer than
    three.  ``no_product``: an account line with fewer than five fields.
    With ``strict_tags``, ``unknown_tag`` for a tag outside the six entity
    tags (by default such lines join the customer route, as the producing
    system's consumer does).
    """
    fields = _col(fields)
    n = F.size(fields)
    tag = field(fields, 0)
    reason = (
        F.when((n < 2) | (tag.isin(*COMPOSITE_KEY_TAGS) & (n < 3)), F.lit("no_key"))
        .when((tag == ACCOUNT_TAG) & (n < 5), F.lit("no_product"))
    )
    if strict_tags:
        reason = reason.when(~tag.isin(*ROUTE_OF_TAG), F.lit("unknown_tag"))
    return reason.otherwise(F.lit(None).cast("string"))


def format_app_record(key: Column | str, line: Column | str) -> Column:
    """Debugging text of a keyed record: ``AppLog{key='…', value='…'}``."""
    return F.concat(F.lit("AppLog{key='"), _col(key), F.lit("', value='"),
                    _col(line), F.lit("'}"))


def format_event_record(key: Column | str, line: Column | str,
                        route: Column | str) -> Column:
    """Debugging text of a routed record:
    ``Event{key='…', value='…', gubun='…'}``."""
    return F.concat(F.lit("Event{key='"), _col(key), F.lit("', value='"),
                    _col(line), F.lit("', gubun='"),
                    _col(route).cast("string"), F.lit("'}"))
