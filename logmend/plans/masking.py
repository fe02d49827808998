"""Copies of the log for test systems, without real numbers and names.

Customer numbers, account numbers and names are replaced by a keyed digest
(HMAC-SHA-256) of their text, computed inside the JVM.  Equal texts of a kind get
equal replacements, so halves still pair and accounts still find their
customers, also across logs masked with one secret; without the secret nothing
can be traced back.  The secret is part of the query's plan: keep plans and event
logs of this job as safe as the secret.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import fields as fl
from logmend.sources.tables import read_table, spread

CUSTOMER, ACCOUNT, NAME = "customer", "account", "name"
# What the fields of each line kind hold, by position; from the position in NAMES_FROM
# on, all are names.
NUMBERS = {
    fl.CUSTOMER_TAG: {1: CUSTOMER},
    fl.CUSTOMER_DETAIL_TAG: {1: CUSTOMER},
    fl.ACCOUNT_TAG: {1: ACCOUNT, 3: CUSTOMER},
    fl.LINK_TAG: {1: ACCOUNT, 3: ACCOUNT},
    fl.TRANSACTION_TAG: {1: ACCOUNT},
    fl.TRANSACTION_DETAIL_TAG: {1: ACCOUNT},
}
NAMES_FROM = {fl.CUSTOMER_TAG: 3, fl.TRANSACTION_DETAIL_TAG: 4}
# Lines of any other kind may hold anything.
OTHER_NUMBERS, OTHER_NAMES_FROM = {1: CUSTOMER}, 2
BLOCK_BYTES, DIGITS = 64, 32


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in hexadecimal; ``secret`` has at most 64 bytes."""
    padded = secret.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def kind_of(tag: Column, at: Column) -> Column:
    """What field ``at`` of a line holds: one of the kinds, or NULL to leave it."""
    def of(numbers: dict[int, str], names_from: int | None) -> Column:
        kind = F.when(at >= names_from, NAME) if names_from is not None else F.lit(None).cast("string")
        for i, k in numbers.items():
            kind = F.when(at == i, k).otherwise(kind)
        return kind

    kind = of(OTHER_NUMBERS, OTHER_NAMES_FROM)
    for t, numbers in NUMBERS.items():
        kind = F.when(tag == t, of(numbers, NAMES_FROM.get(t))).otherwise(kind)
    return kind


def masked(log: DataFrame, secret: bytes) -> DataFrame:
    """``log`` with numbers and names in ``line`` replaced; empty fields, a trailing
    carriage return and all other fields stay."""
    if not 16 <= len(secret) <= BLOCK_BYTES:
        raise ValueError("give a secret of 16 to 64 bytes")
    text = fl.strip_cr("line")

    def replaced(field: Column, at: Column) -> Column:
        kind = kind_of(fl.split_tag(text), at)
        digest = F.substring(keyed_digest(F.concat(kind, F.lit(":"), field), secret), 1, DIGITS)
        return F.when(kind.isNull() | (field == ""), field).otherwise(digest)

    line = F.array_join(F.transform(F.split(text, ",", -1), replaced), ",")
    return log.withColumn("line", F.concat(line, F.when(F.col("line").endswith("\r"), "\r").otherwise("")))


def mask_log(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The log with numbers and names replaced; by default with a new secret that is
    not kept."""
    log = spread(read_table(spark, data_dir, "app_log").select("seq", "line"))
    return masked(log, secret or secrets.token_bytes(32))
