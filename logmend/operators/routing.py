"""Reading, keying and routing of raw log lines.

These are narrow transformations (no shuffle): each adds columns derived from
the line alone, so Catalyst fuses them into the scan's code-generated stage and
prunes whatever a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.functions import fields as fl
from logmend.functions.pinning import pin


def clean_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Replace ``line`` by its text without one trailing carriage return."""
    return log.withColumn(line, fl.strip_cr(line))


def parse_lines(log: DataFrame, strict_tags: bool = False) -> DataFrame:
    """Add ``fields``, ``tag``, ``key``, ``route``, ``standalone`` and
    ``reject_reason`` to a log whose ``line`` has lost its trailing CR.
    ``strict_tags`` rejects lines whose tag is not an entity tag."""
    split = pin(log, {"fields": fl.split_fields("line")})
    return pin(split, {
        "tag": fl.split_tag("line"),
        "key": fl.derive_key("fields"),
        "route": fl.route_of(fl.field("fields", 0)),
        "standalone": fl.is_standalone("fields") & (fl.route_of(fl.field("fields", 0)) == 2),
        "reject_reason": fl.reject_reason("fields", strict_tags),
    })


def keyed_lines(parsed: DataFrame) -> DataFrame:
    """Lines with a key: the input of routing and publishing."""
    return parsed.where(F.col("key").isNotNull())


def pairable_lines(parsed: DataFrame) -> DataFrame:
    """Lines that take part in pairing: keyed and not rejected."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_lines(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Lines rejected before pairing, with their reason."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(order, "line", F.col("reject_reason").alias("reason")))
