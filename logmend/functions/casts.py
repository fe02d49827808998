"""Strict text-to-value casts for log fields.

Spark's own casts are lenient (they trim spaces, accept a bare date or a ``T``
separator).  The log's values must instead follow one exact shape, so each
cast first checks the text with a regular expression and then converts with a
``try_`` function, giving NULL for anything invalid instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# yyyy-M-d HH:mm:ss with an optional fraction of 1 to 9 digits.
TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?\\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(text: Column | str) -> Column:
    """Parse ``[+-]digits`` as a 32-bit integer; NULL when invalid or out of
    range.  Leading zeros are allowed."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_timestamp_ntz(text: Column | str) -> Column:
    """Parse ``yyyy-M-d HH:mm:ss[.f]`` as a zoneless timestamp.

    The date must exist and hour, minute and second must be in range.
    Fractions keep microseconds; further digits are truncated.  Anything else
    (a bare date, a ``T`` separator, February 30, hour 24) is NULL.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
