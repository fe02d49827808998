"""Computing derived columns exactly once per row.

Catalyst pushes a filter below the projections it reads and substitutes
every column alias by its expression.  When a filter reads several fields of
a split line, the split (with its regular expressions) is then copied into the
filter once per field, which multiplies the work per row and can push the
generated code past the JVM's 64 KB method limit.  Producing the columns from
a one-row generator stops that substitution: a filter on generated columns
stays above the generator, and the expressions run once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(packed)))
