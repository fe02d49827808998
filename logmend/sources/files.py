"""Folder sources and sinks partitioned by a column.

Writing ``partitionBy(column)`` puts each value's rows in its own sub-folder
(``route=1``, ``route=2``...), so a later read that filters on the column
opens only the matching folders.  Reading back with an explicit schema keeps
the column types exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet",
                      mode: str = "errorifexists") -> None:
    """Write ``df`` under ``path`` with one sub-folder per value of ``by``."""
    df.write.format(fmt).mode(mode).partitionBy(by).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder back with ``schema`` (partition column
    included), columns in the schema's order."""
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*schema.fieldNames())
