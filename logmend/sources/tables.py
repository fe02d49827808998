"""Reading the input tables of a data folder.

Every input table is one Parquet data set ``<name>.parquet`` inside a data
folder; the folder is always a caller's argument.  Reads go through
``spark.read.parquet`` so that Catalyst pushes filters and column pruning into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the cluster's default parallelism.

    A scan yields one task per file split; a log held in a few large or
    unsplittable files would otherwise be parsed by a few tasks while the
    rest of the cluster waits.  A scan that already has enough partitions is
    returned unchanged, so a large log pays nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
