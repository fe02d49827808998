"""Round trip of routed records through a folder partitioned by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmend.plans.parsing import classify_records
from logmend.session import work_dir
from logmend.sources.files import read_partitioned, write_partitioned


def file_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Write the routed log records under ``folder`` (a new folder under the
    checkpoint folder by default), one sub-folder per route, and read the
    folder back."""
    routed = classify_records(spark, data_dir)
    path = folder or work_dir(spark, "file_roundtrip")
    write_partitioned(routed, path, "route", fmt)
    return read_partitioned(spark, path, routed.schema, fmt)
