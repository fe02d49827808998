"""Session helpers: where jobs keep their checkpoints and intermediate tables.

On a cluster, jobs never invent a machine-local folder.  Durable state (streaming
checkpoints, materialised intermediate tables, target tables of the demo
jobs) goes under the session's checkpoint folder, ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives a lost executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``, on shared
    storage); a local-mode session without one gets a new temporary folder,
    since there every task runs on this machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to shared storage")
        path = tempfile.mkdtemp(prefix="logmend-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint
    folder."""
    return f"{checkpoint_dir(spark)}/logmend-work/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of their own, for later inspection, and read back."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def together(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions at the same time, so that the tasks of one fill
    the cores that another leaves idle.  All have ended when this returns or raises."""
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(a)) for a in actions]
    for r in running:
        r.result()
