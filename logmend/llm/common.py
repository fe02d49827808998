"""Small helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.session import checkpoint_dir, work_dir

# Rows of a few numbers or words that may be broadcast: some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """``df``, a settled table of narrow rows, marked for broadcast if it has at most
    ``MAX_BROADCAST_ROWS`` rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def in_blocks(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``wanted``, a settled table of narrow rows with different
    ``key``s, which is broadcast in blocks of about ``MAX_BROADCAST_ROWS`` rows.
    ``rows`` are computed once per block and never shuffled, however wide they are."""
    n = max(1, -(-wanted.count() // MAX_BROADCAST_ROWS))
    block = F.pmod(F.xxhash64(key), F.lit(n))
    return reduce(DataFrame.unionByName, [
        rows.join(F.broadcast(wanted.where(block == i) if n > 1 else wanted), key) for i in range(n)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and
    read back, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder; for small tables."""
    checkpoint_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer if need be, that no column of ``df`` has."""
    while name in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


def per_row(rows: Callable[[Iterator], Iterator], names: list[str],
            types: list[pa.DataType], batch_rows: int = 2000) -> Callable:
    """An Arrow batch function from a generator over rows: ``rows`` takes tuples
    of the input columns and yields tuples of the output columns, which leave in
    batches of at most ``batch_rows`` rows."""
    out_schema = pa.schema(list(zip(names, types)))

    def run(batches):
        def inputs():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        block = []
        for row in rows(inputs()):
            block.append(row)
            if len(block) >= batch_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*block), types)], schema=out_schema)
                block = []
        if block:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*block), types)], schema=out_schema)
        # The process waits for its next task without holding on to this one's batches.
        pa.default_memory_pool().release_unused()

    return run


def signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's signed ``long``."""
    return value - (value >> 63 << 64)


def meetings(entries: DataFrame, value: str, part_size: int) -> DataFrame:
    """``entries`` (``bucket``, ``value`` and more) with buckets of over
    ``part_size`` rows cut into parts: every two parts get a bucket in which
    their rows meet, so no task holds a crowded bucket and no pair is lost."""
    crowded = settled(entries.groupBy("bucket").count().where(F.col("count") > part_size)
                      .select("bucket", F.ceil(F.col("count") / part_size).alias("_parts")))
    if crowded.isEmpty():
        return entries
    own = F.pmod(F.xxhash64(value), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    spread_out = entries.join(crowded, "bucket", "left").withColumn(
        "_parts", F.coalesce("_parts", F.lit(1).cast("long"))).select("*", own.alias("_own"), other.alias("_other"))
    bucket = F.when(F.col("_parts") == 1, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("_own", "_other"), F.greatest("_own", "_other")))
    return spread_out.withColumn("bucket", bucket).select(*entries.columns)
