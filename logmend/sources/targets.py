"""Target tables loaded insert-if-absent: Parquet folders or JDBC tables.

A load reads the keys already in the target, keeps the first new row of every
absent key and appends only those.  Appending is retried: a failed attempt
commits nothing to a Parquet folder (Spark's commit protocol), and any JDBC
partitions it did commit are excluded by the next attempt's anti-join, so a
retried or replayed load never duplicates a row and never touches an existing
one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import loading
from logmend.operators.entities import Target

# JDBC rows per insert batch.
JDBC_BATCH_ROWS = 1000
# Different keys of a load up to which the database is asked for these keys alone.
LOOKUP_KEYS = 1000
# Times a failed load is tried again before its error is raised.
MAX_RETRIES = 5


def with_retries(action: Callable[[], None], retries: int = MAX_RETRIES,
                 backoff_s: float = 0.2) -> None:
    """Run ``action`` and, while it fails, run it again up to ``retries`` times,
    backing off between tries."""
    for i in range(retries + 1):
        try:
            action()
            return
        except Exception:
            if i == retries:
                raise
            time.sleep(backoff_s * (2 ** i))


class TableStore:
    """Where the target tables live."""

    def read(self, target: Target) -> DataFrame:
        raise NotImplementedError

    def append(self, target: Target, rows: DataFrame) -> None:
        raise NotImplementedError

    def create(self, target: Target, rows: DataFrame) -> None:
        """Create the table with ``rows`` as its initial contents."""
        raise NotImplementedError

    def existing_keys(self, target: Target, rows: DataFrame) -> DataFrame:
        """Rows of the table that can share a key with ``rows``."""
        return self.read(target)

    def load(self, target: Target, rows: DataFrame, order: str = "seq") -> None:
        """Insert-if-absent: add the first row (by ``order``) of every key
        missing from the table."""
        def attempt() -> None:
            existing = self.existing_keys(target, rows)
            added = loading.new_rows(existing, rows, list(target.key), order)
            self.append(target, added.select(*target.column_names))
        with_retries(attempt)


class ParquetTables(TableStore):
    """Target tables as Parquet folders under ``root``; safe for one writer.

    With ``buckets``, each table is partitioned by a hash bucket of its key
    (a ``_bucket`` folder level), and a load reads only the buckets that its
    rows fall in: a small micro-batch then checks a few folders instead of
    the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, target: Target | str) -> str:
        name = target if isinstance(target, str) else target.name
        return f"{self.root}/{name}"

    def bucket_of(self, target: Target) -> Column:
        return F.pmod(F.xxhash64(*target.key), F.lit(self.buckets)).cast("int")

    def stored_ddl(self, target: Target) -> str:
        """Columns of the table's files."""
        return target.ddl

    def _scan(self, target: Target) -> DataFrame:
        schema = self.stored_ddl(target) + (", _bucket int" if self.buckets else "")
        return self.spark.read.schema(schema).parquet(self.path(target))

    def read(self, target: Target) -> DataFrame:
        return self._scan(target).select(*target.column_names)

    def _touched(self, target: Target, rows: DataFrame) -> DataFrame:
        """The stored rows of the buckets that ``rows`` fall in."""
        if not self.buckets:
            return self._scan(target)
        touched = [r[0] for r in rows.select(self.bucket_of(target)).distinct().collect()]
        return self._scan(target).where(F.col("_bucket").isin(touched))

    def existing_keys(self, target: Target, rows: DataFrame) -> DataFrame:
        return self._touched(target, rows).select(*target.column_names)

    def _write(self, target: Target, rows: DataFrame, mode: str) -> None:
        if self.buckets:
            rows.withColumn("_bucket", self.bucket_of(target)).repartition("_bucket").write.mode(mode) \
                .partitionBy("_bucket").parquet(self.path(target))
        else:
            rows.write.mode(mode).parquet(self.path(target))

    def append(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows.select(*target.column_names), "append")

    def create(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows.select(*target.column_names), "overwrite")

    def write_side(self, name: str, rows: DataFrame) -> None:
        """Write a side table (rejects, pending lines) next to the targets."""
        rows.write.mode("overwrite").parquet(self.path(name))

    def read_side(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class RankedTables(ParquetTables):
    """Parquet tables that keep each row's rank (see :func:`loading.rank`).

    A stream loads rows in the order in which they arrive, which need not be
    their rank: two partitions of a topic may complete rows for one key.  A row
    that ranks before the loaded one of its key is added and counts from then on,
    so the table ends the same wherever micro-batches are cut.  Rows from before
    the loads rank first and are never replaced; replaced rows stay in the files,
    where :meth:`read` passes over them.
    """

    def stored_ddl(self, target: Target) -> str:
        return f"{target.ddl}, _rank {loading.RANK_TYPE}"

    def read(self, target: Target) -> DataFrame:
        stored = self._scan(target).select(*target.column_names, "_rank")
        return loading.first_per_key(stored, target.key, "_rank").select(*target.column_names)

    def create(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows.select(*target.column_names, loading.rank(loading.PRIOR).alias("_rank")), "overwrite")

    def append(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows.select(*target.column_names, loading.rank(loading.REPAIR).alias("_rank")), "append")

    def load(self, target: Target, rows: DataFrame, order: str = "rank") -> None:
        """Add the first row of every key that has none or only later ones."""
        key = list(target.key)

        def attempt() -> None:
            firsts = loading.first_per_key(rows.withColumnRenamed(order, "_rank"), key, "_rank")
            held = self._touched(target, rows).select(*[F.col(c).alias(f"_held_{c}") for c in (*key, "_rank")])
            settled = [F.col(f"_held_{c}") == F.col(c) for c in key] + [F.col("_held__rank") <= F.col("_rank")]
            self._write(target, firsts.join(held, settled, "left_anti").select(*target.column_names, "_rank"), "append")
        with_retries(attempt)


class JdbcTables(TableStore):
    """Target tables in a database reached over JDBC.

    Rows are inserted in batches of :data:`JDBC_BATCH_ROWS`.  A load of at most
    :data:`LOOKUP_KEYS` different keys, as a micro-batch brings, looks these keys up
    through the table's index; a larger one reads all keys of the table.  Connection
    settings always come from the caller.  String columns are declared as
    ``VARCHAR(n)`` when the table is created by Spark.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 table_names: dict[str, str] | None = None, varchar: int = 4000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.table_names = dict(table_names or {})
        self.varchar = varchar

    def table(self, target: Target) -> str:
        return self.table_names.get(target.name, target.name)

    def _column_types(self, target: Target) -> str:
        sql_types = {"string": f"VARCHAR({self.varchar})", "int": "INTEGER",
                     "timestamp_ntz": "TIMESTAMP"}
        return ", ".join(f"{c} {sql_types[t]}" for c, t in target.columns)

    def read(self, target: Target) -> DataFrame:
        df = self.spark.read.jdbc(self.url, self.table(target), properties=self.properties)
        found = {c.lower(): t for c, t in df.dtypes}
        # The database can filter a column only where it is not cast.
        return df.select(*[(df[c] if found[c] == t else df[c].cast(t)).alias(c) for c, t in target.columns])

    def existing_keys(self, target: Target, rows: DataFrame) -> DataFrame:
        held = self.read(target).select(*target.key)
        wanted = rows.select(*target.key).distinct().limit(LOOKUP_KEYS + 1).collect()
        if len(wanted) > LOOKUP_KEYS:
            return held
        for column in target.key:
            held = held.where(F.col(column).isin({k[column] for k in wanted} - {None}))
        return held

    def _write(self, target: Target, rows: DataFrame, mode: str) -> None:
        (rows.select(*target.column_names).write.format("jdbc")
         .option("url", self.url).option("dbtable", self.table(target))
         .option("batchsize", JDBC_BATCH_ROWS)
         .option("createTableColumnTypes", self._column_types(target))
         .options(**self.properties).mode(mode).save())

    def append(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows, "append")

    def create(self, target: Target, rows: DataFrame) -> None:
        self._write(target, rows, "overwrite")

