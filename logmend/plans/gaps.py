"""Gaps in the transaction numbers of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import casts
from logmend.functions import fields as fl
from logmend.operators import entities
from logmend.operators.running import SUM, running
from logmend.plans.parsing import parsed_log
from logmend.plans.tables import final_table


def number_gaps(loaded: DataFrame, lines: DataFrame) -> DataFrame:
    """Unbroken runs of numbers that are missing in ``loaded`` (``acct_no, tx_seq``)
    between each account's smallest and largest number in it or in ``lines``
    (``acct_no, tx_seq, master``: whether a line is a transaction or its detail).

    Known numbers are counted by the loaded ones up to them, which gives each gap a
    number of its own; the gap's end is then a join with the next loaded number.  An
    account with very many transactions spreads over tasks."""
    known = loaded.select("acct_no", "tx_seq", F.lit(True).alias("loaded"), F.lit(None).cast("boolean").alias("master")).unionByName(
        lines.select("acct_no", "tx_seq", F.lit(False).alias("loaded"), "master")).groupBy("acct_no", "tx_seq").agg(
        F.max("loaded").cast("long").alias("loaded"), F.coalesce(F.max("master") & ~F.min("master"), F.lit(False)).alias("both"))
    ranked = running(known.withColumn("tx_seq", F.col("tx_seq").cast("long")), ["acct_no"], ["tx_seq"], {"gap": (SUM, F.col("loaded"))})
    missing = F.col("loaded") == 0
    gaps = ranked.groupBy("acct_no", "gap").agg(
        F.max(F.when(~missing, F.col("tx_seq"))).alias("after"), F.min("tx_seq").alias("low"), F.max("tx_seq").alias("high"),
        F.count_if(missing & ~F.col("both")).alias("n_half"), F.count_if(missing & F.col("both")).alias("n_both"))
    following = ranked.where(~missing).select("acct_no", (F.col("gap") - 1).alias("gap"), F.col("tx_seq").alias("next"))
    first, last = F.coalesce(F.col("after") + 1, F.col("low")), F.coalesce(F.col("next") - 1, F.col("high"))
    return gaps.join(following, ["acct_no", "gap"], "left").where(first <= last).select(
        "acct_no", first.cast("int").alias("from_seq"), last.cast("int").alias("to_seq"),
        (last - first + 1).alias("n_missing"), "n_half", "n_both")


def missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing transaction numbers per account after loading the log, and how many
    of them arrived in half, or whole but rejected."""
    lines = parsed_log(spark, data_dir).where(F.col("tag").isin(fl.TRANSACTION_TAG, fl.TRANSACTION_DETAIL_TAG)).select(
        fl.field("fields", 1).alias("acct_no"), casts.to_int32(fl.field("fields", 2)).alias("tx_seq"),
        (F.col("tag") == fl.TRANSACTION_TAG).alias("master")).where("tx_seq IS NOT NULL")
    return number_gaps(final_table(spark, data_dir, entities.TRANSACTION), lines)
