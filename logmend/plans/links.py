"""Accounts that are tied together by linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import entities
from logmend.operators.components import connected_components
from logmend.plans.sql_fragments import FINAL
from logmend.plans.tables import final_table
from logmend.session import written


def linked_groups(accounts: DataFrame) -> DataFrame:
    """Each of ``accounts`` (``acct_no, cust_no, link_acct_no``) with its group: the
    accounts that reach each other over links in either direction, also through a
    linked number that has no account.  ``group_no`` is the group's smallest account;
    the counts are those of its accounts and of their different customers.

    An account without a link, or linked to itself only, is a group of one."""
    links = accounts.where("link_acct_no <> ''").select(F.col("acct_no").alias("a"), F.col("link_acct_no").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "acct_no")
    grouped = accounts.join(roots, "acct_no", "left").select(
        "acct_no", "cust_no", F.coalesce("root", "acct_no").alias("root"))
    groups = grouped.groupBy("root").agg(
        F.min("acct_no").alias("group_no"), F.count(F.lit(1)).alias("n_accounts"),
        F.count_distinct("cust_no").alias("n_customers"))
    return grouped.join(groups, "root").select("acct_no", "group_no", "n_accounts", "n_customers")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the accounts that a load of the log leaves in the account table."""
    accounts = final_table(spark, data_dir, entities.ACCOUNT).select("acct_no", "cust_no", "link_acct_no")
    return linked_groups(written(accounts, "accounts"))


# DuckDB SQL stating the result over the input tables.
LINKED_ACCOUNT_GROUPS_SQL = f"""WITH RECURSIVE {FINAL},
links AS (SELECT acct_no AS a, link_acct_no AS b FROM final_account WHERE link_acct_no NOT IN ('', acct_no)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(a, b) AS (SELECT acct_no, acct_no FROM final_account
                  UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON r.b = w.a)
SELECT r.a AS acct_no, min(o.acct_no) AS group_no, count(*) AS n_accounts, count(DISTINCT o.cust_no) AS n_customers
FROM reached r JOIN final_account o ON o.acct_no = r.b GROUP BY r.a"""
