"""What customers' data and balances were over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.operators import entities, ordinal
from logmend.plans import pairing as pairing_plans
from logmend.plans.sql_fragments import FINAL, PROJECTED
from logmend.plans.tables import final_table, prior_table
from logmend.session import written
from logmend.sources.tables import read_table


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a customer's data as successive versions.

    The tables keep a customer's first row only; this keeps each row that differs
    from the one before it.  Rows are numbered per customer and met with their
    neighbours by number, so a customer with very many rows is spread over tasks.
    """
    values = F.struct("cust_nm", "rec_nm", "sex_cd", "cust_attr")
    prior = prior_table(spark, data_dir, entities.CUSTOMER).withColumn("from_seq", F.lit(None).cast("long"))
    emitted = pairing_plans.customer_join(spark, data_dir).withColumnRenamed("seq", "from_seq")
    rows = prior.unionByName(emitted).withColumn("_at", F.coalesce("from_seq", F.lit(-1).cast("long")))
    bound = read_table(spark, data_dir, "app_log").count() + prior.count()

    numbered = written(ordinal.row_numbers(rows, ["cust_no"], "_at", "_n", row_bound=bound), "customer-rows")
    earlier = numbered.select("cust_no", (F.col("_n") + 1).alias("_n"), values.alias("_before"))
    changed = numbered.join(earlier, ["cust_no", "_n"], "left").where(
        F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    versions = written(ordinal.row_numbers(
        changed.drop("_n", "_before"), ["cust_no"], "_at", "version", row_bound=bound), "customer-versions")
    later = versions.select("cust_no", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    return versions.join(later, ["cust_no", "version"], "left").select(
        "cust_no", F.col("version").cast("int"), "cust_nm", "rec_nm", "sex_cd", "cust_attr",
        "from_seq", "to_seq", F.col("to_seq").isNull().alias("is_current"))


def customer_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's total balance at the end of every day with a transaction.

    Transactions shrink to one row per account and day before anything is
    ordered; an account's change on a day then adds to its customer's running sum.
    """
    tx = final_table(spark, data_dir, entities.TRANSACTION)
    accounts = final_table(spark, data_dir, entities.ACCOUNT).select("acct_no", "cust_no")
    last = F.max(F.struct("tx_seq", F.coalesce(F.col("aftr_bal").cast("long"), F.lit(0).cast("long")).alias("bal")))
    daily = tx.groupBy("acct_no", F.to_date("reg_dttm").alias("day")).agg(last.alias("last")).where("day is not null")

    account_days = Window.partitionBy("acct_no").orderBy("day")
    balances = daily.withColumn("bal", F.max("last").over(account_days)["bal"]).withColumn(
        "before", F.lag("bal").over(account_days))
    changes = balances.join(accounts, "acct_no").groupBy("cust_no", "day").agg(
        F.sum(F.col("before").isNull().cast("long")).alias("opened"),
        F.sum(F.col("bal") - F.coalesce("before", F.lit(0))).alias("change"))
    customer_days = Window.partitionBy("cust_no").orderBy("day")
    return changes.select("cust_no", "day", F.sum("opened").over(customer_days).alias("n_accounts"),
                          F.sum("change").over(customer_days).alias("total_bal"))


# DuckDB SQL stating each job's result over the input tables.
CUSTOMER_HISTORY_SQL = f"""WITH {PROJECTED},
r AS (SELECT cust_no, cust_nm, rec_nm, sex_cd, cust_attr, NULL::BIGINT AS seq FROM prior_customer
      UNION ALL SELECT cust_no, cust_nm, rec_nm, sex_cd, cust_attr, seq FROM valid WHERE route = 1),
c AS (SELECT *, row_number() OVER w AS n,
             row(cust_nm, rec_nm, sex_cd, cust_attr) IS DISTINCT FROM
             lag(row(cust_nm, rec_nm, sex_cd, cust_attr)) OVER w AS changed
      FROM r WINDOW w AS (PARTITION BY cust_no ORDER BY seq NULLS FIRST))
SELECT cust_no, CAST(row_number() OVER v AS INTEGER) AS version, cust_nm, rec_nm, sex_cd, cust_attr,
       seq AS from_seq, lead(seq) OVER v AS to_seq, lead(seq) OVER v IS NULL AS is_current
FROM c WHERE n = 1 OR changed WINDOW v AS (PARTITION BY cust_no ORDER BY seq NULLS FIRST)"""
CUSTOMER_DAILY_BALANCE_SQL = f"""WITH {FINAL},
t AS (SELECT a.cust_no, x.acct_no, CAST(x.reg_dttm AS DATE) AS day, x.tx_seq, x.aftr_bal
      FROM final_transaction x JOIN final_account a ON a.acct_no = x.acct_no),
b AS (SELECT d.cust_no, d.day, t.acct_no, arg_max(t.aftr_bal, t.tx_seq) AS bal
      FROM (SELECT DISTINCT cust_no, day FROM t) d JOIN t ON t.cust_no = d.cust_no AND t.day <= d.day
      GROUP BY d.cust_no, d.day, t.acct_no)
SELECT cust_no, day, count(*) AS n_accounts, CAST(sum(bal) AS BIGINT) AS total_bal
FROM b GROUP BY cust_no, day"""
