"""Loading the customer, account and transaction tables, and reports on them.

:func:`backfill` is the batch job: it quarantines bad lines, pairs the rest,
rejects bad pairs, records the lines left pending and loads the three tables
insert-if-absent.  The pairing result feeds five outputs, so it is written
once as a table next to the targets instead of being recomputed for each.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import entities, loading, pairing, routing
from logmend.plans import pairing as pairing_plans
from logmend.plans.parsing import parsed_log, read_log
from logmend.session import together, work_dir
from logmend.sources.tables import read_table
from logmend.sources.targets import ParquetTables
from logmend.plans.sql_fragments import FINAL, PROJECTED

PRIOR_TABLE = {"customer": "prior_customer", "account": "prior_account",
               "transaction": "prior_transaction"}


def prior_table(spark: SparkSession, data_dir: str, target: entities.Target) -> DataFrame:
    """Rows already loaded into ``target`` before a run."""
    df = read_table(spark, data_dir, PRIOR_TABLE[target.name])
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in target.columns])


def seeded_store(spark: SparkSession, data_dir: str, name: str, buckets: int | None = None,
                 kind: type[ParquetTables] = ParquetTables) -> ParquetTables:
    """A new Parquet table store whose targets start as the prior tables."""
    store = kind(spark, work_dir(spark, name), buckets)
    together(spark, *[partial(store.create, t, prior_table(spark, data_dir, t)) for t in entities.TARGETS])
    return store


class RejectedInput(ValueError):
    """Raised by a load in fail mode when lines or pairs were rejected."""


def backfill(parsed: DataFrame, store: ParquetTables, order: str = "seq",
             hot_key_rows: int | None = pairing_plans.HOT_KEY_ROWS,
             row_bound: int | None = None, fail_on_reject: bool = False,
             rank: str | None = None) -> None:
    """Rebuild the three target tables of ``store`` from a parsed log.

    Writes side tables ``rejected_lines``, ``emissions`` (every projected
    pair, partitioned by route), ``rejected_pairs`` and ``pending_lines``
    next to the targets.  The pairing runs once: its result is persisted
    while the emissions and pending lines are written, and every later step
    reads those written tables, so a lost executor costs a re-read, not a
    re-pairing.  Running the job again over the same log adds nothing.

    Of several rows for one key the table gets the first by ``rank``, a column
    of ``parsed`` that ``order`` is taken for if not given.

    With ``fail_on_reject`` the job stops with :class:`RejectedInput` before
    loading anything when a line or a pair was rejected (the side tables
    still hold them for inspection).
    """
    keep = [rank] if rank else []
    store.write_side("rejected_lines", routing.rejected_lines(parsed, order))
    actions = (pairing_plans.pair_actions(parsed, order, hot_key_rows, row_bound, keep)
               .select("route", "key", order, "line", "action", "master_line", "detail_line", *keep)
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        (entities.project(pairing.emissions(actions, order, keep), order, keep)
         .write.mode("overwrite").partitionBy("route").parquet(store.path("emissions")))
        store.write_side("pending_lines", pairing.pending_at_end(actions, order))
    finally:
        actions.unpersist()
    projected = store.read_side("emissions")
    store.write_side("rejected_pairs", entities.rejected_pairs(projected, order))
    if fail_on_reject:
        lines = store.read_side("rejected_lines").limit(1).count()
        pairs = store.read_side("rejected_pairs").limit(1).count()
        if lines or pairs:
            raise RejectedInput("rejected lines or pairs; see the side tables under "
                                f"{store.root}")
    together(parsed.sparkSession, *[
        partial(store.load, t, entities.rows_of(projected, t, rank or order), rank or order) for t in entities.TARGETS])


def combined_tables(store: ParquetTables) -> DataFrame:
    """The three target tables in one layout, with a ``target`` column."""
    parts = [entities.widen(store.read(t), t) for t in entities.TARGETS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_log_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-rebuild the three tables from the whole log over the prior rows."""
    store = seeded_store(spark, data_dir, "backfill")
    backfill(parsed_log(spark, data_dir), store, row_bound=pairing_plans.log_rows(spark, data_dir))
    return combined_tables(store)


def _sink(spark: SparkSession, data_dir: str, target: entities.Target) -> DataFrame:
    store = ParquetTables(spark, work_dir(spark, f"{target.name}_sink"))
    store.create(target, prior_table(spark, data_dir, target))
    rows = entities.rows_of(pairing_plans.log_projection(spark, data_dir), target)
    store.load(target, rows)
    return store.read(target)


def customer_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after loading the log's customers."""
    return _sink(spark, data_dir, entities.CUSTOMER)


def account_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table after loading the log's accounts."""
    return _sink(spark, data_dir, entities.ACCOUNT)


def transaction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table after loading the log's transactions."""
    return _sink(spark, data_dir, entities.TRANSACTION)


def final_table(spark: SparkSession, data_dir: str, target: entities.Target) -> DataFrame:
    """The table a load of the log would leave, computed without writing."""
    rows = entities.rows_of(pairing_plans.log_projection(spark, data_dir), target)
    return loading.insert_if_absent(prior_table(spark, data_dir, target), rows,
                                    list(target.key))


def conflicting_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log transactions whose key is already loaded with different values."""
    rows = pairing_plans.transaction_join(spark, data_dir)
    prior = prior_table(spark, data_dir, entities.TRANSACTION)
    compared = ["reg_dttm", "tx_chnl", "aftr_bal", "recv_nm"]
    p = prior.select("acct_no", "tx_seq", *[F.col(c).alias(f"_p_{c}") for c in compared])
    joined = rows.join(p, ["acct_no", "tx_seq"])
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in compared]
    return (joined.select("seq", "acct_no", "tx_seq", F.concat_ws(",", *diffs).alias("diff_columns"))
            .where(F.col("diff_columns") != ""))


def account_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded account's latest balance: its row with the highest tx_seq."""
    tx = final_table(spark, data_dir, entities.TRANSACTION)
    latest = F.max_by(F.struct("tx_seq", "reg_dttm", "aftr_bal"), F.col("tx_seq"))
    return (tx.groupBy("acct_no").agg(latest.alias("_l"))
            .select("acct_no", "_l.tx_seq", "_l.reg_dttm", "_l.aftr_bal"))


def channel_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions per calendar day and channel."""
    tx = final_table(spark, data_dir, entities.TRANSACTION)
    return (tx.groupBy(F.to_date("reg_dttm").alias("day"), "tx_chnl")
            .agg(F.count(F.lit(1)).alias("n")))


def customer_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded customer with the number of loaded accounts naming them."""
    customers = final_table(spark, data_dir, entities.CUSTOMER)
    accounts = final_table(spark, data_dir, entities.ACCOUNT)
    counts = accounts.groupBy("cust_no").agg(F.count(F.lit(1)).alias("n_accounts"))
    return (customers.join(counts, "cust_no", "left")
            .select("cust_no", "cust_nm",
                    F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts")))


# Default question for sql_over_entities: per customer, the number of loaded
# accounts and transactions and the sum of the latest balances.
DEFAULT_ENTITY_SQL = """
SELECT c.cust_no, c.cust_nm,
       count(a.acct_no) AS n_accounts,
       coalesce(sum(t.n_transactions), 0) AS n_transactions,
       sum(t.latest_balance) AS sum_balance
FROM customers c
LEFT JOIN accounts a ON a.cust_no = c.cust_no
LEFT JOIN (SELECT acct_no, count(*) AS n_transactions,
                  max_by(CAST(aftr_bal AS BIGINT), tx_seq) AS latest_balance
           FROM transactions GROUP BY acct_no) t ON t.acct_no = a.acct_no
GROUP BY c.cust_no, c.cust_nm
"""


def register_entity_views(spark: SparkSession, data_dir: str) -> None:
    """Register ``customers``, ``accounts``, ``transactions`` (the tables a
    load of the log leaves) and ``log_lines`` as temporary views."""
    final_table(spark, data_dir, entities.CUSTOMER).createOrReplaceTempView("customers")
    final_table(spark, data_dir, entities.ACCOUNT).createOrReplaceTempView("accounts")
    final_table(spark, data_dir, entities.TRANSACTION).createOrReplaceTempView("transactions")
    read_log(spark, data_dir).createOrReplaceTempView("log_lines")


def sql_over_entities(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ENTITY_SQL) -> DataFrame:
    """Run ``sql`` over the loaded tables and the log."""
    register_entity_views(spark, data_dir)
    return spark.sql(sql)


# DuckDB SQL stating each job's result over the input tables.
CUSTOMER_SINK_SQL = f"WITH {FINAL} SELECT * FROM final_customer"
ACCOUNT_SINK_SQL = f"WITH {FINAL} SELECT * FROM final_account"
TRANSACTION_SINK_SQL = f"WITH {FINAL} SELECT * FROM final_transaction"
BACKFILL_LOG_TO_TABLES_SQL = f"""WITH {FINAL}
SELECT 'customer' AS target, cust_no, cust_nm, rec_nm, sex_cd, cust_attr,
       NULL::VARCHAR AS acct_no, NULL::VARCHAR AS gds_nm, NULL::VARCHAR AS link_acct_no,
       NULL::INTEGER AS tx_seq, NULL::TIMESTAMP AS reg_dttm, NULL::VARCHAR AS tx_chnl,
       NULL::INTEGER AS aftr_bal, NULL::VARCHAR AS recv_nm FROM final_customer
UNION ALL
SELECT 'account', cust_no, NULL, NULL, NULL, NULL, acct_no, gds_nm, link_acct_no,
       NULL, NULL, NULL, NULL, NULL FROM final_account
UNION ALL
SELECT 'transaction', NULL, NULL, NULL, NULL, NULL, acct_no, NULL, NULL,
       tx_seq, reg_dttm, tx_chnl, aftr_bal, recv_nm FROM final_transaction"""
CONFLICTING_RELOADS_SQL = f"""WITH {PROJECTED}
SELECT v.seq, v.acct_no, v.tx_seq,
       concat_ws(',', CASE WHEN v.reg_dttm IS DISTINCT FROM CAST(p.reg_dttm AS TIMESTAMP)
                           THEN 'reg_dttm' END,
                 CASE WHEN v.tx_chnl IS DISTINCT FROM p.tx_chnl THEN 'tx_chnl' END,
                 CASE WHEN v.aftr_bal IS DISTINCT FROM p.aftr_bal THEN 'aftr_bal' END,
                 CASE WHEN v.recv_nm IS DISTINCT FROM p.recv_nm THEN 'recv_nm' END) AS diff_columns
FROM valid v JOIN prior_transaction p ON v.acct_no = p.acct_no AND v.tx_seq = p.tx_seq
WHERE v.route = 3 AND (v.reg_dttm IS DISTINCT FROM CAST(p.reg_dttm AS TIMESTAMP)
  OR v.tx_chnl IS DISTINCT FROM p.tx_chnl OR v.aftr_bal IS DISTINCT FROM p.aftr_bal
  OR v.recv_nm IS DISTINCT FROM p.recv_nm)"""
ACCOUNT_LATEST_BALANCE_SQL = f"""WITH {FINAL},
latest AS (SELECT acct_no, arg_max(struct_pack(tx_seq := tx_seq, reg_dttm := reg_dttm,
                                               aftr_bal := aftr_bal), tx_seq) AS r
           FROM final_transaction GROUP BY acct_no)
SELECT acct_no, r.tx_seq AS tx_seq, r.reg_dttm AS reg_dttm, r.aftr_bal AS aftr_bal FROM latest"""
CHANNEL_DAILY_COUNTS_SQL = f"""WITH {FINAL}
SELECT CAST(reg_dttm AS DATE) AS day, tx_chnl, count(*) AS n
FROM final_transaction GROUP BY CAST(reg_dttm AS DATE), tx_chnl"""
CUSTOMER_ACCOUNT_SUMMARY_SQL = f"""WITH {FINAL},
n AS (SELECT cust_no, count(*) AS n_accounts FROM final_account GROUP BY cust_no)
SELECT c.cust_no, c.cust_nm, coalesce(n.n_accounts, 0) AS n_accounts
FROM final_customer c LEFT JOIN n ON n.cust_no = c.cust_no"""
