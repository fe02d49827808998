"""Jobs that reassemble customers, accounts and transactions from their halves.

They all start from :func:`log_actions`, which runs the pairing state machine
of :mod:`logmend.operators.pairing` over the non-rejected log lines.  The
pairing is one shuffle on ``(route, key)`` plus one sort; everything after it
is narrow or a small aggregate on the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import fields as fl
from logmend.operators import entities, loading, pairing, routing
from logmend.operators import skew
from logmend.operators.running import MAX, running
from logmend.session import written
from logmend.plans.parsing import parsed_log
from logmend.sources.tables import read_table
from logmend.plans.sql_fragments import PAIRED, PARSED, PENDING, PROJECTED

# Rows per task above which a single pairing key is split into chunks.
HOT_KEY_ROWS = 2_000_000


def pair_actions(parsed: DataFrame, order: str = "seq",
                 hot_key_rows: int | None = HOT_KEY_ROWS,
                 row_bound: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Pairing actions of parsed lines; rejected lines take no part.  The columns
    ``keep`` of the lines stay.

    Keys estimated to hold more than ``hot_key_rows`` lines are split into
    arrival-ordered chunks (the result is the same); ``None`` disables the
    split.  ``row_bound`` (at least the number of lines) skips the search
    for hot keys when no key can hold that many.
    """
    lines = routing.pairable_lines(parsed).select("route", "key", order, "line", "standalone", *keep)
    hot = None
    if hot_key_rows is not None:
        hot = skew.detect(lines, ["route", "key"], hot_key_rows, order=order,
                          chunk_rows=hot_key_rows, row_bound=row_bound)
    return pairing.annotate_pairs(lines, order, hot_keys=hot,
                                  chunk_rows=hot_key_rows or 1)


def log_rows(spark: SparkSession, data_dir: str) -> int:
    """Rows of the log, from the Parquet footers (no data is read)."""
    return read_table(spark, data_dir, "app_log").count()


def log_actions(spark: SparkSession, data_dir: str,
                hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Pairing actions over the whole application log."""
    return pair_actions(parsed_log(spark, data_dir), "seq", hot_key_rows,
                        row_bound=log_rows(spark, data_dir))


def log_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emission of the log projected to entity columns, with reasons."""
    return entities.project(pairing.emissions(log_actions(spark, data_dir)))


def _join_rows(spark: SparkSession, data_dir: str, target: entities.Target) -> DataFrame:
    return entities.rows_of(log_projection(spark, data_dir), target)


def customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer row per valid customer pair, with the completing seq."""
    return _join_rows(spark, data_dir, entities.CUSTOMER)


def account_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account row per valid account pair or ordinary account."""
    return _join_rows(spark, data_dir, entities.ACCOUNT)


def transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed transaction row per valid transaction pair."""
    return _join_rows(spark, data_dir, entities.TRANSACTION)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, integer sequence), the transaction emitted first."""
    return loading.first_per_key(transaction_join(spark, data_dir),
                                 list(entities.TRANSACTION.key))


def project_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid emission as a typed row of its target table."""
    valid = entities.valid_rows(log_projection(spark, data_dir))
    return valid.select("seq", "target", *[c for c, _ in entities.ALL_COLUMNS])


def reject_bad_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emitted pair that fails its field checks, with the reason."""
    return written(entities.rejected_pairs(log_projection(spark, data_dir)), "rejected-pairs")


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ignored because they repeat their key's pending line."""
    return pairing.suppressed_repeats(log_actions(spark, data_dir))


def pending_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and key, the line still waiting for its other half."""
    return pairing.pending_at_end(log_actions(spark, data_dir))


def pair_role_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emitted pair with its two tags and whether they are a master and
    its matching detail."""
    pairs = pairing.emissions(log_actions(spark, data_dir)).where(F.col("detail_line").isNotNull())
    master_tag = fl.split_tag("master_line")
    detail_tag = fl.split_tag("detail_line")
    ok = F.lit(False)
    for r, m in fl.MASTER_TAG_OF_ROUTE.items():
        ok = ok | ((master_tag == m) & (detail_tag == fl.DETAIL_TAG_OF_ROUTE[r]))
    return pairs.select("route", "key", "seq", master_tag.alias("master_tag"),
                        detail_tag.alias("detail_tag"), ok.alias("roles_ok"))


def late_link_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary accounts loaded without a link whose link line came later and
    is still pending."""
    actions = log_actions(spark, data_dir).where(F.col("route") == 2)
    pending = (pairing.pending_at_end(actions)
               .where(fl.split_tag("line") == fl.LINK_TAG)
               .select("key", F.col("seq").alias("link_seq"),
                       fl.field(fl.split_fields("line"), 3).alias("link_acct_no")))
    alone = (actions.where(F.col("action") == pairing.ALONE)
             .groupBy("key").agg(F.min("seq").alias("first_alone_seq")))
    return (pending.join(alone, "key")
            .where(F.col("first_alone_seq") < F.col("link_seq"))
            .select(F.col("key").alias("acct_no"), "link_acct_no", "link_seq"))


def padded_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending transaction halves whose keys differ only in how the sequence
    number is written (``007`` against ``7``)."""
    pending = pending_lines_report(spark, data_dir).where(F.col("route") == 3)
    f = fl.split_fields("line")
    seq_text = fl.field(f, 2)
    grouped = (
        pending.select("key", fl.field(f, 1).alias("acct_no"),
                       F.when(seq_text.rlike("^[0-9]+\\z"),
                              seq_text.try_cast("bigint")).alias("tx_seq"))
        .where(F.col("tx_seq").isNotNull())
        .groupBy("acct_no", "tx_seq")
        .agg(F.array_sort(F.collect_set("key")).alias("keys"))
    )
    return grouped.where(F.size("keys") >= 2)


def role_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and key, the first master line joined with the first detail
    line, whatever their arrival order; ordinary accounts stand alone."""
    lines = routing.pairable_lines(parsed_log(spark, data_dir))
    route = F.col("route")
    master_tag = pairing.master_tag_of(route)
    detail_tag = F.lit(None).cast("string")
    for r, t in fl.DETAIL_TAG_OF_ROUTE.items():
        detail_tag = F.when(route == r, F.lit(t)).otherwise(detail_tag)
    rec = F.struct(F.col("seq").alias("seq"), F.col("line").alias("line"))
    firsts = (
        lines.groupBy("route", "key")
        .agg(F.min(F.when(F.col("tag") == master_tag, rec)).alias("_m"),
             F.min(F.when(F.col("tag") == detail_tag, rec)).alias("_d"))
    )
    master_ordinary = (fl.field(fl.split_fields("_m.line"), 4) != fl.SAFE_BOX_PRODUCT)
    keep = (F.col("_m").isNotNull()
            & (F.col("_d").isNotNull() | ((route == 2) & F.coalesce(master_ordinary, F.lit(False)))))
    return firsts.where(keep).select(
        "route", "key",
        F.col("_m.seq").alias("master_seq"), F.col("_m.line").alias("master_line"),
        F.col("_d.seq").alias("detail_seq"), F.col("_d.line").alias("detail_line"),
    )


def pair_arrival_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how far apart in the log the two halves of each emitted
    pair arrive (in log lines): the number of pairs and the smallest, mean
    and largest gap.  A half waits from its first arrival, however often it is
    repeated.  The report sizes the time-to-live of pending halves."""
    began = F.when(F.col("action") == pairing.PENDING, F.col("seq"))
    actions = running(log_actions(spark, data_dir).select("route", "key", "seq", "action"), ["route", "key"], ["seq"],
                      {"_waiting": (MAX, began)}).where(F.col("action") == pairing.PAIRED)
    gap = F.col("seq") - F.col("_waiting")
    return (actions.groupBy("route")
            .agg(F.count(F.lit(1)).alias("pairs"), F.min(gap).alias("min_gap"),
                 F.avg(gap).alias("avg_gap"), F.max(gap).alias("max_gap")))


# Arrival positions a half may wait for its other half in pending_ttl_expiry.
PENDING_TTL_LINES = 10_000


def pending_ttl_expiry(spark: SparkSession, data_dir: str,
                       ttl_lines: int = PENDING_TTL_LINES) -> DataFrame:
    """Halves dropped by a time-to-live instead of waiting forever.

    Arrival order stands in for time: a key's state expires when ``ttl_lines``
    log lines pass without a line of that key.  Lists each expired half with
    its latest arrival and the line that found it expired (NULL when the log
    ended first).  Hot keys are split as in the pairing.
    """
    lines = routing.pairable_lines(parsed_log(spark, data_dir)).select(
        "route", "key", "seq", "line", "standalone")
    bound = log_rows(spark, data_dir)
    hot = skew.detect(lines, ["route", "key"], HOT_KEY_ROWS, order="seq",
                      chunk_rows=HOT_KEY_ROWS, row_bound=bound)
    actions = pairing.annotate_pairs(lines, "seq", hot_keys=hot, chunk_rows=HOT_KEY_ROWS,
                                     ttl=ttl_lines)
    now = F.lit(read_table(spark, data_dir, "app_log").agg(F.max("seq")).first()[0])
    return pairing.expired_halves(actions, "seq", ttl_lines, now)


# DuckDB SQL stating each job's result over the input tables.

CUSTOMER_JOIN_SQL = (f"WITH {PROJECTED} SELECT seq, cust_no, cust_nm, rec_nm, sex_cd, cust_attr "
                     "FROM valid WHERE route = 1")
ACCOUNT_JOIN_SQL = (f"WITH {PROJECTED} SELECT seq, acct_no, cust_no, gds_nm, link_acct_no "
                    "FROM valid WHERE route = 2")
TRANSACTION_JOIN_SQL = (f"WITH {PROJECTED} SELECT seq, acct_no, tx_seq, reg_dttm, tx_chnl, "
                        "aftr_bal, recv_nm FROM valid WHERE route = 3")
FIRST_PER_KEY_SQL = (
    f"WITH {PROJECTED}, firsts AS (SELECT acct_no, tx_seq, arg_min(struct_pack(seq := seq, "
    "reg_dttm := reg_dttm, tx_chnl := tx_chnl, aftr_bal := aftr_bal, recv_nm := recv_nm), seq) "
    "AS r FROM valid WHERE route = 3 GROUP BY acct_no, tx_seq) "
    "SELECT r.seq AS seq, acct_no, tx_seq, r.reg_dttm AS reg_dttm, r.tx_chnl AS tx_chnl, "
    "r.aftr_bal AS aftr_bal, r.recv_nm AS recv_nm FROM firsts")
PROJECT_ENTITIES_SQL = (
    f"WITH {PROJECTED} SELECT seq, target, cust_no, cust_nm, rec_nm, sex_cd, cust_attr, acct_no, "
    "gds_nm, link_acct_no, tx_seq, reg_dttm, tx_chnl, aftr_bal, recv_nm FROM valid")
REJECT_BAD_PAIRS_SQL = (f"WITH {PROJECTED} SELECT route, key, seq, master_line, detail_line, reason "
                        "FROM proj WHERE reason IS NOT NULL")
SUPPRESS_REPEATS_SQL = f"WITH {PAIRED} SELECT seq, route, key FROM acts WHERE action = 'suppressed'"
PENDING_LINES_REPORT_SQL = f"WITH {PENDING} SELECT route, key, seq, line FROM pending"
PAIR_ROLE_CHECK_SQL = (
    f"WITH {PAIRED} SELECT route, key, seq, split_part(master_line, ',', 1) AS master_tag, "
    "split_part(detail_line, ',', 1) AS detail_tag, "
    "(split_part(master_line, ',', 1), split_part(detail_line, ',', 1)) IN "
    "(('고객', '고객상세'), ('계좌', '연결계좌'), ('거래내역', '상세거래내역')) AS roles_ok "
    "FROM em WHERE detail_line IS NOT NULL")
LATE_LINK_ACCOUNTS_SQL = (
    f"WITH {PENDING}, alone AS (SELECT key, min(seq) AS first_alone FROM em "
    "WHERE route = 2 AND detail_line IS NULL GROUP BY key) "
    "SELECT p.key AS acct_no, string_split(rtrim(p.line, ','), ',')[4] AS link_acct_no, "
    "p.seq AS link_seq FROM pending p JOIN alone a ON a.key = p.key "
    "WHERE p.route = 2 AND split_part(p.line, ',', 1) = '연결계좌' AND a.first_alone < p.seq")
PADDED_KEY_MISMATCH_SQL = (
    f"WITH {PENDING}, g AS (SELECT key, split_part(line, ',', 2) AS acct_no, "
    "split_part(line, ',', 3) AS s FROM pending WHERE route = 3) "
    "SELECT acct_no, TRY_CAST(s AS BIGINT) AS tx_seq, list_sort(list(DISTINCT key)) AS keys "
    "FROM g WHERE regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL "
    "GROUP BY acct_no, TRY_CAST(s AS BIGINT) HAVING count(DISTINCT key) >= 2")
ROLE_JOIN_SQL = (
    f"WITH {PARSED}, r AS (SELECT route, key, "
    "arg_min(struct_pack(seq := seq, line := line), seq) FILTER (WHERE tag = CASE route "
    "WHEN 1 THEN '고객' WHEN 2 THEN '계좌' ELSE '거래내역' END) AS m, "
    "arg_min(struct_pack(seq := seq, line := line), seq) FILTER (WHERE tag = CASE route "
    "WHEN 1 THEN '고객상세' WHEN 2 THEN '연결계좌' ELSE '상세거래내역' END) AS d "
    "FROM parsed WHERE reason IS NULL GROUP BY route, key) "
    "SELECT route, key, m.seq AS master_seq, m.line AS master_line, d.seq AS detail_seq, "
    "d.line AS detail_line FROM r WHERE m IS NOT NULL AND (d IS NOT NULL OR (route = 2 AND "
    "coalesce(string_split(rtrim(m.line, ','), ',')[5] <> '세이프박스', false)))")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and rejected pairs counted per stage, route and reason:
    the data-quality view of one load."""
    parsed = parsed_log(spark, data_dir)
    lines = (routing.rejected_lines(parsed)
             .select(F.lit("line").alias("stage"), F.lit(None).cast("int").alias("route"), "reason"))
    pairs = entities.rejected_pairs(log_projection(spark, data_dir)).select(
        F.lit("pair").alias("stage"), "route", "reason")
    return (lines.unionByName(pairs).groupBy("stage", "route", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


REJECT_SUMMARY_SQL = (
    f"WITH {PROJECTED}, r AS (SELECT 'line' AS stage, NULL::INTEGER AS route, reason FROM parsed "
    "WHERE reason IS NOT NULL UNION ALL SELECT 'pair', route, reason FROM proj "
    "WHERE reason IS NOT NULL) SELECT stage, route, reason, count(*) AS n FROM r "
    "GROUP BY stage, route, reason")
PAIR_ARRIVAL_GAP_SQL = (
    f"WITH {PAIRED}, g AS (SELECT route, seq - max(CASE WHEN action = 'pending' THEN seq END) "
    "OVER (PARTITION BY route, key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap, action FROM acts) SELECT route, count(*) AS pairs, min(gap) AS min_gap, "
    "avg(gap) AS avg_gap, max(gap) AS max_gap FROM g WHERE action = 'paired' GROUP BY route")
