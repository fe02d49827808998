"""Shared pieces of the DuckDB SQL that states the jobs' results.

Each job module keeps its own result query as a constant beside the code
(``*_SQL``); these fragments are the common table expressions they build on,
over tables registered under their own names.  Lists are 1-based in DuckDB,
so field ``i`` of a split line is ``f[i + 1]``.
"""

from __future__ import annotations

TX_TAGS = "('거래내역', '상세거래내역')"


def split(expr: str) -> str:
    """Fields of a line: split at every comma, trailing empty fields dropped;
    an empty line is one empty field."""
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ',') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, ','), ',') END)")


def strip_cr(expr: str) -> str:
    return f"(CASE WHEN suffix({expr}, chr(13)) THEN left({expr}, length({expr}) - 1) ELSE {expr} END)"


def tag(expr: str) -> str:
    return f"split_part({expr}, ',', 1)"


ROUTE_OF_F0 = ("CASE f[1] WHEN '고객' THEN 1 WHEN '고객상세' THEN 1 WHEN '계좌' THEN 2 "
               "WHEN '연결계좌' THEN 2 WHEN '거래내역' THEN 3 WHEN '상세거래내역' THEN 3 ELSE 1 END")

KEY_OF_F = (f"CASE WHEN len(f) < 2 THEN NULL WHEN f[1] IN {TX_TAGS} AND len(f) < 3 THEN NULL "
            f"WHEN f[1] IN {TX_TAGS} THEN f[2] || '-' || f[3] ELSE f[2] END")

REASON_OF_F = (f"CASE WHEN len(f) < 2 OR (f[1] IN {TX_TAGS} AND len(f) < 3) THEN 'no_key' "
               "WHEN f[1] = '계좌' AND len(f) < 5 THEN 'no_product' END")

INT_OF = ("CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END")


def to_int(expr: str) -> str:
    return "(" + INT_OF.format(x=expr) + ")"


def to_ts(expr: str) -> str:
    """yyyy-M-d HH:mm:ss[.f] as a timestamp, NULL when malformed or impossible."""
    pat = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?"

    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({expr}, '^{pat}$', {i}) AS INTEGER)"
    frac = f"TRY_CAST(rpad(left(regexp_extract({expr}, '^{pat}$', 8), 6), 6, '0') AS INTEGER)"
    base = (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {g(1)}, {g(2)}, {g(3)}, "
            f"{g(4)}, {g(5)}, {g(6)}), '%Y-%m-%d %H:%M:%S')")
    return (f"(CASE WHEN regexp_full_match({expr}, '{pat}') AND {g(4)} <= 23 AND {g(6)} <= 59 "
            f"THEN {base} + to_microseconds({frac}) END)")


# The log without trailing CRs, split, keyed, routed and checked.
PARSED = f"""
log AS (
  SELECT seq, {strip_cr('line')} AS line FROM app_log
),
parsed AS (
  SELECT seq, line, f, {tag('line')} AS tag, {KEY_OF_F} AS key, {ROUTE_OF_F0} AS route,
         {REASON_OF_F} AS reason,
         coalesce(f[1] = '계좌' AND f[5] <> '세이프박스', false) AS standalone
  FROM (SELECT seq, line, {split('line')} AS f FROM log)
)"""

# Pairing: a row starts a segment when it is its key's first, repeats the
# previous line or follows a standalone line; odd positions pair with the
# previous line, even ones wait (or stand alone).
PAIRED = PARSED + """,
pl AS (SELECT route, key, seq, line, standalone FROM parsed WHERE reason IS NULL),
w1 AS (
  SELECT *, row_number() OVER w AS rn, lag(line) OVER w AS prev_line,
         lag(standalone) OVER w AS prev_sa
  FROM pl WINDOW w AS (PARTITION BY route, key ORDER BY seq)
),
w2 AS (
  SELECT *, CASE WHEN rn = 1 OR line = prev_line OR coalesce(prev_sa, false) THEN rn END AS start_rn
  FROM w1
),
w3 AS (
  SELECT *,
    max(start_rn) OVER (PARTITION BY route, key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
    max(start_rn) OVER (PARTITION BY route, key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seg_before
  FROM w2
),
acts AS (
  SELECT *, CASE WHEN (rn - seg) % 2 = 1 THEN 'paired'
                 WHEN standalone THEN 'alone'
                 WHEN line = prev_line AND (rn - 1 - seg_before) % 2 = 0 THEN 'suppressed'
                 ELSE 'pending' END AS action,
         split_part(prev_line, ',', 1) =
           CASE route WHEN 1 THEN '고객' WHEN 2 THEN '계좌' ELSE '거래내역' END AS prev_is_master
  FROM w3
),
em AS (
  SELECT route, key, seq,
         CASE WHEN action = 'alone' THEN line WHEN prev_is_master THEN prev_line ELSE line END
           AS master_line,
         CASE WHEN action = 'alone' THEN NULL WHEN prev_is_master THEN line ELSE prev_line END
           AS detail_line
  FROM acts WHERE action IN ('paired', 'alone')
)"""

# Emissions projected to typed rows with a reject reason.
PROJECTED = PAIRED + f""",
sp AS (SELECT *, {split('master_line')} AS m, {split('detail_line')} AS d FROM em),
typed AS (
  SELECT *, {to_int('m[3]')} AS i_seq, {to_int('m[6]')} AS i_bal, {to_ts('m[4]')} AS t_reg FROM sp
),
proj AS (
  SELECT route, key, seq, master_line, detail_line,
    CASE route WHEN 1 THEN 'customer' WHEN 2 THEN 'account' ELSE 'transaction' END AS target,
    CASE
      WHEN route = 1 AND (m[4] IS NULL OR d[4] IS NULL OR d[5] IS NULL) THEN 'missing_field'
      WHEN route = 2 AND (m[4] IS NULL OR m[5] IS NULL OR (d IS NOT NULL AND d[4] IS NULL))
        THEN 'missing_field'
      WHEN route = 3 AND (m[3] IS NULL OR m[4] IS NULL OR m[5] IS NULL OR m[6] IS NULL
                          OR d[5] IS NULL) THEN 'missing_field'
      WHEN route = 3 AND (i_seq IS NULL OR i_bal IS NULL) THEN 'bad_integer'
      WHEN route = 3 AND t_reg IS NULL THEN 'bad_timestamp'
    END AS reason,
    CASE WHEN route IN (1, 2) THEN CASE route WHEN 1 THEN m[2] ELSE m[4] END END AS cust_no,
    CASE WHEN route = 1 THEN m[4] END AS cust_nm,
    CASE WHEN route = 1 THEN coalesce(m[5], '') END AS rec_nm,
    CASE WHEN route = 1 THEN d[4] END AS sex_cd,
    CASE WHEN route = 1 THEN d[5] END AS cust_attr,
    CASE WHEN route IN (2, 3) THEN m[2] END AS acct_no,
    CASE WHEN route = 2 THEN m[5] END AS gds_nm,
    CASE WHEN route = 2 THEN coalesce(d[4], '') END AS link_acct_no,
    CASE WHEN route = 3 THEN i_seq END AS tx_seq,
    CASE WHEN route = 3 THEN t_reg END AS reg_dttm,
    CASE WHEN route = 3 THEN m[5] END AS tx_chnl,
    CASE WHEN route = 3 THEN i_bal END AS aftr_bal,
    CASE WHEN route = 3 THEN d[5] END AS recv_nm
  FROM typed
),
valid AS (SELECT * FROM proj WHERE reason IS NULL)"""

# The three tables after loading the first valid row of each absent key.
FINAL = PROJECTED + """,
new_c AS (
  SELECT cust_no, arg_min(struct_pack(cust_nm, rec_nm, sex_cd, cust_attr), seq) AS r
  FROM valid WHERE route = 1 AND cust_no NOT IN (SELECT cust_no FROM prior_customer)
  GROUP BY cust_no
),
final_customer AS (
  SELECT cust_no, cust_nm, rec_nm, sex_cd, cust_attr FROM prior_customer
  UNION ALL
  SELECT cust_no, r.cust_nm, r.rec_nm, r.sex_cd, r.cust_attr FROM new_c
),
new_a AS (
  SELECT acct_no, arg_min(struct_pack(cust_no, gds_nm, link_acct_no), seq) AS r
  FROM valid WHERE route = 2 AND acct_no NOT IN (SELECT acct_no FROM prior_account)
  GROUP BY acct_no
),
final_account AS (
  SELECT acct_no, cust_no, gds_nm, link_acct_no FROM prior_account
  UNION ALL
  SELECT acct_no, r.cust_no, r.gds_nm, r.link_acct_no FROM new_a
),
new_t AS (
  SELECT v.acct_no, v.tx_seq,
         arg_min(struct_pack(reg_dttm := v.reg_dttm, tx_chnl := v.tx_chnl,
                             aftr_bal := v.aftr_bal, recv_nm := v.recv_nm), v.seq) AS r
  FROM valid v ANTI JOIN prior_transaction p ON v.acct_no = p.acct_no AND v.tx_seq = p.tx_seq
  WHERE v.route = 3
  GROUP BY v.acct_no, v.tx_seq
),
final_transaction AS (
  SELECT acct_no, tx_seq, CAST(reg_dttm AS TIMESTAMP) AS reg_dttm, tx_chnl, aftr_bal, recv_nm
  FROM prior_transaction
  UNION ALL
  SELECT acct_no, tx_seq, r.reg_dttm, r.tx_chnl, r.aftr_bal, r.recv_nm FROM new_t
)"""

# Pending lines after the whole log: keys whose last row leaves them waiting,
# with the latest row that became pending.
PENDING = PAIRED + """,
pend AS (
  SELECT route, key, arg_max(action IN ('pending', 'suppressed'), seq) AS ends_pending,
         arg_max(struct_pack(seq := seq, line := line),
                 CASE WHEN action = 'pending' THEN seq END) AS p
  FROM acts GROUP BY route, key
),
pending AS (SELECT route, key, p.seq AS seq, p.line AS line FROM pend WHERE ends_pending)"""
