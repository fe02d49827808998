"""Event-time analytics over terminal values, counted values and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import patterns, windows
from logmend.session import written
from logmend.sources.tables import read_table

# Allowed disorder of the watermark and size of the tumbling windows.
WATERMARK_DELAY_S = 20
WINDOW_SIZE_S = 5


def timed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_values").select("key", "v", "ts", "arrival")


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's value sum in consecutive 5-second windows."""
    return windows.tumbling_sum(timed_values(spark, data_dir), "key", "ts", "v",
                                f"{WINDOW_SIZE_S} seconds")


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's values in 10-second windows starting every 5 seconds."""
    return windows.sliding_sum(timed_values(spark, data_dir), "key", "ts", "v",
                               "10 seconds", "5 seconds")


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's sessions, closed by 5 seconds without activity."""
    return windows.session_sum(timed_values(spark, data_dir), "key", "ts", "v", 5)


def keyed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's row count, value count, sum, minimum and maximum."""
    return windows.keyed_reduce(timed_values(spark, data_dir), "key", "v")


def counted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counted_values").select("seq", "key", "v")


def count_window(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Sums of each key's consecutive full windows of three values."""
    values = counted_values(spark, data_dir)
    return windows.count_window_sum(values, "key", "seq", "v", size, row_bound=values.count())


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of every two consecutive values of a key."""
    values = counted_values(spark, data_dir)
    return windows.count_window_average(values, "key", "seq", "v", 2, row_bound=values.count())


def flagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal values with ``late``: dropped by the 20-second watermark."""
    return windows.late_flags(timed_values(spark, data_dir), "ts", "arrival",
                              WATERMARK_DELAY_S, WINDOW_SIZE_S)


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the watermark drops because their window had closed."""
    return (flagged_values(spark, data_dir).where(F.col("late"))
            .select("key", "v", "ts", "arrival"))


def watermarked_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window sums of the rows the watermark keeps, every window closed: what
    the streaming window sum has appended once its input is exhausted."""
    kept = flagged_values(spark, data_dir).where(~F.col("late"))
    return windows.tumbling_sum(kept, "key", "ts", "v", f"{WINDOW_SIZE_S} seconds")


def corrections(published: DataFrame, flagged: DataFrame) -> DataFrame:
    """The windows of ``flagged`` (see :func:`flagged_values`) that lost late rows:
    their sum in the ``published`` table, NULL if it has none, the number of late
    rows, and the sum over all rows.  Rows are summed anew, so corrections of a table
    that holds them already change nothing."""
    start = F.window("ts", f"{WINDOW_SIZE_S} seconds")
    complete = flagged.groupBy("key", start.alias("_w")).agg(
        F.count_if("late").alias("n_late"), F.sum(F.col("v").cast("bigint")).alias("sum_v")).where("n_late > 0").select(
        "key", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n_late", "sum_v")
    return complete.join(published.select("key", "window_start", F.col("sum_v").alias("published_sum")),
                         ["key", "window_start"], "left").select(
        "key", "window_start", "window_end", "published_sum", "n_late", "sum_v")


def corrected(published: DataFrame, changes: DataFrame) -> DataFrame:
    """``published`` with the sums of ``changes`` in place of its own."""
    return published.join(changes, ["key", "window_start"], "left_anti").unionByName(
        changes.select(*published.columns))


def correct_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the published window sums with the rows that came too late for the
    stream: write the corrected table and return what changed."""
    flagged = written(flagged_values(spark, data_dir), "flagged-values")
    kept = flagged.where(~F.col("late"))
    published = written(windows.tumbling_sum(kept, "key", "ts", "v", f"{WINDOW_SIZE_S} seconds"), "published-sums")
    changes = written(corrections(published, flagged), "corrections")
    written(corrected(published, changes), "corrected-sums")
    return changes


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events, each event id once (repeated deliveries are copies)."""
    return (read_table(spark, data_dir, "login_events")
            .select("event_id", "user_id", "event_type", "ts")
            .dropDuplicates(["event_id"]))


def _pattern(spark: SparkSession, data_dir: str, next_type: str | None) -> DataFrame:
    bound = read_table(spark, data_dir, "login_events").count()
    matches = patterns.next_event_matches(login_events(spark, data_dir), "user_id", "ts",
                                          "event_id", "event_type", 2.0, "fail", next_type,
                                          row_bound=bound)
    return matches.select("user_id", F.col("event_id").alias("first_event_id"),
                          F.col("ts").alias("first_ts"),
                          F.col("next_event_id"), F.col("next_ts"),
                          F.col("next_event_type").alias("next_type"))


def event_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed login and the user's directly next event within 2 s."""
    return _pattern(spark, data_dir, None)


def fail_then_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed login directly followed by another within 2 s."""
    return _pattern(spark, data_dir, "fail").drop("next_type")


# DuckDB SQL stating each job's result over the input tables.
_TV = "SELECT key, v, CAST(ts AS TIMESTAMP) AS ts, arrival, epoch_us(CAST(ts AS TIMESTAMP)) AS us FROM timed_values"
TUMBLING_SUM_SQL = f"""WITH t AS ({_TV})
SELECT key, make_timestamp(us - us % 5000000) AS window_start,
       make_timestamp(us - us % 5000000 + 5000000) AS window_end, sum(v)::BIGINT AS sum_v
FROM t GROUP BY key, us - us % 5000000"""
SLIDING_WINDOW_SQL = f"""WITH t AS ({_TV}),
w AS (SELECT key, v, us - us % 5000000 AS s FROM t
      UNION ALL SELECT key, v, us - us % 5000000 - 5000000 FROM t)
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS n, sum(v)::BIGINT AS sum_v FROM w GROUP BY key, s"""
SESSION_WINDOW_SQL = f"""WITH t AS ({_TV}),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY key ORDER BY us) <= 5000000
                     THEN 0 ELSE 1 END AS new_session FROM t),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY us
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*) AS n, sum(v)::BIGINT AS sum_v FROM s GROUP BY key, sid"""
KEYED_REDUCE_SQL = """SELECT key, count(*) AS n, count(v) AS n_v, sum(v)::BIGINT AS sum_v,
       min(v) AS min_v, max(v) AS max_v FROM timed_values GROUP BY key"""
COUNT_WINDOW_SQL = """WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS g
                   FROM counted_values)
SELECT key, min(seq) AS first_seq, max(seq) AS last_seq, sum(v)::BIGINT AS sum_v
FROM n GROUP BY key, g HAVING count(*) = 3"""
COUNT_WINDOW_AVERAGE_SQL = """WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS g
                   FROM counted_values)
SELECT key, max(seq) AS seq, CAST(trunc(sum(v) / 2) AS BIGINT) AS avg_v
FROM n GROUP BY key, g HAVING count(*) = 2"""
WATERMARK_LATE_DATA_SQL = f"""WITH t AS ({_TV}),
m AS (SELECT *, max(us) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS prior_max FROM t)
SELECT key, v, ts, arrival FROM m WHERE us - us % 5000000 + 5000000 <= prior_max - 20000000"""
_LOGINS = """SELECT DISTINCT event_id, user_id, event_type, CAST(ts AS TIMESTAMP) AS ts
             FROM login_events"""
_NEXT = f"""WITH e AS ({_LOGINS}),
n AS (SELECT *, lead(event_id) OVER w AS next_event_id, lead(ts) OVER w AS next_ts,
             lead(event_type) OVER w AS next_type
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))"""
EVENT_PATTERN_SQL = f"""{_NEXT}
SELECT user_id, event_id AS first_event_id, ts AS first_ts, next_event_id, next_ts, next_type
FROM n WHERE event_type = 'fail' AND next_event_id IS NOT NULL
  AND epoch_us(next_ts) - epoch_us(ts) < 2000000"""
FAIL_THEN_FAIL_PATTERN_SQL = f"""{_NEXT}
SELECT user_id, event_id AS first_event_id, ts AS first_ts, next_event_id, next_ts
FROM n WHERE event_type = 'fail' AND next_type = 'fail'
  AND epoch_us(next_ts) - epoch_us(ts) < 2000000"""
