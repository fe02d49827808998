"""Line-level jobs over the application log: scanning, splitting, keying,
routing, casting and census.

Each function takes a Spark session and the data folder holding
``app_log.parquet`` and returns a DataFrame.  All of them are narrow
projections of the scan except the census and grouping jobs, which aggregate
with a map-side partial aggregate before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions import casts
from logmend.functions import fields as fl
from logmend.operators import routing
from logmend.session import written
from logmend.sources.tables import read_table, spread
from logmend.sources.topic import DEFAULT_TOPIC
from logmend.plans.sql_fragments import PARSED, to_int, to_ts



def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as ``seq, line`` with one trailing CR removed from each line."""
    return routing.clean_lines(spread(read_table(spark, data_dir, "app_log").select("seq", "line")))


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with fields, tag, key, route, standalone flag and reject reason."""
    return routing.parse_lines(read_log(spark, data_dir))


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line from the start, with its arrival order."""
    return read_log(spark, data_dir)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split at every comma, trailing empty fields dropped."""
    return read_log(spark, data_dir).select("seq", fl.split_fields("line").alias("fields"))


def split_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's type tag: the text before its first comma."""
    return read_log(spark, data_dir).select("seq", fl.split_tag("line").alias("tag"))


def derive_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's entity key (NULL when the line has too few fields)."""
    return parsed_log(spark, data_dir).select("seq", "key")


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed lines with their route; unknown tags go to route 1."""
    return routing.keyed_lines(parsed_log(spark, data_dir)).select("seq", "key", "line", "route")


def route_filter(spark: SparkSession, data_dir: str, route: int = 3) -> DataFrame:
    """The routed lines of one route (transactions by default)."""
    return classify_records(spark, data_dir).where(F.col("route") == route)


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and key, the number of lines and their texts in arrival order.

    The lines of a key are gathered into one array by definition of the
    result, so a key's lines must fit one row.
    """
    routed = classify_records(spark, data_dir)
    return (
        routed.groupBy("route", "key")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("_l"))
        .select("route", "key", "n", F.col("_l.line").alias("lines"))
    )


def standalone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account-route line, whether it needs no link."""
    parsed = routing.keyed_lines(parsed_log(spark, data_dir))
    return parsed.where(F.col("route") == 2).select("seq", "standalone")


def optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optional recommender name of each customer line, '' when absent."""
    parsed = parsed_log(spark, data_dir)
    return (parsed.where(F.col("tag") == fl.CUSTOMER_TAG)
            .select("seq", fl.optional_field("fields", 4).alias("rec_nm")))


def _transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_log(spark, data_dir).where(F.col("tag") == fl.TRANSACTION_TAG)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence number and balance of each transaction line as 32-bit ints."""
    return _transaction_lines(spark, data_dir).select(
        "seq",
        casts.to_int32(fl.field("fields", 2)).alias("tx_seq"),
        casts.to_int32(fl.field("fields", 5)).alias("aftr_bal"),
    )


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration time of each transaction line as a zoneless timestamp."""
    return _transaction_lines(spark, data_dir).select(
        "seq", casts.to_timestamp_ntz(fl.field("fields", 3)).alias("reg_dttm"))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debugging text forms of keyed and routed records."""
    routed = classify_records(spark, data_dir)
    return routed.select(
        "seq",
        fl.format_app_record("key", "line").alias("app_text"),
        fl.format_event_record("key", "line", "route").alias("event_text"),
    )


def tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and keyed lines per type tag, with the tag's route."""
    parsed = parsed_log(spark, data_dir)
    return (parsed.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("key").alias("keyed"))
            .select("tag", fl.route_of("tag").alias("route"), "lines", "keyed"))


def encode_records(spark: SparkSession, data_dir: str,
                   topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed lines as topic records with UTF-8 key and value bytes."""
    keyed = routing.keyed_lines(parsed_log(spark, data_dir))
    return keyed.select(
        "seq", F.lit(topic).alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line rejected before pairing, with its reason."""
    return written(routing.rejected_lines(parsed_log(spark, data_dir)), "rejected-lines")


def approx_keys_per_route(spark: SparkSession, data_dir: str,
                          rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of the distinct keys per route.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small
    shuffle however large the log; ``rsd`` 0.01 keeps it well within 5%.
    """
    routed = classify_records(spark, data_dir)
    return (routed.groupBy("route")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("key", rsd).cast("double").alias("est_keys")))


# DuckDB SQL stating each job's result over the input tables.

LOG_SCAN_SQL = f"WITH {PARSED} SELECT seq, line FROM log"
SPLIT_FIELDS_SQL = f"WITH {PARSED} SELECT seq, f AS fields FROM parsed"
SPLIT_TAG_SQL = f"WITH {PARSED} SELECT seq, tag FROM parsed"
DERIVE_KEY_SQL = f"WITH {PARSED} SELECT seq, key FROM parsed"
CLASSIFY_RECORDS_SQL = f"WITH {PARSED} SELECT seq, key, line, route FROM parsed WHERE key IS NOT NULL"
ROUTE_FILTER_SQL = (f"WITH {PARSED} SELECT seq, key, line, route FROM parsed "
                    "WHERE key IS NOT NULL AND route = 3")
KEY_BY_SQL = (f"WITH {PARSED} SELECT route, key, count(*) AS n, list(line ORDER BY seq) AS lines "
              "FROM parsed WHERE key IS NOT NULL GROUP BY route, key")
STANDALONE_FILTER_SQL = (f"WITH {PARSED} SELECT seq, standalone FROM parsed "
                         "WHERE key IS NOT NULL AND route = 2")
OPTIONAL_FIELD_SQL = f"WITH {PARSED} SELECT seq, coalesce(f[5], '') AS rec_nm FROM parsed WHERE tag = '고객'"
CAST_INTEGERS_SQL = (f"WITH {PARSED} SELECT seq, {to_int('f[3]')} AS tx_seq, "
                     f"{to_int('f[6]')} AS aftr_bal FROM parsed WHERE tag = '거래내역'")
CAST_TIMESTAMPS_SQL = (f"WITH {PARSED} SELECT seq, {to_ts('f[4]')} AS reg_dttm "
                       "FROM parsed WHERE tag = '거래내역'")
FORMAT_RECORDS_SQL = (
    f"WITH {PARSED} SELECT seq, "
    "'AppLog{key=''' || key || ''', value=''' || line || '''}' AS app_text, "
    "'Event{key=''' || key || ''', value=''' || line || ''', gubun=''' || CAST(route AS VARCHAR) "
    "|| '''}' AS event_text FROM parsed WHERE key IS NOT NULL")
TAG_CENSUS_SQL = (
    f"WITH {PARSED} SELECT tag, CASE tag WHEN '계좌' THEN 2 WHEN '연결계좌' THEN 2 "
    "WHEN '거래내역' THEN 3 WHEN '상세거래내역' THEN 3 ELSE 1 END AS route, "
    "count(*) AS lines, count(key) AS keyed FROM parsed GROUP BY tag")
ENCODE_RECORDS_SQL = (f"WITH {PARSED} SELECT seq, 'AppEvent' AS topic, encode(key) AS key, "
                      "encode(line) AS value FROM parsed WHERE key IS NOT NULL")
QUARANTINE_BAD_LINES_SQL = f"WITH {PARSED} SELECT seq, line, reason FROM parsed WHERE reason IS NOT NULL"
