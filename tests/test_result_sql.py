"""Each job against the DuckDB SQL that states its result."""

import os

import duckdb
import pytest

from logmend.plans import events, history, links, packages, pairing, parsing, tables, topic
from tests.helpers import assert_same, norm

TABLES = ["app_log", "wire_records", "timed_values", "counted_values", "login_events",
          "pkg_manifest", "pkg_listing", "pkg_snapshots", "prior_customer", "prior_account",
          "prior_transaction"]

CASES = {
    "log_scan": (parsing.log_scan, parsing.LOG_SCAN_SQL),
    "split_fields": (parsing.split_fields, parsing.SPLIT_FIELDS_SQL),
    "split_tag": (parsing.split_tag, parsing.SPLIT_TAG_SQL),
    "derive_key": (parsing.derive_key, parsing.DERIVE_KEY_SQL),
    "classify_records": (parsing.classify_records, parsing.CLASSIFY_RECORDS_SQL),
    "route_filter": (parsing.route_filter, parsing.ROUTE_FILTER_SQL),
    "key_by": (parsing.key_by, parsing.KEY_BY_SQL),
    "standalone_filter": (parsing.standalone_filter, parsing.STANDALONE_FILTER_SQL),
    "optional_field": (parsing.optional_field, parsing.OPTIONAL_FIELD_SQL),
    "cast_integers": (parsing.cast_integers, parsing.CAST_INTEGERS_SQL),
    "cast_timestamps": (parsing.cast_timestamps, parsing.CAST_TIMESTAMPS_SQL),
    "format_records": (parsing.format_records, parsing.FORMAT_RECORDS_SQL),
    "tag_census": (parsing.tag_census, parsing.TAG_CENSUS_SQL),
    "encode_records": (parsing.encode_records, parsing.ENCODE_RECORDS_SQL),
    "quarantine_bad_lines": (parsing.quarantine_bad_lines, parsing.QUARANTINE_BAD_LINES_SQL),
    "customer_join": (pairing.customer_join, pairing.CUSTOMER_JOIN_SQL),
    "account_join": (pairing.account_join, pairing.ACCOUNT_JOIN_SQL),
    "transaction_join": (pairing.transaction_join, pairing.TRANSACTION_JOIN_SQL),
    "first_per_key": (pairing.first_per_key, pairing.FIRST_PER_KEY_SQL),
    "project_entities": (pairing.project_entities, pairing.PROJECT_ENTITIES_SQL),
    "reject_bad_pairs": (pairing.reject_bad_pairs, pairing.REJECT_BAD_PAIRS_SQL),
    "suppress_repeats": (pairing.suppress_repeats, pairing.SUPPRESS_REPEATS_SQL),
    "pending_lines_report": (pairing.pending_lines_report, pairing.PENDING_LINES_REPORT_SQL),
    "pair_role_check": (pairing.pair_role_check, pairing.PAIR_ROLE_CHECK_SQL),
    "late_link_accounts": (pairing.late_link_accounts, pairing.LATE_LINK_ACCOUNTS_SQL),
    "padded_key_mismatch": (pairing.padded_key_mismatch, pairing.PADDED_KEY_MISMATCH_SQL),
    "role_join": (pairing.role_join, pairing.ROLE_JOIN_SQL),
    "reject_summary": (pairing.reject_summary, pairing.REJECT_SUMMARY_SQL),
    "pair_arrival_gap": (pairing.pair_arrival_gap, pairing.PAIR_ARRIVAL_GAP_SQL),
    "customer_sink": (tables.customer_sink, tables.CUSTOMER_SINK_SQL),
    "account_sink": (tables.account_sink, tables.ACCOUNT_SINK_SQL),
    "transaction_sink": (tables.transaction_sink, tables.TRANSACTION_SINK_SQL),
    "backfill_log_to_tables": (tables.backfill_log_to_tables, tables.BACKFILL_LOG_TO_TABLES_SQL),
    "conflicting_reloads": (tables.conflicting_reloads, tables.CONFLICTING_RELOADS_SQL),
    "account_latest_balance": (tables.account_latest_balance, tables.ACCOUNT_LATEST_BALANCE_SQL),
    "channel_daily_counts": (tables.channel_daily_counts, tables.CHANNEL_DAILY_COUNTS_SQL),
    "customer_account_summary": (tables.customer_account_summary,
                                 tables.CUSTOMER_ACCOUNT_SUMMARY_SQL),
    "linked_account_groups": (links.linked_account_groups, links.LINKED_ACCOUNT_GROUPS_SQL),
    "customer_history": (history.customer_history, history.CUSTOMER_HISTORY_SQL),
    "customer_daily_balance": (history.customer_daily_balance, history.CUSTOMER_DAILY_BALANCE_SQL),
    "topic_source": (topic.topic_source, topic.TOPIC_SOURCE_SQL),
    "topic_duplicates": (topic.topic_duplicates, topic.TOPIC_DUPLICATES_SQL),
    "tumbling_sum": (events.tumbling_sum, events.TUMBLING_SUM_SQL),
    "sliding_window": (events.sliding_window, events.SLIDING_WINDOW_SQL),
    "session_window": (events.session_window, events.SESSION_WINDOW_SQL),
    "keyed_reduce": (events.keyed_reduce, events.KEYED_REDUCE_SQL),
    "count_window": (events.count_window, events.COUNT_WINDOW_SQL),
    "count_window_average": (events.count_window_average, events.COUNT_WINDOW_AVERAGE_SQL),
    "watermark_late_data": (events.watermark_late_data, events.WATERMARK_LATE_DATA_SQL),
    "event_pattern": (events.event_pattern, events.EVENT_PATTERN_SQL),
    "fail_then_fail_pattern": (events.fail_then_fail_pattern, events.FAIL_THEN_FAIL_PATTERN_SQL),
    "manifest_reconcile": (packages.manifest_reconcile, packages.MANIFEST_RECONCILE_SQL),
    "snapshot_new_keys": (packages.snapshot_new_keys, packages.SNAPSHOT_NEW_KEYS_SQL),
    "snapshot_merge": (packages.snapshot_merge, packages.SNAPSHOT_MERGE_SQL),
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duck(data_dir)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, data_dir, con, name):
    from collections import Counter
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols
    want = Counter(tuple(norm(v) for v in row) for row in res.fetchall())
    assert_same(got, want)
