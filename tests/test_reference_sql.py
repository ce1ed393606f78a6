"""Each report equals its reference SQL over the same tables."""

from __future__ import annotations

import pytest

from rivulet.plans import storage_reports as sr
from rivulet.plans import stream_jobs as sj
from rivulet.plans import topic_reports as tr

from compare import assert_same

CASES = {
    "topic_message_decode": (tr.topic_message_decode, tr.TOPIC_MESSAGE_DECODE_SQL),
    "tumbling_window_assign": (tr.tumbling_window_assign, tr.TUMBLING_WINDOW_ASSIGN_SQL),
    "sliding_window_assign": (tr.sliding_window_assign, tr.SLIDING_WINDOW_ASSIGN_SQL),
    "key_window_stats": (tr.key_window_stats, tr.KEY_WINDOW_STATS_SQL),
    "top_keys_per_hour": (tr.top_keys_per_hour, tr.TOP_KEYS_PER_HOUR_SQL),
    "hot_key_share": (tr.hot_key_share, tr.HOT_KEY_SHARE_SQL),
    "distinct_keys_per_window": (tr.distinct_keys_per_window, tr.DISTINCT_KEYS_PER_WINDOW_SQL),
    "sliding_sum_per_key": (tr.sliding_sum_per_key, tr.SLIDING_SUM_PER_KEY_SQL),
    "window_count_anomaly": (tr.window_count_anomaly, tr.WINDOW_COUNT_ANOMALY_SQL),
    "match_rate_per_window": (tr.match_rate_per_window, tr.MATCH_RATE_PER_WINDOW_SQL),
    "partition_throughput": (tr.partition_throughput, tr.PARTITION_THROUGHPUT_SQL),
    "event_time_audit": (tr.event_time_audit, tr.EVENT_TIME_AUDIT_SQL),
    "late_arrival_profile": (tr.late_arrival_profile, tr.LATE_ARRIVAL_PROFILE_SQL),
    "offset_gap_audit": (tr.offset_gap_audit, tr.OFFSET_GAP_AUDIT_SQL),
    "retry_duplicate_report": (tr.retry_duplicate_report, tr.RETRY_DUPLICATE_REPORT_SQL),
    "redelivered_rows_removed": (tr.redelivered_rows_removed, tr.REDELIVERED_ROWS_REMOVED_SQL),
    "lookup_conflicts": (tr.lookup_conflicts, tr.LOOKUP_CONFLICTS_SQL),
    "unmatched_keys_report": (tr.unmatched_keys_report, tr.UNMATCHED_KEYS_REPORT_SQL),
    "topic_snapshot_range": (tr.topic_snapshot_range, tr.TOPIC_SNAPSHOT_RANGE_SQL),
    "stream_static_left_join": (sj.stream_static_left_join, tr.STREAM_STATIC_LEFT_JOIN_SQL),
    "daily_active_keys_enriched": (sj.daily_active_keys_enriched, tr.DAILY_ACTIVE_KEYS_ENRICHED_SQL),
    "sliding_count_complete": (sj.sliding_count_complete, tr.SLIDING_COUNT_COMPLETE_SQL),
    "sliding_count_closed": (sj.sliding_count_closed, tr.SLIDING_COUNT_CLOSED_SQL),
    "session_windows_per_key": (sj.session_windows_per_key, tr.SESSION_WINDOWS_PER_KEY_SQL),
    "topic_latest_per_key_upsert": (sj.topic_latest_per_key_upsert, tr.TOPIC_LATEST_PER_KEY_UPSERT_SQL),
    "archive_topic_parquet": (sj.archive_topic_parquet, tr.ARCHIVE_TOPIC_PARQUET_SQL),
    "malformed_message_quarantine": (sj.malformed_message_quarantine, tr.MALFORMED_MESSAGE_QUARANTINE_SQL),
    "checkpoint_growth_report": (sr.checkpoint_growth_report, sr.CHECKPOINT_GROWTH_REPORT_SQL),
    "checkpoint_growth_forecast": (sr.checkpoint_growth_forecast, sr.CHECKPOINT_GROWTH_FORECAST_SQL),
    "checkpoint_retention_report": (sr.checkpoint_retention_report, sr.CHECKPOINT_RETENTION_REPORT_SQL),
    "storage_churn": (sr.storage_churn, sr.STORAGE_CHURN_SQL),
    "small_files_report": (sr.small_files_report, sr.SMALL_FILES_REPORT_SQL),
    "state_partition_skew": (sr.state_partition_skew, sr.STATE_PARTITION_SKEW_SQL),
    "file_metadata_scan": (sr.file_metadata_scan, sr.FILE_METADATA_SCAN_SQL),
    "storage_usage_rollup": (sr.storage_usage_rollup, sr.STORAGE_USAGE_ROLLUP_SQL),
    "size_label": (sr.size_label, sr.SIZE_LABEL_SQL),
    "text_line_scan": (sr.text_line_scan, sr.TEXT_LINE_SCAN_SQL),
    "sink_commit_audit": (sr.sink_commit_audit, sr.SINK_COMMIT_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables), tables, sql)
