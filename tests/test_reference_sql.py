"""Jobs whose answer plain SQL can state, compared with their DuckDB reference SQL."""

import pytest

from pitwall.plans import log_jobs, publish_jobs, store_jobs
from tests.compare import assert_same

CASES = [
    (log_jobs.row_key, log_jobs.ROW_KEY_SQL),
    (log_jobs.topic_filter, log_jobs.TOPIC_FILTER_SQL),
    (log_jobs.topic_replay, log_jobs.TOPIC_REPLAY_SQL),
    (log_jobs.topic_union, log_jobs.TOPIC_UNION_SQL),
    (log_jobs.topic_retention_trim, log_jobs.TOPIC_RETENTION_TRIM_SQL),
    (log_jobs.envelope_repeat_rows, log_jobs.ENVELOPE_REPEAT_ROWS_SQL),
    (log_jobs.offset_gap_report, log_jobs.OFFSET_GAP_REPORT_SQL),
    (log_jobs.topic_volume_by_hour, log_jobs.TOPIC_VOLUME_BY_HOUR_SQL),
    (log_jobs.duplicate_payload_groups, log_jobs.DUPLICATE_PAYLOAD_GROUPS_SQL),
    (store_jobs.table_scan, store_jobs.TABLE_SCAN_SQL),
    (store_jobs.device_history_lookup, store_jobs.DEVICE_HISTORY_LOOKUP_SQL),
    (store_jobs.store_time_range_lookup, store_jobs.STORE_TIME_RANGE_LOOKUP_SQL),
    (store_jobs.store_device_latest, store_jobs.STORE_DEVICE_LATEST_SQL),
    (store_jobs.store_export_by_day, store_jobs.STORE_EXPORT_BY_DAY_SQL),
    (store_jobs.store_compaction, store_jobs.STORE_COMPACTION_SQL),
    (store_jobs.table_upsert, store_jobs.TABLE_UPSERT_SQL),
    (store_jobs.table_append, store_jobs.TABLE_APPEND_SQL),
    (store_jobs.table_create, store_jobs.TABLE_CREATE_SQL),
    (store_jobs.table_reset, store_jobs.TABLE_RESET_SQL),
    (publish_jobs.json_encode, publish_jobs.JSON_ENCODE_SQL),
    (publish_jobs.timestamp_format, publish_jobs.TIMESTAMP_FORMAT_SQL),
    (publish_jobs.topic_publish, publish_jobs.TOPIC_PUBLISH_SQL),
    (publish_jobs.publish_ingest_roundtrip, publish_jobs.PUBLISH_INGEST_ROUNDTRIP_SQL),
    (publish_jobs.telemetry_generate, publish_jobs.TELEMETRY_GENERATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
