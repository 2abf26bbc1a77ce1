"""Results do not depend on the session time zone (here one with daylight-saving rules)."""

import pytest

from pitwall.plans import device_jobs, log_jobs, publish_jobs, store_jobs
from tests.compare import assert_same

CASES = [
    (device_jobs.device_minute_stats, device_jobs.DEVICE_MINUTE_STATS_SQL),
    (device_jobs.device_daily_summary, device_jobs.DEVICE_DAILY_SUMMARY_SQL),
    (device_jobs.late_arrival_report, device_jobs.LATE_ARRIVAL_REPORT_SQL),
    (log_jobs.topic_volume_by_hour, log_jobs.TOPIC_VOLUME_BY_HOUR_SQL),
    (log_jobs.topic_retention_trim, log_jobs.TOPIC_RETENTION_TRIM_SQL),
    (publish_jobs.timestamp_format, publish_jobs.TIMESTAMP_FORMAT_SQL),
    (publish_jobs.telemetry_generate, publish_jobs.TELEMETRY_GENERATE_SQL),
    (store_jobs.store_time_range_lookup, store_jobs.STORE_TIME_RANGE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_in_new_york(spark, sf001, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = job(spark, sf001)
        assert_same(df, sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
