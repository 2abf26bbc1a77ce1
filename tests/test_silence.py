"""Silence alerts: against SQL and across arrival orders, restarts and retried batches."""

import itertools
import json
from datetime import datetime, timedelta, timezone

import duckdb

from pitwall.plans.ingest_jobs import fresh_table
from pitwall.schemas import ENVELOPE_SCHEMA
from pitwall.sources import tables
from pitwall.sources.topic_log import write_log
from pitwall.sources.workspace import fresh_dir, materialize
from pitwall.streaming import silence

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
#: Made-up records: device (or none) and second of arrival.
RECORDS = [(1, 0), (1, 300), (1, 601), (1, 601), (2, 10), (2, 900), (None, 950), (3, 649), (3, 650), (1, 880), (None, 0), (2, 400), (4, 620)]


def records(spark, chosen):
    rows = [
        (None, json.dumps({"id": device} if device else {}).encode(), "t", 0, n, None if second is None else START + timedelta(seconds=second), 0)
        for n, (device, second) in enumerate(chosen)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def expected(chosen):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE records (id INT, us BIGINT)")
    start = int(START.timestamp()) * 1_000_000
    con.executemany("INSERT INTO records VALUES (?, ?)", [(device, start + second * 1_000_000) for device, second in chosen])
    return sorted(con.execute(silence.SILENCE_ALERTS_SQL).fetchall(), key=str)


def alerts_of(spark, name):
    rows = [tuple(t.astimezone(timezone.utc) if isinstance(t, datetime) else t for t in r) for r in silence.read_alerts(spark, name).collect()]
    return sorted(rows, key=str)


def test_alerts_follow_the_log_in_any_order(spark):
    parts = [RECORDS[:5], RECORDS[5:9], RECORDS[9:]]
    for order in itertools.islice(itertools.permutations(parts), 0, None, 3):
        state, alerts = fresh_table(spark, "spans"), fresh_table(spark, "alerts")
        silence.create_silence_tables(spark, state, alerts)
        log_dir, checkpoint = fresh_dir(spark, "log"), fresh_dir(spark, "ckpt")
        seen = []
        for part in order:
            seen += part
            write_log(records(spark, part), log_dir)
            silence.watch_silence(spark, log_dir, ["t"], state[0], alerts[0], checkpoint)
            assert [r[:2] for r in alerts_of(spark, alerts[0])] == [(r[0], r[1].astimezone(timezone.utc)) for r in expected(seen)]
        assert alerts_of(spark, alerts[0]) == expected(RECORDS)


def test_a_retried_batch_changes_nothing(spark):
    state, alerts = fresh_table(spark, "spans"), fresh_table(spark, "alerts")
    silence.create_silence_tables(spark, state, alerts)
    handle = silence.silence_sink(state[0], alerts[0], "checkpoint")
    handle(records(spark, RECORDS[:6]), 0)
    for attempt in range(3):
        if attempt == 2:
            for name, root, key in ((*state, "span_key"), (*alerts, "alert_key")):
                tables.compact(spark, name, root, key)
        handle(records(spark, RECORDS[6:]), 1)
        assert alerts_of(spark, alerts[0]) == expected(RECORDS)


def test_an_empty_batch_gives_no_alert(spark):
    state, alerts = fresh_table(spark, "spans"), fresh_table(spark, "alerts")
    silence.create_silence_tables(spark, state, alerts)
    silence.silence_sink(state[0], alerts[0], "checkpoint")(records(spark, []), 0)
    assert alerts_of(spark, alerts[0]) == []


def test_a_batch_reads_stored_spans_and_alerts_once(spark, monkeypatch):
    state, alerts = fresh_table(spark, "spans"), fresh_table(spark, "alerts")
    silence.create_silence_tables(spark, state, alerts)
    handle = silence.silence_sink(state[0], alerts[0], "checkpoint")
    handle(records(spark, RECORDS[:6]), 0)
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(silence, "materialize", noted)
    handle(records(spark, RECORDS[6:]), 1)
    scans = [line for plan in plans for line in plan.splitlines() if "Scan parquet" in line]
    assert [sum(name.split(".")[-1] in line for line in scans) for name in (state[0], alerts[0])] == [1, 1]


def test_only_spans_that_grew_are_stored(spark):
    state, alerts = fresh_table(spark, "spans"), fresh_table(spark, "alerts")
    silence.create_silence_tables(spark, state, alerts)
    handle = silence.silence_sink(state[0], alerts[0], "checkpoint")
    handle(records(spark, [(1, 0), (1, 200), (1, 900), (2, 0), (None, 0)]), 0)
    # Device 1 is heard within a span, device 2 later than its span, and two records have no broker time.
    handle(records(spark, [(1, 100), (2, 250), (2, 250), (2, None), (3, None)]), 1)
    second = tables.rows_without(spark, state[0], silence.writer_id_for("checkpoint"), 0).collect()
    assert [(r["id"], r["last_us"] - r["first_us"]) for r in second] == [(2, 250_000_000)]
    assert [r[0] for r in alerts_of(spark, alerts[0])] == [1, 2]
