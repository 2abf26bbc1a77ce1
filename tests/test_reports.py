"""Device reports checked against brute-force pandas over the ingested rows."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from pitwall.plans import device_jobs, ingest_jobs
from pitwall.plans.common import ingested, read_table

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$")


def _reading_time(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def _naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = ingested(spark, data_dir, keep=("topic", "broker_time")).toPandas()
    rows["rt"] = [_reading_time(s) for s in rows["timestamp"]]
    rows["broker_time"] = [_naive(t.to_pydatetime()) if not pd.isna(t) else None for t in rows["broker_time"]]
    return data_dir, rows


def _timed(rows):
    t = rows[rows["rt"].notna() & rows["id"].notna()].copy()
    t["id"] = t["id"].astype(int)
    return t


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_latest_reading(spark, data):
    data_dir, rows = data
    t = _timed(rows).sort_values(["id", "rt", "uuid"], ascending=[True, False, True])
    want = dict(zip(t.drop_duplicates("id")["id"], t.drop_duplicates("id")["uuid"]))
    got = {r["id"]: r["uuid"] for r in device_jobs.device_latest_reading(spark, data_dir).collect()}
    assert got == want


def test_channel_stats(spark, data):
    data_dir, rows = data
    r = rows[rows["id"].notna()]
    got = {x["id"]: x for x in device_jobs.device_channel_stats(spark, data_dir).collect()}
    assert set(got) == set(r["id"].astype(int))
    for dev, g in r.groupby("id"):
        x = got[int(dev)]
        assert x["readings"] == len(g)
        assert _close(x["avg_rpm"], g["rpm"].mean() if g["rpm"].notna().any() else None)
        temps = g[["front_left_temp", "front_right_temp", "rear_left_temp", "rear_right_temp"]].max().max()
        assert (x["max_tire_temp"] is None and pd.isna(temps)) or x["max_tire_temp"] == temps


def test_late_arrivals_and_clock_offset(spark, data):
    data_dir, rows = data
    t = _timed(rows)
    t["lag"] = [(b - a).total_seconds() for a, b in zip(t["rt"], t["broker_time"])]
    late = t[t["lag"] > 60].groupby("id")["lag"].agg(["count", "max"])
    got = {r["id"]: (r["late_records"], r["max_lag_seconds"]) for r in device_jobs.late_arrival_report(spark, data_dir).collect()}
    assert set(got) == set(late.index)
    for dev, (n, mx) in late.iterrows():
        assert got[dev][0] == n and _close(got[dev][1], mx)
    med = t.groupby("id")["lag"].agg(["count", "median"])
    ahead = t[t["lag"] < 0].groupby("id").size()
    got = {r["id"]: r for r in device_jobs.device_clock_offset(spark, data_dir).collect()}
    assert set(got) == set(med.index)
    for dev, (n, m) in med.iterrows():
        assert got[dev]["records"] == n and _close(got[dev]["median_lag_seconds"], m)
        assert got[dev]["ahead_records"] == ahead.get(dev, 0)


def test_gaps_sessions_and_shifts(spark, data):
    data_dir, rows = data
    t = _timed(rows)
    want_gaps, want_sessions, want_shifts = set(), set(), set()
    for dev, g in t.groupby("id"):
        times = sorted(set(g["rt"]))
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 300:
                want_gaps.add((dev, a, b))
        g = g.sort_values(["rt", "uuid"])
        start, prev, n = None, None, 0
        for ts in g["rt"]:
            if prev is None or (ts - prev).total_seconds() > 300:
                if start is not None:
                    want_sessions.add((dev, start, prev, n))
                start, n = ts, 0
            prev, n = ts, n + 1
        want_sessions.add((dev, start, prev, n))
        gg = g[g["gear"].notna()]
        last = None
        for u, ts, gear in zip(gg["uuid"], gg["rt"], gg["gear"]):
            if last is not None and gear != last:
                want_shifts.add((u, dev, ts, int(last), int(gear)))
            last = gear
    gaps = {(r["id"], _naive(r["gap_start"]), _naive(r["gap_end"])) for r in device_jobs.reading_interval_gaps(spark, data_dir).collect()}
    assert gaps == want_gaps
    sess = {(r["id"], _naive(r["session_start"]), _naive(r["session_end"]), r["readings"])
            for r in device_jobs.device_sessions(spark, data_dir).collect()}
    assert sess == want_sessions
    shifts = {(r["uuid"], r["id"], _naive(r["reading_time"]), r["from_gear"], r["to_gear"])
              for r in device_jobs.gear_shift_events(spark, data_dir).collect()}
    assert shifts == want_shifts


def test_rpm_moving_average(spark, data):
    data_dir, rows = data
    t = _timed(rows).sort_values(["id", "rt", "uuid"])
    want = {}
    for _, g in t.groupby("id"):
        vals = list(g["rpm"])
        for i, u in enumerate(g["uuid"]):
            win = [v for v in vals[max(0, i - 9): i + 1] if not pd.isna(v)]
            want[u] = sum(win) / len(win) if win else None
    got = {r["uuid"]: r["rpm_avg10"] for r in device_jobs.rpm_moving_average(spark, data_dir).collect()}
    assert set(got) == set(want)
    for u, v in want.items():
        assert _close(got[u], v), (u, got[u], v)


def test_counts_and_shares(spark, data):
    data_dir, rows = data
    r = rows[rows["id"].notna() & rows["gear"].notna()]
    counts = r.groupby(["id", "gear"]).size()
    totals = r.groupby("id").size()
    got = {(x["id"], x["gear"]): (x["readings"], x["share"]) for x in device_jobs.gear_usage_share(spark, data_dir).collect()}
    assert len(got) == len(counts)
    for (dev, gear), n in counts.items():
        assert got[(dev, gear)][0] == n and _close(got[(dev, gear)][1], n / totals[dev])
    devices = set(read_table(spark, data_dir, "devices").toPandas()["device_id"])
    ids = rows[rows["id"].notna()]["id"].astype(int)
    unknown = ids[~ids.isin(devices)].value_counts()
    got = {x["id"]: x["readings"] for x in device_jobs.unknown_device_messages(spark, data_dir).collect()}
    assert got == unknown.to_dict()


def test_heavy_devices_and_sample(spark, data):
    data_dir, rows = data
    ids = rows[rows["id"].notna()]["id"].astype(int)
    n = len(ids)
    counts = ids.value_counts()
    got = {r["id"]: r["est_records"] for r in device_jobs.approx_heavy_devices(spark, data_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[d] >= 0.009 * n and abs(c - counts[d]) <= 0.001 * n for d, c in got.items())
    s1 = {r["uuid"] for r in device_jobs.sample_readings(spark, data_dir).collect()}
    s2 = {r["uuid"] for r in device_jobs.sample_readings(spark, data_dir).collect()}
    total = len(rows)
    assert s1 == s2 and s1 <= set(rows["uuid"])
    assert abs(len(s1) - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99)


def test_quantiles_within_rank_error(spark, data):
    data_dir, rows = data
    r = rows[rows["id"].notna()]
    got = {x["id"]: x for x in device_jobs.approx_channel_quantiles(spark, data_dir).collect()}
    for dev, g in r.groupby("id"):
        vals = sorted(g["rpm"].dropna())
        if not vals:
            assert got[int(dev)]["rpm_p50"] is None
            continue
        for q, col in ((0.5, "rpm_p50"), (0.95, "rpm_p95")):
            lo = vals[max(0, math.ceil((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, math.ceil((q + 0.01) * len(vals)) - 1)]
            assert lo <= got[int(dev)][col] <= hi


def test_reconciliation_and_redelivery(spark, data):
    data_dir, rows = data
    for r in ingest_jobs.ingest_reconciliation(spark, data_dir).collect():
        assert r["ingested_rows"] == r["records"] <= r["log_rows"]
        assert 0 <= r["unparsed"] <= r["records"]
    kept = ingest_jobs.redelivery_dedup(spark, data_dir).toPandas()
    assert kept["uuid"].is_unique and set(kept["uuid"]) <= set(rows["uuid"])
    assert len(kept) <= len(rows)


def test_daily_summary(spark, data):
    data_dir, rows = data
    t = _timed(rows)
    t["day"] = [x.replace(hour=0, minute=0, second=0, microsecond=0) for x in t["rt"]]
    t["minute"] = [x.replace(second=0, microsecond=0) for x in t["rt"]]
    t["late"] = [(b - a).total_seconds() > 60 for a, b in zip(t["rt"], t["broker_time"])]
    got = {(r["id"], _naive(r["day"])): r for r in device_jobs.device_daily_summary(spark, data_dir).collect()}
    assert len(got) == t.groupby(["id", "day"]).ngroups
    for (dev, day), g in t.groupby(["id", "day"]):
        r = got[(dev, day)]
        assert r["readings"] == len(g) and r["active_minutes"] == g["minute"].nunique()
        assert _close(r["late_share"], g["late"].mean())
        assert _close(r["avg_rpm"], g["rpm"].mean() if g["rpm"].notna().any() else None)


def test_small_buckets_give_the_same_reports(spark, data, monkeypatch):
    data_dir, _ = data
    jobs = (device_jobs.device_sessions, device_jobs.gear_shift_events, device_jobs.rpm_moving_average,
            device_jobs.reading_interval_gaps)
    whole = [sorted(map(tuple, j(spark, data_dir).collect())) for j in jobs]
    monkeypatch.setattr(device_jobs, "ROWS_PER_BUCKET", 7)
    split = [sorted(map(tuple, j(spark, data_dir).collect())) for j in jobs]
    for a, b in zip(whole, split):
        assert a == b
