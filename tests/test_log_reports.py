"""Log audits and parse stages checked against plain-Python versions over the raw log."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from pitwall.plans import device_jobs, ingest_jobs, log_jobs
from pitwall.plans.common import ingested, log, read_table
from pitwall.schemas import WIRE_KEYS
from tests.test_parse import model_row, strict_valid
from tests.test_reports import _naive, _reading_time


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = log(spark, data_dir).collect()
    subs = {r["topic"] for r in read_table(spark, data_dir, "subscriptions").collect() if r["consumer_group"] == "ingest"}
    return data_dir, rows, subs


def _is_object(v):
    """One JSON object, repeated keys allowed (the last one wins)."""
    try:
        return isinstance(json.loads(bytes(v).decode("utf-8")), dict)
    except (TypeError, ValueError):
        return False


def _reason(v):
    if v is None:
        return "null"
    if len(v) == 0:
        return "empty"
    try:
        bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    return None if strict_valid(v) else "not_json"


def test_reject_reasons(spark, raw):
    data_dir, rows, _ = raw
    want = Counter((r["topic"], _reason(r["value"])) for r in rows if _reason(r["value"]))
    got = {(r["topic"], r["reason"]): r["messages"] for r in log_jobs.reject_reason_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_unknown_keys(spark, raw):
    data_dir, rows, _ = raw
    msgs, topics = Counter(), defaultdict(set)

    class Obj(list):
        pass

    def no_nan(_):
        raise ValueError("NaN")

    for r in rows:
        try:
            text = bytes(r["value"]).decode("utf-8")
            pairs = json.loads(text, object_pairs_hook=Obj, parse_constant=no_nan)
        except Exception:
            continue
        if not isinstance(pairs, Obj):
            continue
        for k in {k for k, _ in pairs if k not in WIRE_KEYS}:
            msgs[k] += 1
            topics[k].add(r["topic"])
    got = {r["json_key"]: (r["messages"], r["topics"]) for r in log_jobs.unknown_key_profile(spark, data_dir).collect()}
    assert got == {k: (n, len(topics[k])) for k, n in msgs.items()}


def test_parse_stages_agree(spark, raw):
    data_dir, rows, _ = raw
    nested = {(r["topic"], r["partition"], r["offset"]): r for r in log_jobs.json_parse_nested(spark, data_dir).collect()}
    flat = {(r["topic"], r["partition"], r["offset"]): r for r in log_jobs.nested_flatten(spark, data_dir).collect()}
    expanded = {(r["topic"], r["partition"], r["offset"]): r for r in log_jobs.struct_expand(spark, data_dir).collect()}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        want = model_row(r["value"])
        n, f, e = nested[k], flat[k], expanded[k]
        assert [n["front_left"], n["rear_right"]] == [f["front_left_temp"], f["rear_right_temp"]]
        tires = e["tire_temps"]
        assert (tires is None) == (not _is_object(r["value"]))
        if want is not None and tires is not None:
            assert [tires["front_left"], tires["front_right"]] == [want[2], want[3]]
    proj = log_jobs.output_projection(spark, data_dir)
    assert proj.columns[:2] == ["id", "brake"] and proj.count() == len(rows)


def test_message_lines(spark, raw):
    data_dir, rows, _ = raw
    want = Counter(f"{r['topic']}: " + ("" if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace"))
                   for r in rows)
    got = Counter(r["line"] for r in log_jobs.message_log(spark, data_dir).collect())
    assert got == want


def test_reconciliation_exact(spark, raw):
    data_dir, rows, subs = raw
    per = defaultdict(lambda: [0, set(), 0])
    seen = set()
    for r in rows:
        if r["topic"] not in subs:
            continue
        k = (r["partition"], r["offset"])
        p = per[r["topic"]]
        p[0] += 1
        if k not in p[1]:
            p[1].add(k)
            v = r["value"]
            ok = _is_object(v)
            p[2] += 0 if ok else 1
        seen.add(r["topic"])
    got = {r["topic"]: (r["log_rows"], r["records"], r["ingested_rows"], r["unparsed"])
           for r in ingest_jobs.ingest_reconciliation(spark, data_dir).collect()}
    assert got == {t: (p[0], len(p[1]), len(p[1]), p[2]) for t, p in per.items()}


def test_field_coverage_quality_and_ranges(spark, raw):
    data_dir, rows, subs = raw
    recs = {}
    for r in rows:
        if r["topic"] in subs:
            recs[(r["topic"], r["partition"], r["offset"])] = r
    vals = [(k[0], model_row(r["value"])) for k, r in recs.items()]
    vals = [(t, v) for t, v in vals if v is not None]
    got = {r["topic"]: r for r in device_jobs.payload_field_coverage(spark, data_dir).collect()}
    for t in {t for t, _ in vals}:
        assert got[t]["id_present"] >= sum(1 for tt, v in vals if tt == t and v[0] is not None)
    ing = ingested(spark, data_dir).toPandas()
    quality = {r["id"]: r for r in device_jobs.timestamp_format_check(spark, data_dir).collect()}
    for dev, g in ing[ing["id"].notna()].groupby("id"):
        well = sum(1 for s in g["timestamp"] if _reading_time(s) is not None)
        missing = int(g["timestamp"].isna().sum())
        assert (quality[dev]["well_formed"], quality[dev]["malformed"], quality[dev]["missing"]) == (
            well, len(g) - well - missing, missing)
    ranges = {"rpm": (6000, 15000), "gear": (1, 6), "steer": (-450, 450), "throttle_position": (0, 100),
              "brake": (0, 100), "front_left_temp": (0, 99), "front_right_temp": (0, 99),
              "rear_left_temp": (0, 99), "rear_right_temp": (0, 99)}
    want = {}
    for c, (lo, hi) in ranges.items():
        bad = [v for v in ing[c].dropna() if v < lo or v > hi]
        if bad:
            want[c] = (len(bad), min(bad), max(bad))
    got = {r["channel"]: (r["violations"], r["min_value"], r["max_value"])
           for r in device_jobs.range_violation_report(spark, data_dir).collect()}
    assert got == want


def test_minute_stats_enrichment_and_routes(spark, raw):
    data_dir, rows, _ = raw
    ing = ingested(spark, data_dir).toPandas()
    ing["rt"] = [_reading_time(s) for s in ing["timestamp"]]
    t = ing[ing["rt"].notna() & ing["id"].notna()].copy()
    t["minute"] = [x.replace(second=0, microsecond=0) for x in t["rt"]]
    want = t.groupby(["id", "minute"]).size().to_dict()
    got = {(r["id"], _naive(r["minute"])): r["readings"] for r in device_jobs.device_minute_stats(spark, data_dir).collect()}
    assert got == want
    devices = {r["device_id"]: r for r in read_table(spark, data_dir, "devices").collect()}
    enriched = device_jobs.device_enriched_readings(spark, data_dir).collect()
    assert len(enriched) == len(ing)
    for r in enriched:
        d = devices.get(r["id"])
        assert r["team"] == (d["team"] if d else None) and r["label"] == (d["label"] if d else None)
    routes = Counter()
    for r in rows:
        v = model_row(r["value"])
        if v is None or v[0] is None:
            continue
        d = devices.get(v[0])
        if d and d["topic"] is not None and d["topic"] != r["topic"]:
            routes[(v[0], d["topic"], r["topic"])] += 1
    got = {(r["id"], r["registered_topic"], r["arrival_topic"]): r["messages"]
           for r in device_jobs.device_topic_mismatch(spark, data_dir).collect()}
    assert {k: v for k, v in got.items() if k in routes} == dict(routes)
    assert set(routes) <= set(got)


def test_sketches_within_bounds(spark, raw):
    data_dir, _, _ = raw
    ing = ingested(spark, data_dir, keep=("topic", "broker_time")).toPandas()
    ing = ing[ing["id"].notna()]
    ing["hour"] = [_naive(x.to_pydatetime()).replace(minute=0, second=0, microsecond=0) for x in ing["broker_time"]]
    exact = ing.groupby(["topic", "hour"])["id"].nunique().to_dict()
    got = {(r["topic"], _naive(r["hour"])): r["devices"] for r in device_jobs.approx_distinct_devices(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)
    lags = defaultdict(list)
    for _, r in ing.iterrows():
        rt = _reading_time(r["timestamp"])
        if rt is not None:
            lags[r["topic"]].append((_naive(r["broker_time"].to_pydatetime()) - rt).total_seconds())
    got = {r["topic"]: r for r in device_jobs.approx_latency_quantiles(spark, data_dir).collect()}
    for topic, xs in lags.items():
        xs.sort()
        assert got[topic]["records"] == len(xs)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = xs[max(0, math.ceil((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((q + 0.01) * len(xs)) - 1)]
            assert lo - 1e-6 <= got[topic][col] <= hi + 1e-6


def test_preview_is_first_twenty_keys(spark, raw):
    data_dir, _, _ = raw
    keys = sorted(r["uuid"] for r in ingested(spark, data_dir, columns=[]).collect())
    assert [r["uuid"] for r in ingest_jobs.batch_preview(spark, data_dir).collect()] == keys[:20]
