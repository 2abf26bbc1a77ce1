"""Payload decoding, validation and parsing checked against a plain-Python model."""

import hashlib
import json
import re

import pytest
from pyspark.sql import types as T

from pitwall.functions import payload
from pitwall.operators.ingest import ingest
from pitwall.plans.common import log, table_path
from pitwall.schemas import TABLE_COLUMNS
from pitwall.sources.topic_log import read_log

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# A payload cut off inside an open tire_temps object or string, and the tail to drop.
CUT_IN_TIRES = re.compile(r'^\s*\{.*"tire_temps"\s*:\s*(\{[^}]*|"([^"\\]|\\.)*)$', re.S)
TIRES_TAIL = re.compile(r'\s*,?\s*"tire_temps"\s*:.*$', re.S)
ENVELOPE = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _int(v):
    return v if type(v) is int and INT_MIN <= v <= INT_MAX else None


def _nan(_):
    raise ValueError("NaN is not JSON")


def model_row(raw):
    """Expected eleven values for a payload that Python can parse, or None when it cannot."""
    if raw is None:
        return [None] * 11
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return [None] * 11
    try:
        obj = json.loads(text, parse_constant=_nan)
    except ValueError:
        cut = CUT_IN_TIRES.match(text)
        if text.rstrip().endswith("}") or not cut:
            return None
        try:
            obj = json.loads(TIRES_TAIL.sub("", text) + "}", parse_constant=_nan)
        except ValueError:
            return None
    if not isinstance(obj, dict):
        return [None] * 11
    ts = obj.get("timestamp")
    if isinstance(ts, bool):
        ts = "true" if ts else "false"
    elif isinstance(ts, (int, float)):
        ts = json.dumps(ts)
    elif isinstance(ts, (dict, list)):
        ts = json.dumps(ts, separators=(",", ":"))
    tires = obj.get("tire_temps")
    if isinstance(tires, str):
        try:
            tires = json.loads(tires, parse_constant=_nan)
        except ValueError:
            tires = None
    if not isinstance(tires, dict):
        tires = {}
    return [
        _int(obj.get("id")), _int(obj.get("Brake")), _int(tires.get("front_left")), _int(tires.get("front_right")),
        _int(obj.get("gear")), _int(tires.get("rear_left")), _int(tires.get("rear_right")), _int(obj.get("rpm")),
        _int(obj.get("steer")), _int(obj.get("throttle_position")), ts,
    ]


def model_key(log_id, topic, partition, offset):
    h = hashlib.md5(f"{log_id}:{topic}:{partition}:{offset}".encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-3{h[13:16]}-8{h[17:20]}-{h[20:32]}"


def strict_valid(raw):
    """Python's verdict with NaN and repeated keys rejected, as the validator does."""
    if raw is None:
        return False
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return False

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject(_):
        raise ValueError("NaN")

    try:
        json.loads(text, object_pairs_hook=no_dupes, parse_constant=reject)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_model(spark, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = log(spark, data_dir).select("value", "topic", "partition", "offset")
    rows = ingest(src, "fleet", keep=("value", "topic", "partition", "offset")).collect()
    assert len(rows) == src.count()
    checked = 0
    for r in rows:
        assert r["uuid"] == model_key("fleet", r["topic"], r["partition"], r["offset"])
        want = model_row(r["value"])
        got = [r[c] for c in TABLE_COLUMNS[1:]]
        if want is None:
            assert got == [None] * 11, bytes(r["value"])[:200]
            continue
        assert got == want, (bytes(r["value"])[:200], got, want)
        checked += 1
    assert checked > 0.9 * len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_and_decode_match_python(spark, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = log(spark, data_dir).select(
        "value", payload.is_valid_json("value").alias("valid"), payload.decode_text("value").alias("text"),
        payload.reject_reason("value").alias("reason"),
    )
    for r in src.collect():
        raw = r["value"]
        assert r["valid"] == strict_valid(raw), bytes(raw or b"")[:120]
        want_text = None if raw is None else bytes(raw).decode("utf-8", errors="replace")
        assert r["text"] == want_text
        assert (r["reason"] is None) == r["valid"]


# Payload edge cases; made up for the test.  Expected: the non-null columns besides the key.
EDGE_CASES = [
    (b'{"id":1,"Brake":5}', {"id": 1, "brake": 5}, True),
    (b'{"id":1,"brake":5}', {"id": 1}, True),
    (b'{"id":1,"fuel":9}', {"id": 1}, True),
    (b'{"id":1,"rpm":"7000","gear":2}', {"id": 1, "gear": 2}, True),
    (b'{"id":1,"rpm":7000.0,"gear":2}', {"id": 1, "gear": 2}, True),
    (b'{"id":1,"rpm":3000000000,"gear":2}', {"id": 1, "gear": 2}, True),
    (b'{"id":1,"gear":99}', {"id": 1, "gear": 99}, True),
    (b'{"id":1,"timestamp":"soon"}', {"id": 1, "timestamp": "soon"}, True),
    (b'{"id":1,"timestamp":123}', {"id": 1, "timestamp": "123"}, True),
    (b'{"id":1,"tire_temps":{"rear_left":4}}', {"id": 1, "rear_left_temp": 4}, True),
    (b'{"id":1,"tire_temps":"{\\"rear_left\\":4}"}', {"id": 1, "rear_left_temp": 4}, True),
    (b'{"id":1,"tire_temps":{"front_left":"hot","rear_left":4}}', {"id": 1, "rear_left_temp": 4}, True),
    (b'{"id":1,"tire_temps":7}', {"id": 1}, True),
    (b"{}", {}, True),
    (b'[{"id":1}]', {}, True),
    (b"42", {}, True),
    (b"null", {}, True),
    (b'{"id":1,"id":2}', {"id": 2}, False),
    (b'{"id":1,"rpm":NaN}', {}, False),
    (b'{"id":1,"fuel":NaN}', {}, False),
    (b'{"id":1,"rpm":7000}}', {}, False),
    (b'{"id":1,"rpm":7000} x}', {}, False),
    (b'{"id":1},{"id":2}', {}, False),
    (b'{"id":1}],[{"id":2}', {}, False),
    (b'{"id":1}] x', {}, False),
    (b'{"id":1,"laps":[{"n":1},{"n":2}]}', {"id": 1}, True),
    (b'{"id":1,"rpm":7000,"rpm":"bad"}', {"id": 1}, False),
    (b'{"id":1,"rpm":7000,"rpm":null}', {"id": 1}, False),
    (b'{"id":1,"rpm":{"a":1,"a":2},"gear":3}', {"id": 1, "gear": 3}, False),
    (b'{"id":1,"rpm":[1,{"b":2}],"gear":3}', {"id": 1, "gear": 3}, True),
    (b'{"id":1,"rpm":1e3,"gear":3}', {"id": 1, "gear": 3}, True),
    (b'{"id":1,"tire_temps":"{\\"front_left\\":5} x"}', {"id": 1}, True),
    (b'{"id":1,"tire_temps":"{\\"front_left\\":5}}"}', {"id": 1}, True),
    (b'{"id":1,"tire_temps":{"front_left":5,"front_left":"hot","rear_left":4}}', {"id": 1, "rear_left_temp": 4}, False),
    (b"{'id':1}", {}, False),
    (b'{"id":1,"tire_temps":"{\'front_left\':5}"}', {"id": 1}, True),
    (b'{"id":1,"rpm":', {}, False),
    (b'{"id":1,"tire_temps":{"front_left":', {"id": 1}, False),
    (b'{"id":1,"gear":3,"tire_temps":{"front_left":5,"rear_', {"id": 1, "gear": 3}, False),
    (b'{"id":1,"tire_temps":"{\\"front_left\\": 5', {"id": 1}, False),
    (b"not json", {}, False),
    (b"", {}, False),
    (None, {}, False),
    (b"\xffA", {}, False),
    (b' \n{"id":3}\n ', {"id": 3}, True),
    (b'{"id":1} tail', {}, False),
    (b'{"id":1}{"id":2}', {}, False),
    (b'{"id":1} \n {"id":2}', {}, False),
    (b'{"id":1,"note":"a}{b"}', {"id": 1}, True),
    (b'{"id":1} [2]', {}, False),
    (b'[1],[2', {}, False),
    (b'1},{"id":2', {}, False),
    (b'"x" "y"', {}, False),
    (b' [1, {"a": "]"}] ', {}, True),
    (b"  ", {}, False),
]


def is_object(raw):
    """Python's verdict on whether a payload is one JSON object; repeated keys are allowed."""
    try:
        return isinstance(json.loads((raw or b"").decode("utf-8"), parse_constant=_nan), dict)
    except ValueError:
        return False


def test_edge_cases(spark):
    df = spark.createDataFrame([(p, "t", 0, i) for i, (p, _, _) in enumerate(EDGE_CASES)], ENVELOPE)
    out = ingest(df, "fleet", keep=("offset",)).join(
        df.select("offset", payload.is_valid_json("value").alias("valid"), payload.is_json_object("value").alias("object")),
        "offset",
    )
    got = {r["offset"]: r for r in out.collect()}
    assert len(got) == len(EDGE_CASES)
    for i, (_, want, valid) in enumerate(EDGE_CASES):
        r = got[i]
        non_null = {c: r[c] for c in TABLE_COLUMNS[1:] if r[c] is not None}
        assert non_null == want, (EDGE_CASES[i][0], non_null)
        assert r["valid"] is valid, EDGE_CASES[i][0]
        assert r["object"] is is_object(EDGE_CASES[i][0]), EDGE_CASES[i][0]
        assert r["uuid"] == model_key("fleet", "t", 0, i)


def test_golden_row(spark):
    # A reading in wire form, made up for the test.
    wire = (b'{"id": 57, "timestamp": "2026-04-11T09:30:05.250000Z", "rpm": 8420, "gear": 4, "steer": 30, '
            b'"throttle_position": 71, "Brake": 0, "tire_temps": {"front_left": 64, "front_right": 66, '
            b'"rear_left": 70, "rear_right": 69}}')
    df = spark.createDataFrame([(wire, "telemetry2", 0, 7)], ENVELOPE)
    r = ingest(df, "fleet").collect()[0]
    assert [r[c] for c in TABLE_COLUMNS[1:]] == [57, 0, 64, 66, 4, 70, 69, 8420, 30, 71, "2026-04-11T09:30:05.250000Z"]


def test_ingest_is_one_narrow_stage(spark, sf001):
    raw = read_log(spark, table_path(sf001, "topic_log"))
    plan = ingest(raw, "fleet")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parse_is_case_insensitive_safe(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([(b'{"id":1,"Brake":5,"brake":9}', "t", 0, 1)], ENVELOPE)
        r = ingest(df, "fleet").collect()[0]
        assert r["brake"] == 5 and list(r.asDict()) == list(TABLE_COLUMNS)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_plain_payloads_are_read_at_once_as_the_full_parse_reads_them(spark):
    # Made-up payloads; only the first four are plain.
    texts = [
        '{"id": 5, "timestamp": "2026-01-01", "rpm": -7, "tire_temps": {"front_left": 3, "rear_right": 4}}',
        ' {"tire_temps":{},"Brake":1,"id":2,"id":3} \n', "{}", '{"timestamp":"é } ] , {"}',
        '{"id":5.0}', '{"id":"5"}', '{"id":5,}', '{"id":05}', '{"id":5} {}', '{"id":5}]', '{"id":5} ', '{"id":5 "rpm":6}', '{"id":3000000000}',
        '{"id":1,"id":"x"}', '{"other":1,"id":2}', '{"timestamp":"a\\u0041"}', '{"tire_temps":"{\\"front_left\\":3}"}', '{"id":1,"tire_temps":{"front_left":', "", None,
    ]
    rows = spark.createDataFrame([(i, None if t is None else t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    full = payload.parse_payload("value")
    full = full.withField("tire_temps", payload.parse_tires(full.getField("tire_temps")))
    found = rows.select("i", payload.plain_reading("value").alias("plain"), full.alias("full")).orderBy("i").collect()
    assert [r["i"] for r in found if r["plain"] is not None] == [0, 1, 2, 3]
    assert all(r["plain"] == r["full"] for r in found[:4])
