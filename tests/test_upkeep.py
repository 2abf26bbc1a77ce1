"""Jobs that change a filled table: against SQL, plain-Python versions and their own repetition."""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.plans import registry_jobs
from pitwall.plans.common import log, read_table
from pitwall.plans.ingest_jobs import batch_ingest, fresh_table
from pitwall.schemas import ENVELOPE_SCHEMA
from pitwall.sources import tables
from tests.compare import rows_of_spark


def envelope(spark, payloads):
    """Records made up for the test, one payload each."""
    rows = [(None, p if p is None else p.encode(), "t", 0, n, None, 0) for n, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def brute_repair(row, text):
    """Plain-Python version of the repair of one ingested row."""
    ints = {c: c for c in ("id", "brake", "gear", "rpm", "steer", "throttle_position")}
    tires = {f"{a}_{b}_temp": f"{a}_{b}" for a in ("front", "rear") for b in ("left", "right")}
    raw = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs), parse_int=lambda x: ("n", x), parse_float=lambda x: ("n", x))

    def members(text):
        try:
            found = raw.decode(text)
        except (ValueError, TypeError):
            return []
        return found[1] if isinstance(found, tuple) and found[0] == "object" else []

    def whole(value):
        if isinstance(value, str):
            value = int(value) if re.fullmatch("-?[0-9]+", value) else None
        elif isinstance(value, tuple) and value[0] == "n":
            value = float(value[1])
        else:
            return None
        return int(value) if value is not None and value == int(value) and -(2**31) <= value < 2**31 else None

    top, found = members(text), dict(row)
    inner = [m for k, v in top if k.lower() == "tire_temps" for m in (members(v) if isinstance(v, str) else v[1] if v and v[0] == "object" else [])]
    for columns, source in ((ints, top), (tires, inner)):
        for c, key in columns.items():
            usable = [w for k, v in source if k.lower() == key and (w := whole(v)) is not None]
            if found[c] is None and usable:
                found[c] = usable[-1]
    if found["timestamp"] is None:
        texts = [v if isinstance(v, str) else v[1] for k, v in top if k.lower() == "timestamp" != k and (isinstance(v, str) or v and v[0] == "n")]
        found["timestamp"] = texts[-1] if texts else None
    return found


ODD_PAYLOADS = [  # made up for the test, with the mistakes of known producers
    '{"ID": "12", "RPM": 7000.0, "rpm": 1.5, "brake": "-3", "Steer": "x", "GEAR": 2, "gear": 2.5, "gear": "3"}',
    '{"id": 1, "Id": 2, "Tire_Temps": {"FRONT_left": "5", "front_left": null, "rear_right": 7.0}, "TimeStamp": 1775900000}',
    '{"tire_temps": "{\\"front_left\\": \\"8\\", \\"Rear_Left\\": 9}", "TIMESTAMP": "2026-04-10 01:02:03"}',
    '{"id": "99999999999", "rpm": "+5", "gear": " 4", "brake": 1e2, "timestamp": "2026-02-30 01:02:03"}',
    '{"ID": 5} trailing', '["ID", 5]', None, '{"note": "\\"ID\\": 5, \\\\", "ID": 6, "timestamp": "17", "X": {"ID": 7}}',
]


def test_registry_keys_are_stored(spark, sf01):
    name, root = fresh_table(spark, "registry")
    devices = read_table(spark, sf01, "devices")
    registry_jobs.load_registry(devices, name, root)
    tables.create_table(spark, name, root, registry_jobs.REGISTRY_SCHEMA)
    first, second = (tables.scan(spark, name, keyed=False) for _ in range(2))
    assert rows_of_spark(first) == rows_of_spark(second)
    assert rows_of_spark(first.drop("device_key")) == rows_of_spark(devices)
    keys = [r[0] for r in first.select("device_key").collect()]
    assert len(set(keys)) == len(keys)
    assert all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k) for k in keys)
