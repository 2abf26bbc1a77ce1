"""Producing side: encoding readings as wire payloads, routing them to topics, load generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.encode import reading_payload
from pitwall.functions.timetext import MICROS_PER_SECOND, iso_from_micros, iso_text
from pitwall.plans.common import ingest_log, read_table
from pitwall.schemas import ALL_CHANNELS
from pitwall.sources.topic_log import read_log, to_envelope, write_log
from pitwall.sources.workspace import fresh_dir

SIM = "sim_readings"


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulated readings, one row per reading_id (exact repeats collapse)."""
    return read_table(spark, data_dir, SIM).dropDuplicates(["reading_id"])


def encode_readings(readings: DataFrame) -> DataFrame:
    """``reading_id`` and the compact JSON wire payload of each reading."""
    ts = iso_text(F.col("reading_ts"), readings.schema["reading_ts"].dataType)
    return readings.select("reading_id", reading_payload(F.col("device_id"), ts).alias("payload"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat simulated readings as nested JSON payloads, keys in wire order."""
    return encode_readings(distinct_readings(spark, data_dir))


def timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's time as 27-character microsecond ISO text in UTC, repeats kept."""
    sim = read_table(spark, data_dir, SIM)
    return sim.select("reading_id", iso_text(F.col("reading_ts"), sim.schema["reading_ts"].dataType).alias("timestamp"))


def route(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Messages for readings of routed devices: topic from the registry, offset = reading_id.

    Unrouted and unregistered devices publish nothing.  The registry grows with the
    fleet, so the join is left to adaptive execution (broadcast when measured small).
    """
    routes = devices.where(F.col("topic").isNotNull()).select("device_id", "topic")
    routed = readings.join(routes, "device_id")
    ts = iso_text(F.col("reading_ts"), readings.schema["reading_ts"].dataType)
    return routed.select(
        "topic",
        F.lit(0).alias("partition"),
        F.col("reading_id").alias("offset"),
        reading_payload(F.col("device_id"), ts).cast("binary").alias("value"),
    )


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the routed messages to a topic log folder, partitioned by topic."""
    messages = route(distinct_readings(spark, data_dir), read_table(spark, data_dir, "devices"))
    write_log(to_envelope(messages), out_dir, mode="errorifexists")


def topic_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish simulated readings to their devices' topics and read the published log back."""
    out = out_dir or fresh_dir(spark, "published_log")
    publish(spark, data_dir, out)
    return read_log(spark, out).select("topic", "partition", "offset", "value")


def publish_ingest_roundtrip(spark: SparkSession, data_dir: str, log_id: str = "roundtrip") -> DataFrame:
    """Publish, then ingest every published message; the stored rows reproduce the readings."""
    out = fresh_dir(spark, "roundtrip_log")
    publish(spark, data_dir, out)
    return ingest_log(read_log(spark, out), log_id)


def draw(seed: int, id_col: Column, tick: Column, channel: str, lo: int, hi: int) -> Column:
    """Seeded uniform integer in ``lo..hi`` from the MD5 of ``<seed>:<id>:<tick>:<channel>``."""
    text = F.concat_ws(":", F.lit(str(seed)), id_col.cast("string"), tick.cast("string"), F.lit(channel))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


GENERATED_COLUMNS = ("id", "tick", "timestamp", "rpm", "gear", "steer", "throttle_position", "brake",
                     "front_left_temp", "front_right_temp", "rear_left_temp", "rear_right_temp")


def reading_columns(seed: int, start: str, interval_s: int) -> list[Column]:
    """Draws of every channel for rows of (id, tick); values depend only on seed, id, tick and channel."""
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    ts = iso_from_micros(start_us + F.col("tick") * F.lit(interval_s * MICROS_PER_SECOND))
    chans = {c.column: draw(seed, F.col("id"), F.col("tick"), c.column, c.lo, c.hi).alias(c.column) for c in ALL_CHANNELS}
    return [
        F.col("id").cast("int").alias("id"), F.col("tick").cast("long").alias("tick"), ts.alias("timestamp"),
        *[chans[c] for c in GENERATED_COLUMNS[3:]],
    ]


def generate(devices: DataFrame, ticks: int, seed: int, start: str, interval_s: int) -> DataFrame:
    """Load-test readings: every device times ``ticks`` ticks, each channel a seeded draw.

    Ticks are generated per device with ``sequence``/``explode`` (no join); the
    device list is spread over the cluster's cores first, so drawing runs in parallel
    even when the registry is a single small file.
    """
    slots = devices.sparkSession.sparkContext.defaultParallelism
    ids = devices.select(F.col("device_id").alias("id")).distinct().repartition(slots, "id")
    grid = ids.select("id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ticks - 1).cast("long"))).alias("tick"))
    return grid.select(*reading_columns(seed, start, interval_s))


def telemetry_generate(
    spark: SparkSession, data_dir: str, ticks: int = 720, seed: int = 7,
    start: str = "2026-04-10T00:00:00Z", interval_s: int = 5,
) -> DataFrame:
    """A repeatable load-test table for every registered device."""
    return generate(read_table(spark, data_dir, "devices"), ticks, seed, start, interval_s)


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

_ISO = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


def _num_sql(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


_PAYLOAD_SQL = (
    "'{\"id\":' || device_id || ',\"timestamp\":\"' || " + _ISO.format("reading_ts") + " || '\",\"rpm\":' || "
    + _num_sql("rpm") + " || ',\"gear\":' || " + _num_sql("gear") + " || ',\"steer\":' || " + _num_sql("steer")
    + " || ',\"throttle_position\":' || " + _num_sql("throttle_position") + " || ',\"Brake\":' || "
    + _num_sql("brake") + " || ',\"tire_temps\":{\"front_left\":' || " + _num_sql("front_left_temp")
    + " || ',\"front_right\":' || " + _num_sql("front_right_temp") + " || ',\"rear_left\":' || "
    + _num_sql("rear_left_temp") + " || ',\"rear_right\":' || " + _num_sql("rear_right_temp") + " || '}}'"
)

_DISTINCT_READINGS = "(SELECT DISTINCT ON (reading_id) * FROM sim_readings)"

JSON_ENCODE_SQL = f"SELECT reading_id, {_PAYLOAD_SQL} AS payload FROM {_DISTINCT_READINGS}"

TIMESTAMP_FORMAT_SQL = f"SELECT reading_id, {_ISO.format('reading_ts')} AS \"timestamp\" FROM sim_readings"

TOPIC_PUBLISH_SQL = f"""
SELECT d.topic, CAST(0 AS INTEGER) AS "partition", r.reading_id AS "offset", encode(r.payload) AS value
FROM (SELECT reading_id, device_id, {_PAYLOAD_SQL} AS payload FROM {_DISTINCT_READINGS}) r
JOIN devices d ON d.device_id = r.device_id AND d.topic IS NOT NULL
"""

PUBLISH_INGEST_ROUNDTRIP_SQL = f"""
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS uuid,
       CAST(device_id AS INTEGER) AS id, brake, front_left_temp, front_right_temp, gear, rear_left_temp,
       rear_right_temp, rpm, steer, throttle_position, {_ISO.format('reading_ts')} AS "timestamp"
FROM (
  SELECT r.*, md5('roundtrip:' || d.topic || ':0:' || r.reading_id) AS h
  FROM {_DISTINCT_READINGS} r JOIN devices d ON d.device_id = r.device_id AND d.topic IS NOT NULL
)
"""


def _draw_sql(channel: str, lo: int, hi: int) -> str:
    h = f"CAST('0x' || substr(md5('7:' || device_id || ':' || tick || ':{channel}'), 1, 8) AS BIGINT)"
    return f"CAST({lo} + {h} % {hi - lo + 1} AS INTEGER) AS {channel}"


TELEMETRY_GENERATE_SQL = (
    "SELECT CAST(device_id AS INTEGER) AS id, tick, "
    "strftime(TIMESTAMP '2026-04-10 00:00:00' + tick * INTERVAL 5 SECOND, '%Y-%m-%dT%H:%M:%S.%fZ') AS \"timestamp\", "
    + ", ".join(_draw_sql(c.column, c.lo, c.hi) for c in sorted(ALL_CHANNELS, key=lambda c: GENERATED_COLUMNS.index(c.column)))
    + " FROM (SELECT DISTINCT device_id FROM devices) d CROSS JOIN (SELECT range AS tick FROM range(720)) t"
)
