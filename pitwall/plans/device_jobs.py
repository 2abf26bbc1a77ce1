"""Fleet reports over ingested readings: per-device summaries, timing, sequences, quality.

All start from the rows batch ingest gives (one keyed row per subscribed log
record).  Aggregations use map-side partial aggregation; order-dependent reports
use the bucketed sequence operators on slices of bounded row counts, so a device that sends a large share of the readings is still split
over many tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.timetext import MICROS_PER_SECOND, floor_to, is_iso_micros, lag_seconds
from pitwall.operators.aggregates import exact_median, latest_row
from pitwall.operators.ingest import ingest
from pitwall.operators.sequence import (
    SLICE,
    previous_row,
    previous_value,
    running_max_from_start,
    trailing_mean,
    with_slices,
)
from pitwall.plans.common import (
    INGESTED_ROWS_SQL,
    READING_COLUMNS_SQL,
    READING_US_SQL,
    ingested,
    log,
    parsed_rows_sql,
    read_table,
    timed,
)
from pitwall.schemas import ALL_CHANNELS, TABLE_COLUMNS, TIRE_CHANNELS
from pitwall.sources.workspace import materialize

HOUR_US = 3600 * MICROS_PER_SECOND
# About how many rows of a device one window holds in the order-dependent reports.
ROWS_PER_BUCKET = 2_000_000
SESSION_GAP_S = 300
LATE_AFTER_S = 60


def latest_per_device(rows: DataFrame) -> DataFrame:
    """Each device's row with the greatest reading time, ties to the smallest uuid."""
    t = timed(rows)
    return latest_row(t, "id", F.unix_micros("reading_time"), "uuid", list(TABLE_COLUMNS))


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reading of every device (well-formed reading times only).

    Exact repeats of a record are identical rows and cannot change the pick, so
    they are not collapsed first.
    """
    return latest_per_device(ingested(spark, data_dir, collapse=False))


def device_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, channel means and maxima per device over all its ingested readings."""
    cols = ["id", "rpm", "throttle_position", "brake"] + [c.column for c in TIRE_CHANNELS]
    rows = ingested(spark, data_dir, columns=cols).where(F.col("id").isNotNull())
    hottest = F.greatest(*[F.col(c.column) for c in TIRE_CHANNELS])
    return rows.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.avg("rpm").alias("avg_rpm"),
        F.max("rpm").alias("max_rpm"),
        F.avg("throttle_position").alias("avg_throttle"),
        F.avg("brake").alias("avg_brake"),
        F.max(hottest).alias("max_tire_temp"),
    )


def device_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per device and minute of reading time (UTC) with rpm mean, top gear and brake."""
    rows = timed(ingested(spark, data_dir, columns=["id", "timestamp", "rpm", "gear", "brake"]))
    return rows.groupBy("id", floor_to(F.col("reading_time"), 60).alias("minute")).agg(
        F.count("*").alias("readings"),
        F.avg("rpm").alias("avg_rpm"),
        F.max("gear").alias("max_gear"),
        F.max("brake").alias("max_brake"),
    )


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested records with a reading time and id, with ``lag`` = broker time minus reading time (s)."""
    rows = timed(ingested(spark, data_dir, keep=("topic", "broker_time"), columns=["id", "timestamp"]))
    return rows.withColumn("lag", lag_seconds(F.col("broker_time"), F.col("reading_time"))).withColumn(
        "lag_us", F.unix_micros("broker_time") - F.unix_micros("reading_time")
    )


def late_counts(lagged: DataFrame) -> DataFrame:
    """Per device: records later than a minute and the worst lag."""
    late = lagged.where(F.col("lag") > LATE_AFTER_S)
    return late.groupBy("id").agg(F.count("*").alias("late_records"), F.max("lag").alias("max_lag_seconds"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, readings that reached the log more than a minute late, and the worst delay."""
    return late_counts(arrival_lags(spark, data_dir))


def device_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: exact median arrival lag and the number of readings stamped in the future."""
    lagged = materialize(arrival_lags(spark, data_dir).select("id", "lag_us"), "lags")
    med = exact_median(lagged, ["id"], "lag_us")
    ahead = lagged.groupBy("id").agg(F.sum((F.col("lag_us") < 0).cast("long")).alias("ahead_records"))
    return med.join(ahead, "id").select(
        "id",
        F.col("n").alias("records"),
        (F.col("median") / F.lit(float(MICROS_PER_SECOND))).alias("median_lag_seconds"),
        "ahead_records",
    )


def reading_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than five minutes between consecutive distinct reading times of a device."""
    rows = timed(ingested(spark, data_dir, columns=["id", "timestamp"], collapse=False))
    times = materialize(rows.select("id", F.unix_micros("reading_time").alias("_us")).distinct(), "times")
    prev = previous_value(with_slices(times, "id", "_us", ROWS_PER_BUCKET), ["id"], "_us", F.col(SLICE))
    gap_us = F.col("_us") - F.col("prev")
    return prev.where(gap_us > SESSION_GAP_S * MICROS_PER_SECOND).select(
        "id",
        F.timestamp_micros("prev").alias("gap_start"),
        F.timestamp_micros("_us").alias("gap_end"),
        (gap_us / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"),
    )


def minute_state(rows: DataFrame, minutes: int = 5) -> DataFrame:
    """Per device and minute: each channel's last known value, at most ``minutes`` minutes old.

    ``rows`` are readings with a device and ``reading_time``.  A minute has a row if any
    reading is that recent.  Of readings at the same time the smallest uuid counts.  Readings are
    reduced to one row a minute before they are carried forward, so a busy device costs no more than others.
    """
    channels = [c.column for c in ALL_CHANNELS]
    newest_first = [(-F.unix_micros("reading_time")).alias("_o"), F.col("uuid")]
    sent = rows.groupBy("id", floor_to(F.col("reading_time"), 60).alias("minute")).agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(*newest_first, F.col(c).alias("value")))).alias(c) for c in channels]
    )
    # Readings of different minutes differ in age, so age and value in one number are enough from here on;
    # numbers are reduced in place, where structs would have to be sorted.
    recent = sent.select("id", "minute", *[F.col(f"{c}.value").cast("long").alias(c) for c in channels])
    aged = F.explode(F.array(*[F.lit(age).cast("long") for age in range(minutes)])).alias("_age")
    carried = recent.select("id", "minute", aged, *channels).select(
        "id", F.timestamp_micros(F.unix_micros("minute") + F.col("_age") * F.lit(60 * MICROS_PER_SECOND)).alias("minute"),
        *[(F.shiftleft("_age", 32) + F.col(c) + F.lit(1 << 31)).alias(c) for c in channels],
    )
    found = carried.groupBy("id", "minute").agg(*[F.min(c).alias(c) for c in channels])
    value = {c: (F.col(c).bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int").alias(c) for c in channels}
    return found.select("id", "minute", *[value[c] for c in TABLE_COLUMNS if c in channels])


def fleet_minute_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """All devices on one minute grid with their last known channel values, to compare them side by side."""
    # A repeat of a record holds the same values, so none can change the result.
    return minute_state(timed(ingested(spark, data_dir, collapse=False)))


def sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_S) -> DataFrame:
    """Split each device's timed rows into sessions separated by more than ``gap_seconds``."""
    t = materialize(rows.select("id", "uuid", F.unix_micros("reading_time").alias("_us")), "session_rows")
    sliced = with_slices(t, "id", "_us", ROWS_PER_BUCKET)
    prev = previous_row(sliced, ["id"], ["_us", "uuid"], ["_us"], F.col(SLICE))
    starts = (F.col("prev__us").isNull()) | (F.col("_us") - F.col("prev__us") > gap_seconds * MICROS_PER_SECOND)
    marked = running_max_from_start(prev, ["id"], ["_us", "uuid"], F.when(starts, F.col("_us")), F.col(SLICE), "_start")
    return marked.groupBy("id", "_start").agg(F.max("_us").alias("_end"), F.count("*").alias("readings")).select(
        "id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "readings",
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each device's readings, split by more than five minutes of silence."""
    return sessions(timed(ingested(spark, data_dir, columns=["id", "timestamp"])))


def gear_shift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gear change in each device's reading sequence (ordered by reading time, then uuid)."""
    # A repeat of a record is an identical row right next to it in the order, so it
    # never differs from its predecessor and adds no event; no collapse is needed.
    rows = ingested(spark, data_dir, columns=["id", "timestamp", "gear"], collapse=False)
    # The time takes the place of its text, so that only the time is stored.
    stored = timed(rows, out="timestamp", stage="gears").where(F.col("gear").isNotNull())
    t = stored.select("id", "uuid", "gear", F.unix_micros("timestamp").alias("_us"))
    prev = previous_row(with_slices(t, "id", "_us", ROWS_PER_BUCKET), ["id"], ["_us", "uuid"], ["gear"], F.col(SLICE))
    return prev.where(F.col("prev_gear").isNotNull() & (F.col("prev_gear") != F.col("gear"))).select(
        "uuid",
        "id",
        F.timestamp_micros("_us").alias("reading_time"),
        F.col("prev_gear").alias("from_gear"),
        F.col("gear").alias("to_gear"),
    )


def rpm_moving_average(spark: SparkSession, data_dir: str, window_rows: int = 10) -> DataFrame:
    """Engine speed per device smoothed by a trailing average over the last ``window_rows`` readings."""
    rows = timed(ingested(spark, data_dir, columns=["id", "timestamp", "rpm"]))
    rows = materialize(rows.select("id", "uuid", "rpm", F.unix_micros("reading_time").alias("_us")), "rpm_rows")
    sliced = with_slices(rows, "id", "_us", ROWS_PER_BUCKET)
    avg = trailing_mean(sliced, ["id"], ["_us", "uuid"], "rpm", window_rows, F.col(SLICE), "rpm_avg10")
    return avg.select("uuid", "id", F.timestamp_micros("_us").alias("reading_time"), "rpm_avg10")


def enrich(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach team, label and firmware of the registered device; unmatched rows keep nulls.

    The registry grows with the fleet, so no broadcast is forced: adaptive execution
    broadcasts it when its measured size is small and splits hot devices otherwise.
    """
    reg = devices.select(F.col("device_id"), "team", "label", "firmware")
    joined = rows.join(reg, rows["id"].cast("long") == reg["device_id"], "left")
    return joined.select(*TABLE_COLUMNS, "team", "label", "firmware")


def device_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ingested reading with its device's registry attributes."""
    return enrich(ingested(spark, data_dir), read_table(spark, data_dir, "devices"))


def gear_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and gear: readings and their share of the device's readings with a gear."""
    rows = ingested(spark, data_dir, columns=["id", "gear"]).where(F.col("id").isNotNull() & F.col("gear").isNotNull())
    counts = rows.groupBy("id", "gear").agg(F.count("*").alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("id"))
    return counts.withColumn("share", F.col("readings") / total)


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscribed topic: rows and how many carry a usable value of each reading field."""
    fields = ["id", "brake", "rpm", "gear", "steer", "throttle_position", "timestamp", "front_left_temp"]
    rows = ingested(spark, data_dir, keep=("topic",), columns=fields)
    return rows.groupBy("topic").agg(
        F.count("*").alias("rows"), *[F.count(f).alias(f + "_present") for f in fields]
    )


def range_violations(rows: DataFrame) -> DataFrame:
    """Per channel: non-null values outside the generator range, with their smallest and largest."""
    aggs = []
    for ch in ALL_CHANNELS:
        v = F.col(ch.column)
        bad = v.isNotNull() & ((v < ch.lo) | (v > ch.hi))
        aggs += [
            F.count(F.when(bad, 1)).alias(f"{ch.column}__n"),
            F.min(F.when(bad, v)).alias(f"{ch.column}__min"),
            F.max(F.when(bad, v)).alias(f"{ch.column}__max"),
        ]
    wide = rows.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(ch.column).alias("channel"),
                        F.col(f"{ch.column}__n").alias("violations"),
                        F.col(f"{ch.column}__min").alias("min_value"),
                        F.col(f"{ch.column}__max").alias("max_value"),
                    )
                    for ch in ALL_CHANNELS
                ]
            )
        ).alias("_r")
    ).select("_r.*")
    return stacked.where(F.col("violations") > 0)


def range_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested values outside the generator's channel ranges, counted per channel."""
    return range_violations(ingested(spark, data_dir, columns=[c.column for c in ALL_CHANNELS]))


def timestamp_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: well-formed, malformed and missing timestamp texts."""
    rows = ingested(spark, data_dir, columns=["id", "timestamp"]).where(F.col("id").isNotNull())
    good = is_iso_micros(F.col("timestamp"))
    return rows.groupBy("id").agg(
        F.sum(good.cast("long")).alias("well_formed"),
        F.sum((F.col("timestamp").isNotNull() & ~good).cast("long")).alias("malformed"),
        F.sum(F.col("timestamp").isNull().cast("long")).alias("missing"),
    )


def unknown_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested readings per device id that is not in the registry.

    Counts are taken per id first, so the anti join sees one row per id, not per reading.
    """
    counts = ingested(spark, data_dir, columns=["id"]).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("readings")
    )
    reg = read_table(spark, data_dir, "devices").select("device_id")
    return counts.join(reg, counts["id"].cast("long") == reg["device_id"], "left_anti")


def device_topic_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose messages arrive on a topic other than their registered route."""
    rows = ingest(log(spark, data_dir), "fleet", keep=("topic",))
    per_route = rows.where(F.col("id").isNotNull()).groupBy("id", F.col("topic").alias("arrival_topic")).agg(
        F.count("*").alias("messages")
    )
    reg = read_table(spark, data_dir, "devices").where(F.col("topic").isNotNull()).select(
        "device_id", F.col("topic").alias("registered_topic")
    )
    joined = per_route.join(reg, per_route["id"].cast("long") == reg["device_id"])
    return joined.where(F.col("registered_topic") != F.col("arrival_topic")).select(
        "id", "registered_topic", "arrival_topic", "messages"
    )


def sample_rows(rows: DataFrame, fraction: float, seed: int, key: str = "uuid") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and the seed, so the sample is the same on
    every run and for every partitioning.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return rows.where(h < F.lit(int(round(fraction * scale))))


def sample_readings(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """A repeatable one-percent sample of ingested readings."""
    return sample_rows(ingested(spark, data_dir), fraction, seed)


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, approximate median and 95th percentile of rpm and throttle (mergeable sketches)."""
    rows = ingested(spark, data_dir, columns=["id", "rpm", "throttle_position"]).where(F.col("id").isNotNull())
    rpm = F.percentile_approx("rpm", [0.5, 0.95], 10000)
    thr = F.percentile_approx("throttle_position", [0.5, 0.95], 10000)
    q = rows.groupBy("id").agg(rpm.alias("_r"), thr.alias("_t"))
    return q.select(
        "id",
        F.col("_r")[0].cast("double").alias("rpm_p50"),
        F.col("_r")[1].cast("double").alias("rpm_p95"),
        F.col("_t")[0].cast("double").alias("throttle_p50"),
        F.col("_t")[1].cast("double").alias("throttle_p95"),
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per topic and broker hour (HyperLogLog++ sketches)."""
    rows = ingested(spark, data_dir, keep=("topic", "broker_time"), columns=["id"], collapse=False)
    rows = rows.where(F.col("id").isNotNull())
    return rows.groupBy("topic", floor_to(F.col("broker_time"), 3600).alias("hour")).agg(
        F.approx_count_distinct("id", 0.01).alias("devices")
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices that send at least ``share`` of all readings, with their record counts.

    Counting per device is a partial aggregation, so exact counts cost no more than
    a sketch here; the total comes from the same counts through a scalar subquery.
    """
    rows = ingested(spark, data_dir, columns=["id"]).where(F.col("id").isNotNull())
    counts = rows.groupBy("id").agg(F.count("*").alias("est_records"))
    total = counts.select(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= F.lit(share) * total)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records with an arrival lag and approximate 50th, 95th and 99th lag percentiles."""
    lagged = arrival_lags(spark, data_dir)
    q = lagged.groupBy("topic").agg(
        F.count("*").alias("records"), F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000).alias("_q")
    )
    return q.select("topic", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def daily_summary(lagged: DataFrame) -> DataFrame:
    """Per device and UTC reading day: readings, active minutes, mean rpm, hottest tire, late share.

    Two partial aggregations: first per (device, day, minute), then per (device, day),
    so the distinct-minute count never holds a device's rows in one task.
    """
    hottest = F.greatest(*[F.col(c.column) for c in TIRE_CHANNELS])
    per_minute = lagged.groupBy(
        "id", floor_to(F.col("reading_time"), 86400).alias("day"),
        floor_to(F.col("reading_time"), 60).alias("_minute"),
    ).agg(
        F.count("*").alias("_n"),
        F.sum("rpm").alias("_rpm_sum"),
        F.count("rpm").alias("_rpm_n"),
        F.max(hottest).alias("_hot"),
        F.sum((F.col("lag") > LATE_AFTER_S).cast("long")).alias("_late"),
    )
    return per_minute.groupBy("id", "day").agg(
        F.sum("_n").alias("readings"),
        F.count("*").alias("active_minutes"),
        (F.sum("_rpm_sum") / F.sum("_rpm_n")).alias("avg_rpm"),
        F.max("_hot").alias("max_tire_temp"),
        (F.sum("_late") / F.sum("_n")).alias("late_share"),
    )


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fleet report: one row per device and UTC day of reading time."""
    cols = ["id", "timestamp", "rpm"] + [c.column for c in TIRE_CHANNELS]
    rows = timed(ingested(spark, data_dir, keep=("broker_time",), columns=cols))
    lagged = rows.withColumn("lag", lag_seconds(F.col("broker_time"), F.col("reading_time")))
    return daily_summary(lagged)


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

_ING = f"ing AS ({INGESTED_ROWS_SQL})"
_TIMED = f"t AS (SELECT *, {READING_US_SQL} AS rus, epoch_us(broker_time) - ({READING_US_SQL}) AS lag_us FROM ing)"
_OK = "rus IS NOT NULL AND id IS NOT NULL"
_HOTTEST = "list_max([front_left_temp, front_right_temp, rear_left_temp, rear_right_temp])"

DEVICE_LATEST_READING_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT {READING_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rus DESC, uuid) AS rn FROM t WHERE {_OK}
) WHERE rn = 1
"""

DEVICE_CHANNEL_STATS_SQL = f"""
WITH {_ING}
SELECT id, count(*) AS readings, avg(rpm) AS avg_rpm, max(rpm) AS max_rpm, avg(throttle_position) AS avg_throttle,
       avg(brake) AS avg_brake, max({_HOTTEST}) AS max_tire_temp
FROM ing WHERE id IS NOT NULL GROUP BY id
"""

DEVICE_MINUTE_STATS_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT id, make_timestamptz(rus - rus % 60000000) AS minute, count(*) AS readings, avg(rpm) AS avg_rpm,
       max(gear) AS max_gear, max(brake) AS max_brake
FROM t WHERE {_OK} GROUP BY id, rus - rus % 60000000
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT id, count(*) AS late_records, max(lag_us) / 1000000.0 AS max_lag_seconds
FROM t WHERE {_OK} AND lag_us > 60000000 GROUP BY id
"""

DEVICE_CLOCK_OFFSET_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT id, count(*) AS records, quantile_cont(lag_us, 0.5) / 1000000.0 AS median_lag_seconds,
       count(*) FILTER (WHERE lag_us < 0) AS ahead_records
FROM t WHERE {_OK} GROUP BY id
"""

READING_INTERVAL_GAPS_SQL = f"""
WITH {_ING}, {_TIMED},
d AS (SELECT DISTINCT id, rus FROM t WHERE {_OK}),
l AS (SELECT id, rus, lag(rus) OVER (PARTITION BY id ORDER BY rus) AS p FROM d)
SELECT id, make_timestamptz(p) AS gap_start, make_timestamptz(rus) AS gap_end, (rus - p) / 1000000.0 AS gap_seconds
FROM l WHERE rus - p > 300000000
"""

DEVICE_SESSIONS_SQL = f"""
WITH {_ING}, {_TIMED},
x AS (SELECT id, uuid, rus, lag(rus) OVER (PARTITION BY id ORDER BY rus, uuid) AS p FROM t WHERE {_OK}),
y AS (SELECT *, sum(CASE WHEN p IS NULL OR rus - p > 300000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY rus, uuid ROWS UNBOUNDED PRECEDING) AS s FROM x)
SELECT id, make_timestamptz(min(rus)) AS session_start, make_timestamptz(max(rus)) AS session_end,
       count(*) AS readings
FROM y GROUP BY id, s
"""

GEAR_SHIFT_EVENTS_SQL = f"""
WITH {_ING}, {_TIMED},
g AS (SELECT uuid, id, rus, gear, lag(gear) OVER (PARTITION BY id ORDER BY rus, uuid) AS pg
      FROM t WHERE {_OK} AND gear IS NOT NULL)
SELECT uuid, id, make_timestamptz(rus) AS reading_time, pg AS from_gear, gear AS to_gear
FROM g WHERE pg IS NOT NULL AND pg <> gear
"""

RPM_MOVING_AVERAGE_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT uuid, id, make_timestamptz(rus) AS reading_time,
       avg(rpm) OVER (PARTITION BY id ORDER BY rus, uuid ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rpm_avg10
FROM t WHERE {_OK}
"""

DEVICE_ENRICHED_READINGS_SQL = f"""
WITH {_ING}
SELECT i.uuid, i.id, i.brake, i.front_left_temp, i.front_right_temp, i.gear, i.rear_left_temp,
       i.rear_right_temp, i.rpm, i.steer, i.throttle_position, i."timestamp", d.team, d.label, d.firmware
FROM ing i LEFT JOIN devices d ON d.device_id = i.id
"""

GEAR_USAGE_SHARE_SQL = f"""
WITH {_ING},
c AS (SELECT id, gear, count(*) AS readings FROM ing WHERE id IS NOT NULL AND gear IS NOT NULL GROUP BY id, gear)
SELECT id, gear, readings, readings / sum(readings) OVER (PARTITION BY id) AS share FROM c
"""

PAYLOAD_FIELD_COVERAGE_SQL = f"""
WITH {_ING}
SELECT topic, count(*) AS "rows", count(id) AS id_present, count(brake) AS brake_present, count(rpm) AS rpm_present,
       count(gear) AS gear_present, count(steer) AS steer_present,
       count(throttle_position) AS throttle_position_present, count("timestamp") AS timestamp_present,
       count(front_left_temp) AS front_left_temp_present
FROM ing GROUP BY topic
"""

RANGE_VIOLATION_REPORT_SQL = f"WITH {_ING}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.column}' AS channel, count(*) AS violations, min({c.column}) AS min_value, "
    f"max({c.column}) AS max_value FROM ing WHERE {c.column} < {c.lo} OR {c.column} > {c.hi} HAVING count(*) > 0"
    for c in ALL_CHANNELS
)

TIMESTAMP_FORMAT_CHECK_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT id, count(*) FILTER (WHERE rus IS NOT NULL) AS well_formed,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND rus IS NULL) AS malformed,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS missing
FROM t WHERE id IS NOT NULL GROUP BY id
"""

UNKNOWN_DEVICE_MESSAGES_SQL = f"""
WITH {_ING}
SELECT id, count(*) AS readings FROM ing
WHERE id IS NOT NULL AND id NOT IN (SELECT device_id FROM devices) GROUP BY id
"""

DEVICE_TOPIC_MISMATCH_SQL = f"""
WITH p AS ({parsed_rows_sql('SELECT topic, "partition", "offset", value FROM topic_log', "fleet", extra=("topic",))})
SELECT p.id, d.topic AS registered_topic, p.topic AS arrival_topic, count(*) AS messages
FROM p JOIN devices d ON d.device_id = p.id AND d.topic IS NOT NULL AND d.topic <> p.topic
GROUP BY p.id, d.topic, p.topic
"""

APPROX_HEAVY_DEVICES_SQL = f"""
WITH {_ING},
c AS (SELECT id, count(*) AS est_records FROM ing WHERE id IS NOT NULL GROUP BY id)
SELECT id, est_records FROM c WHERE est_records >= 0.01 * (SELECT sum(est_records) FROM c)
"""

DEVICE_DAILY_SUMMARY_SQL = f"""
WITH {_ING}, {_TIMED}
SELECT id, make_timestamptz(rus - rus % 86400000000) AS day, count(*) AS readings,
       count(DISTINCT rus - rus % 60000000) AS active_minutes, avg(rpm) AS avg_rpm,
       max({_HOTTEST}) AS max_tire_temp, avg(CASE WHEN lag_us > 60000000 THEN 1.0 ELSE 0.0 END) AS late_share
FROM t WHERE {_OK} GROUP BY id, rus - rus % 86400000000
"""

_CHANNELS = [c for c in TABLE_COLUMNS if c not in ("uuid", "id", "timestamp")]
_LAST_KNOWN_SQL = ", ".join(f"arg_min({c}, (-us, uuid)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _CHANNELS)
FLEET_MINUTE_STATE_SQL = f"""
WITH t AS (SELECT *, {READING_US_SQL} AS us FROM ({INGESTED_ROWS_SQL}))
SELECT id, make_timestamptz((us // 60000000 + age) * 60000000) AS "minute", {_LAST_KNOWN_SQL}
FROM t, range(5) ages(age) WHERE id IS NOT NULL AND us IS NOT NULL GROUP BY ALL
"""
