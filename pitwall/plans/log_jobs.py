"""Jobs over the raw topic log: decoding, parsing stages, validation and log audits.

The per-row stages (decode, parse, flatten, key, validate) are narrow projections
and never shuffle.  The audits aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import keys, payload
from pitwall.functions.encode import audit_line
from pitwall.functions.timetext import floor_to
from pitwall.operators.ingest import flatten, parse, parse_nested, project
from pitwall.plans.common import VALIDATED_LOG_SQL, log, parsed_rows_sql, subscribed_log
from pitwall.schemas import COORDINATES, ENVELOPE_COLUMNS, TIRE_CORNERS, WIRE_KEYS
from pitwall.sources.topic_log import keep_topics, read_log, write_log
from pitwall.sources.workspace import fresh_dir


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload bytes read as UTF-8 text (bad sequences become U+FFFD)."""
    return log(spark, data_dir).select(*COORDINATES, payload.decode_text("value").alias("text"))


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload parsed against the eight-field schema, tire_temps as JSON text."""
    return parse(log(spark, data_dir))


def json_parse_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tire temperatures of each payload, sent as an object or a string holding one."""
    ok = payload.is_json_object("value")
    src = log(spark, data_dir).select(*COORDINATES, ok.alias("_obj"), payload.parse_payload("value").alias("_p"))
    tires = payload.parse_tires(F.col("_p.tire_temps"))
    return src.select(*COORDINATES, *[F.when(F.col("_obj"), tires.getField(c)).alias(c) for c in TIRE_CORNERS])


def struct_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed payload fields as top-level columns beside the coordinates, tire_temps as a struct.

    The struct is null only when the payload is not a JSON object; an object without
    (usable) tire temperatures gives a struct of four nulls.
    """
    src = log(spark, data_dir).select(
        *COORDINATES, payload.is_json_object("value").alias("_obj"), payload.parse_payload("value").alias("_p")
    )
    expanded = src.select(*COORDINATES, "_obj", "_p.*")
    nested = parse_nested(expanded, "tire_temps")
    return nested.select(
        *COORDINATES,
        *[F.col(f"`{k}`") for k in WIRE_KEYS if k != "tire_temps"],
        F.when(F.col("_obj"), F.struct(*[F.col("tire_temps").getField(c).alias(c) for c in TIRE_CORNERS]))
        .alias("tire_temps"),
    )


def nested_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tire-temperature field as its own ``<corner>_temp`` column beside the coordinates."""
    return flatten(json_parse_nested(spark, data_dir).select(
        *COORDINATES, F.struct(*TIRE_CORNERS).alias("tire_temps")), "tire_temps")


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven stored reading columns in table order, ``Brake`` renamed ``brake``."""
    parsed = parse(log(spark, data_dir))
    return project(flatten(parse_nested(parsed, "tire_temps"), "tire_temps"))


def json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A validity flag per record: payload is UTF-8 and one JSON value of any shape."""
    return log(spark, data_dir).select(*COORDINATES, payload.is_valid_json("value").alias("valid"))


def row_key(spark: SparkSession, data_dir: str, log_id: str = "fleet") -> DataFrame:
    """A stable UUID-shaped key per record, from the log id and the record's coordinates."""
    return log(spark, data_dir).select(*COORDINATES, keys.row_key(log_id).alias("uuid"))


def message_lines(envelope: DataFrame) -> DataFrame:
    """``<topic>: <payload>`` audit lines; a null or empty payload leaves nothing after the space."""
    return envelope.select(audit_line(F.col("topic"), payload.decode_text("value")).alias("line"))


def message_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record as an audit line to text files, then read the lines back.

    Payloads may hold line breaks, NUL or any other character, so each run closes its
    lines with a mark of its own that no payload can foresee.
    """
    out = out_dir or fresh_dir(spark, "message_log")
    end = f"\n-- {uuid.uuid4().hex}\n"
    message_lines(log(spark, data_dir)).write.mode("errorifexists").option("lineSep", end).text(out)
    return spark.read.option("lineSep", end).text(out).withColumnRenamed("value", "line")


def topic_filter(spark: SparkSession, data_dir: str, group: str = "ingest") -> DataFrame:
    """Log records whose topic equals a subscribed name byte for byte, envelope unchanged."""
    return subscribed_log(spark, data_dir, group)


def topic_replay(spark: SparkSession, data_dir: str, topic: str = "fleet.telemetry.07") -> DataFrame:
    """Every raw record of one topic from the start of the log (exact name)."""
    return keep_topics(log(spark, data_dir), [topic]).select("partition", "offset", "value", "timestamp")


def merge_logs(*logs: DataFrame) -> DataFrame:
    """Union of topic logs by column name; duplicates are kept and no order is implied."""
    out = logs[0].select(*ENVELOPE_COLUMNS)
    for other in logs[1:]:
        out = out.unionByName(other.select(*ENVELOPE_COLUMNS))
    return out


def topic_union(
    spark: SparkSession, data_dir: str, first: str = "fleet.telemetry.00", second: str = "fleet.diagnostics"
) -> DataFrame:
    """Merge two logs (here two topics of the folder's log) keeping every record."""
    src = log(spark, data_dir)
    return merge_logs(keep_topics(src, [first]), keep_topics(src, [second]))


def retention_trim(envelope: DataFrame, cutoff: str, out_dir: str) -> None:
    """Write the records with broker time at or after ``cutoff`` to a new log, partitioned by topic."""
    kept = envelope.where(F.col("timestamp") >= F.to_timestamp(F.lit(cutoff)))
    write_log(kept, out_dir, mode="errorifexists")


def topic_retention_trim(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-04-12T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Drop records older than the retention cutoff, writing the kept log to a new location."""
    out = out_dir or fresh_dir(spark, "trimmed_log")
    retention_trim(log(spark, data_dir), cutoff, out)
    return read_log(spark, out)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and first failing reason (null, empty, not_utf8, not_json)."""
    reasons = log(spark, data_dir).select("topic", payload.reject_reason("value").alias("reason"))
    return reasons.where(F.col("reason").isNotNull()).groupBy("topic", "reason").agg(F.count("*").alias("messages"))


def unknown_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys outside the reading schema, with message and topic counts.

    Keys come from ``json_object_keys`` on UTF-8 payloads whose top-level value is
    an object (null otherwise, so arrays, scalars and cut-off text drop out); a key
    repeated inside one object is counted once for that message.
    """
    text = payload.utf8_text("value")
    keys_of = F.json_object_keys(text)
    keyed = log(spark, data_dir).select("topic", F.explode(F.array_distinct(keys_of)).alias("json_key"))
    unknown = keyed.where(~F.col("json_key").isin(list(WIRE_KEYS)))
    return unknown.groupBy("json_key").agg(F.count("*").alias("messages"), F.countDistinct("topic").alias("topics"))


def duplicate_payload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once on a topic: copies, first and last broker time.

    Exact repeats of one record collapse first.  Groups are found on the topic and
    the payload's MD5 plus length, so the shuffle carries digests, not payloads;
    the payload bytes are then fetched for the (few) repeated groups only, through
    a semi join that adaptive execution broadcasts when the groups are few.
    """
    src = log(spark, data_dir).where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    digest = [F.md5("value").alias("_h"), F.octet_length("value").alias("_n")]
    records = src.select("topic", "partition", "offset", "timestamp", *digest).distinct()
    groups = (
        records.groupBy("topic", "_h", "_n")
        .agg(F.count("*").alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .where(F.col("copies") >= 2)
    )
    keys = ["topic", "_h", "_n"]
    payloads = (
        src.select("topic", "value", *digest)
        .join(groups.select(*keys), on=keys, how="left_semi")
        .dropDuplicates(keys)
    )
    return groups.join(payloads, on=keys).select("topic", "value", "copies", "first_seen", "last_seen")


def envelope_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log coordinates stored more than once (retried log writes), with the copy count."""
    return (
        log(spark, data_dir)
        .groupBy(*COORDINATES)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges between consecutive seen offsets of each topic partition.

    Distinct offsets are ordered within (topic, partition, offset bucket) windows;
    the previous offset across a bucket edge comes from the previous bucket's
    maximum, so one huge partition is split into many bounded window groups.
    """
    from pitwall.operators.sequence import previous_value

    offsets = log(spark, data_dir).select("topic", "partition", "offset").distinct()
    prev = previous_value(offsets, ["topic", "partition"], "offset", F.shiftright("offset", 20))
    return (
        prev.where(F.col("prev").isNotNull() & (F.col("offset") > F.col("prev") + 1))
        .select(
            "topic",
            "partition",
            (F.col("prev") + 1).alias("gap_start"),
            (F.col("offset") - 1).alias("gap_end"),
            (F.col("offset") - F.col("prev") - 1).alias("missing"),
        )
    )


def traffic_by_hour(envelope: DataFrame) -> DataFrame:
    """Records, payload bytes and null payloads per topic, partition and broker hour (UTC)."""
    return (
        envelope.select(
            "topic",
            "partition",
            floor_to(F.col("timestamp"), 3600).alias("hour"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("_bytes"),
            F.col("value").isNull().cast("long").alias("_null"),
        )
        .groupBy("topic", "partition", "hour")
        .agg(
            F.count("*").alias("records"),
            F.sum("_bytes").alias("payload_bytes"),
            F.sum("_null").alias("null_payloads"),
        )
    )


def topic_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log traffic per topic, partition and hour of broker time, repeats counted each time."""
    return traffic_by_hour(log(spark, data_dir))


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

ROW_KEY_SQL = """
SELECT topic, "partition", "offset",
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS uuid
FROM (SELECT *, md5(concat_ws(':', 'fleet', topic, "partition", "offset")) AS h FROM topic_log)
"""

TOPIC_FILTER_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_log
WHERE topic IN (SELECT topic FROM subscriptions WHERE consumer_group = 'ingest')
"""

TOPIC_REPLAY_SQL = """
SELECT "partition", "offset", value, "timestamp" FROM topic_log WHERE topic = 'fleet.telemetry.07'
"""

TOPIC_UNION_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_log
WHERE topic = 'fleet.telemetry.00'
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_log
WHERE topic = 'fleet.diagnostics'
"""

TOPIC_RETENTION_TRIM_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-04-12 00:00:00+00'
"""

ENVELOPE_REPEAT_ROWS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_log
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
     l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""

TOPIC_VOLUME_BY_HOUR_SQL = """
SELECT topic, "partition", make_timestamptz(CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM topic_log GROUP BY ALL
"""

DUPLICATE_PAYLOAD_GROUPS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
  FROM topic_log WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM r GROUP BY topic, value HAVING count(*) >= 2
"""

_ALL_PARSED = parsed_rows_sql(
    'SELECT topic, "partition", "offset", value FROM topic_log', "fleet", extra=("topic", '"partition"', '"offset"')
)

JSON_PARSE_SQL = f"""
SELECT topic, "partition", "offset", id, "timestamp", rpm, gear, steer, throttle_position, brake AS "Brake",
       _tires_text AS tire_temps
FROM ({_ALL_PARSED})
"""

JSON_PARSE_NESTED_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN _object THEN front_left_temp END AS front_left, CASE WHEN _object THEN front_right_temp END AS front_right,
       CASE WHEN _object THEN rear_left_temp END AS rear_left, CASE WHEN _object THEN rear_right_temp END AS rear_right
FROM ({_ALL_PARSED})
"""

NESTED_FLATTEN_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN _object THEN front_left_temp END AS front_left_temp,
       CASE WHEN _object THEN front_right_temp END AS front_right_temp,
       CASE WHEN _object THEN rear_left_temp END AS rear_left_temp,
       CASE WHEN _object THEN rear_right_temp END AS rear_right_temp
FROM ({_ALL_PARSED})
"""

OUTPUT_PROJECTION_SQL = f"""
SELECT id, brake, front_left_temp, front_right_temp, gear, rear_left_temp, rear_right_temp, rpm, steer,
       throttle_position, "timestamp"
FROM ({_ALL_PARSED})
"""

JSON_VALIDATE_SQL = f'SELECT topic, "partition", "offset", valid FROM ({VALIDATED_LOG_SQL})'

REJECT_REASON_SUMMARY_SQL = f"""
WITH v AS ({VALIDATED_LOG_SQL}),
r AS (
  SELECT topic, CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
                     WHEN _t IS NULL THEN 'not_utf8' WHEN NOT valid THEN 'not_json' END AS reason
  FROM v
)
SELECT topic, reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY topic, reason
"""

UNKNOWN_KEY_PROFILE_SQL = """
WITH v AS (SELECT topic, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS t FROM topic_log),
o AS (SELECT topic, t FROM v
      WHERE CASE WHEN t IS NULL THEN FALSE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE FALSE END),
k AS (SELECT topic, unnest(list_distinct(json_keys(t))) AS json_key FROM o)
SELECT json_key, count(*) AS messages, count(DISTINCT topic) AS topics FROM k
WHERE json_key NOT IN ('id', 'timestamp', 'rpm', 'gear', 'steer', 'throttle_position', 'Brake', 'tire_temps')
GROUP BY json_key
"""
