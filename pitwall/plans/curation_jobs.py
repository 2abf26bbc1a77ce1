"""Jobs that put right what producers got wrong: a clean analysis table, and a log with every message on its device's topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import payload
from pitwall.functions.timetext import is_iso_micros, reading_time
from pitwall.operators.ingest import first_copies
from pitwall.operators.sequence import numbered
from pitwall.plans.common import READING_US_SQL, log, parsed_rows_sql, read_table
from pitwall.plans.ingest_jobs import REDELIVERY_DEDUP_SQL, fresh_table, redelivery_dedup
from pitwall.schemas import ALL_CHANNELS, ENVELOPE_SCHEMA, KEY_COLUMN, READING_COLUMNS
from pitwall.sources import tables
from pitwall.sources.topic_log import write_log
from pitwall.sources.workspace import fresh_dir, materialize

CHANNELS = tuple(c for c in READING_COLUMNS if c not in ("id", "timestamp"))

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(KEY_COLUMN, T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("reading_time", T.TimestampType()),
        T.StructField("team", T.StringType()),
        T.StructField("firmware", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in CHANNELS]
)
QUARANTINE_SCHEMA = T.StructType([T.StructField(KEY_COLUMN, T.StringType()), T.StructField("reason", T.StringType())])


def fault(registered: Column) -> Column:
    """Why a reading is not fit for analysis: the first fault found, or null if there is none.

    A reading must be complete, with a well-formed time, every channel within its range,
    and from a ``registered`` device.
    """
    return F.coalesce(
        *[F.when(F.col(c).isNull(), f"{c} is missing") for c in READING_COLUMNS],
        F.when(~is_iso_micros(F.col("timestamp")), "timestamp is malformed"),
        *[F.when(~F.col(c.column).between(c.lo, c.hi), f"{c.column} is out of range") for c in ALL_CHANNELS],
        F.when(~registered, "device is not registered"),
    )


def load_curated(
    rows: DataFrame, devices: DataFrame, clean: tuple[str, str], quarantine: tuple[str, str], source: str = "log"
) -> None:
    """Sort reading rows into the table ``clean`` and the table ``quarantine``, each given by name and folder.

    Every row goes to exactly one of them.  Rows of the same ``source`` that were loaded
    before are replaced, so a load can be repeated, also after devices were registered late.
    """
    spark = rows.sparkSession
    registry = devices.select("device_id", "team", "firmware")
    known = rows.join(registry, rows["id"].cast("long") == registry["device_id"], "left")
    judged = known.withColumn("reason", fault(F.col("device_id").isNotNull()))
    judged = materialize(judged.withColumn("reading_time", reading_time(F.col("timestamp"))), "judged")
    for (name, root), schema, kept in (
        (clean, CLEAN_SCHEMA, F.col("reason").isNull()),
        (quarantine, QUARANTINE_SCHEMA, F.col("reason").isNotNull()),
    ):
        tables.create_table(spark, name, root, schema)
        tables.append(judged.where(kept).select(*schema.names), name, writer_id=f"curated-{source}", batch_id=0)


def curated_readings_load(spark: SparkSession, data_dir: str, log_id: str = "fleet") -> DataFrame:
    """Load complete, plausible readings of registered devices into a typed table and quarantine the others.

    Each delivered payload counts once.  Returns the clean table.
    """
    clean, quarantine = fresh_table(spark, "curated_readings"), fresh_table(spark, "quarantined_readings")
    load_curated(redelivery_dedup(spark, data_dir, log_id), read_table(spark, data_dir, "devices"), clean, quarantine, log_id)
    return tables.scan(spark, clean[0])


REROUTED_SCHEMA = T.StructType(
    [*ENVELOPE_SCHEMA, T.StructField("source_topic", T.StringType()), T.StructField("source_offset", T.LongType())]
)
REROUTED_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "source_topic", "source_offset")


def rerouted(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Every record of a log on the registered topic of the device that its payload names.

    Records without a registered topic stay where they are.  Offsets count from 0 without
    gaps by broker time, then old topic and offset, so rerouting the result changes nothing.
    Repeats of a record collapse; redeliveries at other offsets stay.
    """
    routes = devices.where(F.col("topic").isNotNull()).select("device_id", F.col("topic").alias("_route"))
    records = log.withColumnsRenamed({"topic": "source_topic", "offset": "source_offset"})
    records = records.withColumn("_device", payload.parse_payload("value").getField("id").cast("long"))
    moved = records.join(routes, F.col("_device") == F.col("device_id"), "left").withColumn(
        "_place", F.struct(F.coalesce("_route", "source_topic").alias("topic"), "partition")
    )
    routed = materialize(moved.withColumn("_us", F.unix_micros("timestamp")).drop("_device", "device_id", "_route"), "routed")
    kept = first_copies(routed, ["source_topic", "partition", "source_offset"])
    found = numbered(kept, "_place", ["_us", "source_topic", "source_offset"], "offset")
    return found.withColumn("topic", F.col("_place.topic")).select(*REROUTED_COLUMNS)


def topic_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log anew with misrouted messages on their devices' topics, and read it back."""
    target = fresh_dir(spark, "rerouted_log")
    found = rerouted(log(spark, data_dir), read_table(spark, data_dir, "devices"))
    write_log(found, target, mode="errorifexists", extra=("source_topic", "source_offset"))
    return spark.read.schema(REROUTED_SCHEMA).parquet(target).select(*REROUTED_COLUMNS)


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

_IN_RANGE_SQL = " AND ".join(f"{c.column} BETWEEN {c.lo} AND {c.hi}" for c in ALL_CHANNELS)
CURATED_READINGS_LOAD_SQL = f"""
SELECT uuid, id, make_timestamptz(us) AS reading_time, team, firmware, {", ".join(CHANNELS)}
FROM (SELECT *, {READING_US_SQL} AS us FROM ({REDELIVERY_DEDUP_SQL})) r JOIN devices d ON d.device_id = r.id
WHERE us IS NOT NULL AND {_IN_RANGE_SQL}
"""

_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp" AS broker_time, timestampType
FROM topic_log
"""
_CARRIED = ("key", "value", "topic", '"partition"', '"offset"', "broker_time", "timestampType")
TOPIC_REROUTE_SQL = f"""
WITH r AS (
  SELECT p.*, coalesce(d.topic, p.topic) AS route
  FROM ({parsed_rows_sql(_RECORDS_SQL, extra=_CARRIED)}) p LEFT JOIN devices d ON d.device_id = p.id
)
SELECT route AS topic, "partition",
       row_number() OVER (PARTITION BY route, "partition" ORDER BY broker_time, topic, "offset") - 1 AS "offset",
       key, value, broker_time AS "timestamp", timestampType, topic AS source_topic, "offset" AS source_offset
FROM r
"""
