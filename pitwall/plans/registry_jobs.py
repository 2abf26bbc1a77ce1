"""Jobs over the device registry: a keyed table of its own schema, and faults by firmware version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import payload
from pitwall.functions.keys import random_key
from pitwall.operators.ingest import distinct_records, ingest
from pitwall.plans.common import INGESTED_ROWS_SQL, read_table, subscribed_log
from pitwall.schemas import READING_COLUMNS
from pitwall.sources import tables
from pitwall.sources.workspace import fresh_dir

REGISTRY_SCHEMA = T.StructType(
    [T.StructField("device_key", T.StringType()), T.StructField("device_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("topic", "team", "label", "firmware")]
    + [T.StructField("registered_at", T.TimestampType())]
)


def load_registry(devices: DataFrame, name: str, root: str) -> None:
    """Create the registry table unless it exists and append ``devices`` under new random keys.

    The keys are drawn once and stored, so every scan gives the same ones.
    """
    tables.create_table(devices.sparkSession, name, root, REGISTRY_SCHEMA)
    tables.append(devices.withColumn("device_key", random_key()), name)


def registry_table_load(spark: SparkSession, data_dir: str, name: str = "telemetry.devices") -> DataFrame:
    """Load the device registry into a keyed table and read it back.

    A table of that name that is filled already keeps its rows and gets no further ones.
    """
    if not tables.table_exists(spark, name) or tables.is_empty(spark, name):
        load_registry(read_table(spark, data_dir, "devices"), name, fresh_dir(spark, "registry"))
    return tables.scan(spark, name, keyed=False)


def faults_by_firmware(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Per firmware version: devices heard of, their records, and how many are unparseable or incomplete.

    A record's device is the one that its payload names or, without an id there, the one
    of the record key ``dev-<id>``.  Exact repeats of a record count once, redelivered
    payloads each; records of unknown devices are left out.  Devices without a firmware
    version are one group.
    """
    flagged = log.withColumn("_object", payload.is_json_object("value")).withColumnRenamed("timestamp", "broker_time")
    rows = distinct_records(ingest(flagged, keep=("key", "_object")))
    whole = F.least(*[F.col(c).isNotNull() for c in READING_COLUMNS])
    named = F.coalesce(F.concat(F.lit("dev-"), F.col("id").cast("string")), F.col("key").cast("string"))
    # A few counts for each device reach the join, however many records it sent.
    counts = rows.groupBy(named.alias("_device")).agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("_object")).alias("unparsed"),
        F.count_if(F.col("_object") & ~whole).alias("incomplete"),
    )
    known = devices.select("device_id", "firmware", F.concat(F.lit("dev-"), F.col("device_id").cast("string")).alias("_device"))
    sums = [F.sum(c).alias(c) for c in ("records", "unparsed", "incomplete")]
    found = counts.join(known, "_device").groupBy("firmware").agg(F.count_distinct("device_id").alias("devices"), *sums)
    return found.withColumn("fault_share", (F.col("unparsed") + F.col("incomplete")) / F.col("records"))


def firmware_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare firmware versions by their devices' faulty messages, to find a bad release."""
    return faults_by_firmware(subscribed_log(spark, data_dir), read_table(spark, data_dir, "devices"))


# Reference answer in DuckDB SQL over the tables registered as views by name.
_COMPLETE_SQL = " AND ".join(f'i."{c}" IS NOT NULL' for c in READING_COLUMNS)
FIRMWARE_FAULT_REPORT_SQL = f"""
WITH i AS (
  SELECT r.*, l.key FROM ({INGESTED_ROWS_SQL}) r
  JOIN (SELECT DISTINCT topic, "partition", "offset", key FROM topic_log) l USING (topic, "partition", "offset")
),
j AS (
  SELECT d.firmware, d.device_id, i._object, {_COMPLETE_SQL} AS _complete
  FROM i JOIN devices d
    ON d.device_id = i.id OR (i.id IS NULL AND i.key = encode('dev-' || d.device_id))
)
SELECT firmware, count(DISTINCT device_id) AS devices, count(*) AS records,
       count(*) FILTER (WHERE NOT _object) AS unparsed,
       count(*) FILTER (WHERE _object AND NOT _complete) AS incomplete,
       count(*) FILTER (WHERE NOT _object OR NOT _complete) / count(*) AS fault_share
FROM j GROUP BY firmware
"""
