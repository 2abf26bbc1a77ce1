"""Batch ingest of a topic log into a keyed reading table, and jobs built on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import keys, payload
from pitwall.operators.ingest import ingest
from pitwall.plans.common import INGESTED_ROWS_SQL, READING_COLUMNS_SQL, ingest_log, ingested, subscribed_log
from pitwall.schemas import COORDINATES, KEY_COLUMN, TABLE_COLUMNS
from pitwall.sources import tables
from pitwall.sources.workspace import fresh_dir


def fresh_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """A new table name in the session catalog and a new folder for its files."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}", fresh_dir(spark, prefix)


def store(rows: DataFrame, name: str, root: str, writer_id: str = "batch", batch_id: int = 0,
          distinct_keys: bool = False) -> None:
    """Create the keyed table if needed and write the rows as one idempotent batch.

    With ``distinct_keys`` (each key once in ``rows``) a load into an empty table
    marks the table's keys unique, so keyed scans need no aggregation.
    """
    spark = rows.sparkSession
    tables.create_table(spark, name, root)
    fresh = tables.is_empty(spark, name)
    tables.append(rows, name, writer_id=writer_id, batch_id=batch_id)
    if distinct_keys and fresh:
        tables.mark_unique(spark, name, True)


def batch_ingest(
    spark: SparkSession, data_dir: str, log_id: str = "fleet", group: str = "ingest",
    table: str | None = None, root: str | None = None,
) -> DataFrame:
    """Ingest every subscribed log record into a keyed table and return the table's rows.

    Steps: read the log with the envelope schema, keep subscribed topics (exact
    names), parse and key each record, collapse repeated records, and write the
    keyed table matching columns by name.
    """
    if table is None:
        table, root = fresh_table(spark, "readings")
    store(ingested(spark, data_dir, log_id, group), table, root, distinct_keys=True)
    return tables.scan(spark, table, keyed=True)


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 20, log_id: str = "fleet") -> DataFrame:
    """The first ``rows`` ingested rows by uuid.

    The keys follow from the record coordinates, so the smallest keys are found without
    reading payloads, and only their records are parsed.
    """
    log = subscribed_log(spark, data_dir)
    keyed = log.withColumn("_key", keys.row_key(log_id))
    first = keyed.select("_key").distinct().orderBy("_key").limit(rows)
    return ingest_log(keyed.join(first, "_key", "left_semi").select(*log.columns), log_id).orderBy("uuid")


def redelivery_dedup(spark: SparkSession, data_dir: str, log_id: str = "fleet", group: str = "ingest") -> DataFrame:
    """Ingest, storing each redelivered payload only once per topic.

    Of the records with the same topic and payload bytes the one with the earliest
    broker time (then partition, offset) is kept; records with a null or empty
    payload are all kept, as each is a group of its own.  Payloads are grouped by MD5
    digest and length, so the shuffle carries digests instead of payloads.
    """
    src = subscribed_log(spark, data_dir, group).withColumn("_h", F.md5("value")).withColumn(
        "_n", F.octet_length("value")
    )
    rows = ingest_log(src, log_id, keep=("topic", "partition", "offset", "broker_time", "_h", "_n"), collapse=False)
    own = F.when(F.coalesce("_n", F.lit(0)) == 0, F.col("uuid")).alias("_own")
    ranked = F.struct("broker_time", "partition", "offset", *[F.col(c) for c in TABLE_COLUMNS])
    firsts = rows.groupBy("topic", "_h", "_n", own).agg(F.min(ranked).alias("_r"))
    return firsts.select(*[F.col(f"_r.{c}").alias(c) for c in TABLE_COLUMNS])


def reconcile(log: DataFrame, stored: DataFrame, log_id: str) -> DataFrame:
    """Per topic of ``log``: its rows, distinct records, those found in ``stored`` by key, and of these
    the ones whose payload is not a JSON object."""
    records = log.groupBy(*COORDINATES).agg(
        F.count("*").alias("_rows"), F.max(~payload.is_json_object("value")).alias("_unparsed")
    ).withColumn("uuid", keys.row_key(log_id))
    found = stored.select("uuid").distinct().withColumn("_stored", F.lit(True))
    return records.join(found, "uuid", "left").groupBy("topic").agg(
        F.sum("_rows").alias("log_rows"),
        F.count("*").alias("records"),
        F.count("_stored").alias("ingested_rows"),
        F.count_if(F.col("_stored") & F.col("_unparsed")).alias("unparsed"),
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str, log_id: str = "fleet", group: str = "ingest",
                          table: str | None = None) -> DataFrame:
    """Per subscribed topic: log rows, distinct records, stored rows and unparsed payloads.

    The log is compared with the rows that ``table`` holds, so a lost write shows as
    ``ingested_rows`` below ``records``.  Without a table, the log is ingested into a new one.
    """
    stored = tables.scan(spark, table) if table else batch_ingest(spark, data_dir, log_id, group)
    return reconcile(subscribed_log(spark, data_dir, group), stored, log_id)


def newest_readings(log: DataFrame, name: str, log_id: str) -> DataFrame:
    """Per topic and partition of ``log``: its newest record's offset and the row that the table holds for it.

    The keys follow from the coordinates, so no payload is read.  A log has few partitions
    (its broker lists them all), so the keys are looked up one by one in the table.
    """
    spark = log.sparkSession
    newest = log.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    wanted = newest.withColumn("_key", keys.row_key(log_id)).collect()
    listed = spark.createDataFrame(wanted, "topic string, partition int, last_offset long, uuid string")
    return listed.join(tables.lookup(spark, name, [r["_key"] for r in wanted]), "uuid").select(
        "topic", "partition", "last_offset", *TABLE_COLUMNS
    )


def store_key_lookup(spark: SparkSession, data_dir: str, log_id: str = "fleet", group: str = "ingest") -> DataFrame:
    """Fill a keyed table from the log and look up the newest record of every topic partition in it."""
    name, root = fresh_table(spark, "readings_by_key")
    tables.create_table(spark, name, root, lookup_key=KEY_COLUMN)
    batch_ingest(spark, data_dir, log_id, group, table=name, root=root)
    return newest_readings(subscribed_log(spark, data_dir, group), name, log_id)


def ingest_messages(messages: DataFrame, log_id: str) -> DataFrame:
    """One keyed reading row per message of a DataFrame (topic, partition, offset, value).

    Unlike log ingest, nothing collapses: each message given is one row.
    """
    return ingest(messages, log_id)


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

BATCH_PREVIEW_SQL = f"SELECT {READING_COLUMNS_SQL} FROM ({INGESTED_ROWS_SQL}) ORDER BY uuid LIMIT 20"

REDELIVERY_DEDUP_SQL = f"""
WITH ing AS ({INGESTED_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY broker_time, "partition", "offset") AS rn
      FROM ing WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT {READING_COLUMNS_SQL} FROM r WHERE rn = 1
UNION ALL
SELECT {READING_COLUMNS_SQL} FROM ing WHERE value IS NULL OR octet_length(value) = 0
"""

INGEST_RECONCILIATION_SQL = f"""
WITH ing AS ({INGESTED_ROWS_SQL}),
per_record AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM topic_log
  WHERE topic IN (SELECT topic FROM subscriptions WHERE consumer_group = 'ingest')
  GROUP BY topic, "partition", "offset"
),
log_side AS (SELECT topic, CAST(sum(n) AS BIGINT) AS log_rows, count(*) AS records FROM per_record GROUP BY topic),
ing_side AS (SELECT topic, count(*) AS ingested_rows, count(*) FILTER (WHERE NOT _object) AS unparsed
             FROM ing GROUP BY topic)
SELECT l.topic, l.log_rows, l.records, coalesce(i.ingested_rows, 0) AS ingested_rows,
       coalesce(i.unparsed, 0) AS unparsed
FROM log_side l LEFT JOIN ing_side i ON i.topic = l.topic
"""

STORE_KEY_LOOKUP_SQL = f"""
SELECT topic, "partition", "offset" AS last_offset, {READING_COLUMNS_SQL} FROM ({INGESTED_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) = 1
"""
