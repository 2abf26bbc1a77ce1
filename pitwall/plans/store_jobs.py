"""Jobs over the stored keyed reading table: scans, lookups, exports and table lifecycle."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.timetext import is_iso_micros, reading_time
from pitwall.plans.common import read_table, table_path
from pitwall.plans.device_jobs import latest_per_device
from pitwall.plans.ingest_jobs import fresh_table
from pitwall.schemas import TABLE_COLUMNS, TABLE_SCHEMA
from pitwall.sources import tables
from pitwall.sources.workspace import fresh_dir

STORE = "telemetry_store"
UPDATES = "store_updates"


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reading rows, columns by name in table order."""
    return tables.read_rows(spark, table_path(data_dir, STORE))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its twelve columns, nulls kept, in table column order."""
    return stored_rows(spark, data_dir)


def store_device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent stored reading (well-formed reading times only)."""
    return latest_per_device(stored_rows(spark, data_dir))


def device_history(rows: DataFrame, device_id: int) -> DataFrame:
    """Every stored reading of one device; the predicate reaches the Parquet scan."""
    return rows.where(F.col("id") == F.lit(device_id))


def device_history_lookup(spark: SparkSession, data_dir: str, device_id: int = 42) -> DataFrame:
    """Every stored reading of one device."""
    return device_history(stored_rows(spark, data_dir), device_id)


def _iso(instant: str) -> str:
    when = datetime.fromisoformat(instant.replace("Z", "+00:00")).astimezone(timezone.utc)
    return when.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def time_range(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Stored readings with a well-formed reading time in ``[start, end)`` (ISO text, UTC).

    Well-formed reading-time text sorts in time order, so a plain string range on
    the column is pushed to the Parquet scan for row-group skipping; the strict
    parse then drops malformed texts that happen to sort inside the range.
    """
    lo, hi = F.lit(_iso(start)), F.lit(_iso(end))
    t = reading_time(F.col("timestamp"))
    return rows.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).where(
        t.isNotNull() & (t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end)))
    )


def store_time_range_lookup(
    spark: SparkSession, data_dir: str, start: str = "2026-04-05T00:00:00Z", end: str = "2026-04-06T00:00:00Z"
) -> DataFrame:
    """Stored readings taken within one day."""
    return time_range(stored_rows(spark, data_dir), start, end)


def export_by_day(rows: DataFrame, out_dir: str) -> None:
    """Write rows partitioned by reading day (``unknown`` when the time text is not well-formed)."""
    day = F.when(is_iso_micros(F.col("timestamp")), F.substring("timestamp", 1, 10)).otherwise(F.lit("unknown"))
    # Each day is gathered first (large days are split by size), so it gets few files.
    # Sorting inside each task keeps one open file per day and clusters rows by device
    # and time, so later lookups skip row groups.
    rows.withColumn("day", day).hint("rebalance", "day").sortWithinPartitions("day", "id", "timestamp") \
        .write.mode("errorifexists").partitionBy("day").parquet(out_dir)


def store_export_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the stored table partitioned by reading day and read the export back."""
    out = out_dir or fresh_dir(spark, "export_by_day")
    export_by_day(stored_rows(spark, data_dir), out)
    schema = T.StructType(TABLE_SCHEMA.fields + [T.StructField("day", T.StringType())])
    return spark.read.schema(schema).parquet(out).select(*TABLE_COLUMNS, "day")


def compact_writes(writes: DataFrame, key: str = "uuid", order: str = "written_at") -> DataFrame:
    """One row per key from appended writes: the newest by ``order``, nulls in it kept."""
    cols = list(TABLE_COLUMNS) + [order]
    return tables.latest_per_key(writes, key, [order], cols)


def store_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact appended keyed writes to one current row per key, written to a new location."""
    out = out_dir or fresh_dir(spark, "compacted")
    compact_writes(read_table(spark, data_dir, UPDATES)).sortWithinPartitions("id", "timestamp") \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*TABLE_COLUMNS, "written_at")


def filled_table(
    spark: SparkSession, data_dir: str, name: str | None = None, distinct_keys: bool = False
) -> tuple[str, str]:
    """A keyed table with the stored rows of the data folder; a table that exists already is left as it is.

    ``distinct_keys`` says that the stored rows hold each key once.
    """
    if name is None:
        name, root = fresh_table(spark, "store")
    else:
        root = fresh_dir(spark, name.replace(".", "_"))
    if not tables.table_exists(spark, name):
        tables.create_table(spark, name, root)
        tables.append(stored_rows(spark, data_dir), name, writer_id="load", batch_id=0)
        if distinct_keys:
            tables.mark_unique(spark, name, True)
    return name, root


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update batch into the stored table; each key keeps its newest version."""
    name, _ = filled_table(spark, data_dir)
    tables.upsert(read_table(spark, data_dir, UPDATES), name, order="written_at")
    return tables.scan(spark, name, keyed=True)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the update batch (its columns in another order) to the stored table, by name."""
    name, _ = filled_table(spark, data_dir)
    batch = read_table(spark, data_dir, UPDATES).select(*reversed(TABLE_COLUMNS))
    tables.append(batch, name)
    return tables.scan(spark, name, keyed=False)


def table_create(spark: SparkSession, data_dir: str, name: str = "telemetry.readings") -> DataFrame:
    """Create namespace and table if absent, on a table already holding the stored rows; nothing changes.

    A table of that name that the catalog holds already, say from another data folder, keeps its own rows.
    """
    _, root = filled_table(spark, data_dir, name)
    tables.create_table(spark, name, root)
    tables.create_table(spark, name, root)
    return tables.scan(spark, name, keyed=False)


def table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate a filled table of its own empty, then load the update batch: only it remains."""
    name, root = filled_table(spark, data_dir)
    tables.reset_table(spark, name, root)
    tables.append(read_table(spark, data_dir, UPDATES), name)
    return tables.scan(spark, name, keyed=False)


# Reference answers in DuckDB SQL over the tables registered as views by name; the
# tests compare the jobs above with them.

_COLS = ("uuid, id, brake, front_left_temp, front_right_temp, gear, rear_left_temp, rear_right_temp, "
         "rpm, steer, throttle_position, \"timestamp\"")
_WELL_FORMED = ("regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}Z') "
                "AND try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%S.%fZ') IS NOT NULL")

TABLE_SCAN_SQL = f"SELECT {_COLS} FROM telemetry_store"

DEVICE_HISTORY_LOOKUP_SQL = f"SELECT {_COLS} FROM telemetry_store WHERE id = 42"

STORE_TIME_RANGE_LOOKUP_SQL = f"""
SELECT {_COLS} FROM telemetry_store
WHERE {_WELL_FORMED}
  AND try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') >= TIMESTAMP '2026-04-05 00:00:00'
  AND try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') < TIMESTAMP '2026-04-06 00:00:00'
"""

STORE_DEVICE_LATEST_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') DESC, uuid) AS rn
  FROM telemetry_store WHERE id IS NOT NULL AND {_WELL_FORMED}
) WHERE rn = 1
"""

STORE_EXPORT_BY_DAY_SQL = f"""
SELECT {_COLS}, CASE WHEN {_WELL_FORMED} THEN substr("timestamp", 1, 10) ELSE 'unknown' END AS day
FROM telemetry_store
"""

STORE_COMPACTION_SQL = f"""
SELECT {_COLS}, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY written_at DESC) AS rn FROM store_updates
) WHERE rn = 1
"""

TABLE_UPSERT_SQL = f"""
WITH u AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY written_at DESC) AS rn FROM store_updates
  ) WHERE rn = 1
)
SELECT * FROM u
UNION ALL
SELECT {_COLS} FROM telemetry_store s WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.uuid = s.uuid)
"""

TABLE_APPEND_SQL = f"SELECT {_COLS} FROM telemetry_store UNION ALL SELECT {_COLS} FROM store_updates"

TABLE_CREATE_SQL = TABLE_SCAN_SQL

TABLE_RESET_SQL = f"SELECT {_COLS} FROM store_updates"
