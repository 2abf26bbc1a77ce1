"""Shared inputs of the jobs: tables of a data folder and the ingested reading rows.

A data folder holds one Parquet file per table (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.timetext import reading_time
from pitwall.operators.ingest import distinct_records, ingest
from pitwall.sources.topic_log import keep_topics, read_log, subscribed_topics
from pitwall.sources.workspace import materialize

LOG_TABLE = "topic_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic log of a data folder, read with the envelope schema, spread over the cores."""
    return read_log(spark, table_path(data_dir, LOG_TABLE))


def subscribed_log(spark: SparkSession, data_dir: str, group: str = "ingest") -> DataFrame:
    """Log rows on topics the consumer group subscribes to (exact names), repeats kept."""
    subs = subscribed_topics(read_table(spark, data_dir, "subscriptions"), group)
    return keep_topics(log(spark, data_dir), subs)


def ingest_log(envelope: DataFrame, log_id: str = "fleet", keep=(), columns=None, collapse: bool = True) -> DataFrame:
    """Distinct records of an envelope DataFrame as keyed reading rows.

    ``keep`` names extra columns to carry (the broker time is available as
    ``broker_time``); they must be equal across copies of a record, as envelope
    columns are.  Exact repeats collapse after parsing, so the shuffle carries
    compact typed rows rather than raw payloads.
    With ``columns``, only the key and those reading columns are kept before the
    repeats collapse, so a report shuffles just what it reads.  ``collapse=False``
    skips the collapse for reports that exact repeats cannot change (a latest row,
    a set of distinct times), saving its shuffle.
    """
    src = envelope.withColumnRenamed("timestamp", "broker_time")
    rows = ingest(src, log_id, keep=tuple(keep))
    if columns is not None:
        rows = rows.select(*keep, "uuid", *[c for c in columns if c != "uuid"])
    return distinct_records(rows) if collapse else rows


def ingested(
    spark: SparkSession, data_dir: str, log_id: str = "fleet", group: str = "ingest", keep=(), columns=None,
    collapse: bool = True,
) -> DataFrame:
    """The rows batch ingest gives: one keyed reading row per subscribed log record."""
    return ingest_log(subscribed_log(spark, data_dir, group), log_id, keep, columns, collapse)


def timed(df: DataFrame, text: str = "timestamp", out: str = "reading_time", stage: str | None = None) -> DataFrame:
    """Rows with a strictly well-formed reading time and a device id; adds ``reading_time``.

    Spark filters rows before it computes their columns, so over parsed payloads every condition
    parses each payload again.  A job that stores its rows anyway names that ``stage``: then all
    rows are parsed once and stored, and conditions apply to the stored columns.
    """
    rows = df.withColumn(out, reading_time(F.col(text)))
    if stage:
        rows = materialize(rows, stage)
    return rows.where(F.col(out).isNotNull() & F.col("id").isNotNull())


# Reference answers in DuckDB SQL over the tables registered as views by name.  The
# parse below states the ingest rules without Spark's JSON reader: keys are read in
# order from json_each and the last of a repeated key wins; a payload cut off inside
# tire_temps is closed before that key.

_INT_FIELDS = (("id", "id"), ("rpm", "rpm"), ("gear", "gear"), ("steer", "steer"),
               ("throttle_position", "throttle_position"), ("brake", "Brake"))
_CORNERS = ("front_left", "front_right", "rear_left", "rear_right")


def _int_sql(v: str = "v", ty: str = "ty") -> str:
    return (f"CASE WHEN {ty} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST({v} AS VARCHAR) AS HUGEINT) "
            f"BETWEEN -2147483648 AND 2147483647 THEN CAST(CAST({v} AS VARCHAR) AS INTEGER) END")


def parsed_rows_sql(source: str, log_id: str = "fleet", extra=()) -> str:
    """DuckDB SQL: one keyed reading row per row of ``source`` (which yields topic,
    partition, offset and value, plus the ``extra`` columns carried along), with
    ``_object`` telling whether the payload is one JSON object."""
    carry = "".join(f"s.{c}, " for c in extra)
    ints = ",\n    ".join(f"max(CASE WHEN key = '{k}' THEN {_int_sql()} END) AS {c}" for c, k in _INT_FIELDS)
    corners = ",\n    ".join(f"max(CASE WHEN key = '{k}' THEN {_int_sql()} END) AS {k}_temp" for k in _CORNERS)
    return f"""
WITH src AS ({source}),
txt AS (
  SELECT row_number() OVER () AS _rid, *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS _t
  FROM src
),
doc AS (
  SELECT _rid,
    CASE WHEN _t IS NULL THEN FALSE WHEN json_valid(_t) THEN json_type(_t) = 'OBJECT' ELSE FALSE END AS _object,
    CASE
      WHEN _t IS NULL THEN NULL
      WHEN json_valid(_t) THEN CASE WHEN json_type(_t) = 'OBJECT' THEN _t END
      WHEN regexp_matches(_t, '^\\s*[{{].*"tire_temps"\\s*:\\s*([{{][^}}]*|"([^"\\\\]|\\\\.)*)$', 's')
       AND json_valid(regexp_replace(_t, '\\s*,?\\s*"tire_temps"\\s*:.*$', '', 's') || '}}')
        THEN regexp_replace(_t, '\\s*,?\\s*"tire_temps"\\s*:.*$', '', 's') || '}}'
    END AS _o
  FROM txt
),
kv AS (
  SELECT d._rid, e.key, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS ty
  FROM doc d, json_each(d._o) e WHERE d._o IS NOT NULL
  GROUP BY d._rid, e.key
),
flat AS (
  SELECT _rid,
    {ints},
    max(CASE WHEN key = 'timestamp' THEN CASE WHEN ty = 'VARCHAR' THEN json_extract_string(v, '$')
                                              WHEN ty = 'NULL' THEN NULL ELSE CAST(v AS VARCHAR) END END) AS "timestamp",
    max(CASE WHEN key = 'tire_temps' THEN CASE WHEN ty = 'OBJECT' THEN CAST(v AS VARCHAR)
                                               WHEN ty = 'VARCHAR' THEN json_extract_string(v, '$') END END) AS _tires,
    max(CASE WHEN key = 'tire_temps' THEN CASE WHEN ty = 'VARCHAR' THEN json_extract_string(v, '$')
                                               WHEN ty = 'NULL' THEN NULL ELSE CAST(v AS VARCHAR) END END) AS _tires_text
  FROM kv GROUP BY _rid
),
tdoc AS (
  SELECT _rid, CASE WHEN json_valid(_tires) THEN CASE WHEN json_type(_tires) = 'OBJECT' THEN _tires END END AS _o
  FROM flat
),
tkv AS (
  SELECT d._rid, e.key, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS ty
  FROM tdoc d, json_each(d._o) e WHERE d._o IS NOT NULL
  GROUP BY d._rid, e.key
),
tires AS (
  SELECT _rid,
    {corners}
  FROM tkv GROUP BY _rid
)
SELECT {carry}d._object,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS uuid,
       f.id, f.brake, t.front_left_temp, t.front_right_temp, f.gear, t.rear_left_temp, t.rear_right_temp,
       f.rpm, f.steer, f.throttle_position, f."timestamp", f._tires_text
FROM (SELECT *, md5(concat_ws(':', '{log_id}', topic, "partition", "offset")) AS h FROM txt) s
JOIN doc d ON d._rid = s._rid
LEFT JOIN flat f ON f._rid = s._rid LEFT JOIN tires t ON t._rid = s._rid
"""


SUBSCRIBED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp" AS broker_time
FROM topic_log WHERE topic IN (SELECT topic FROM subscriptions WHERE consumer_group = 'ingest')
"""

# Ingested rows with the record's topic, coordinates, broker time and payload.
INGESTED_ROWS_SQL = parsed_rows_sql(
    SUBSCRIBED_RECORDS_SQL, "fleet", extra=("topic", '"partition"', '"offset"', "broker_time", "value")
)

READING_COLUMNS_SQL = ("uuid, id, brake, front_left_temp, front_right_temp, gear, rear_left_temp, rear_right_temp, "
                       "rpm, steer, throttle_position, \"timestamp\"")

BATCH_INGEST_SQL = f"SELECT {READING_COLUMNS_SQL} FROM ({INGESTED_ROWS_SQL})"

# Reading time as microseconds since the epoch, when the text is strictly well-formed.
READING_US_SQL = ("CASE WHEN regexp_full_match(\"timestamp\", "
                  "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}Z') "
                  "THEN epoch_us(try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%S.%fZ')) END")

# Every log row with ``_t`` (payload text when valid UTF-8) and ``valid``: one JSON
# value, with no object repeating a key at any depth.
VALIDATED_LOG_SQL = """
WITH txt AS (
  SELECT row_number() OVER () AS _rid, *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS _t
  FROM topic_log
),
jv AS (SELECT *, CASE WHEN _t IS NULL THEN FALSE ELSE json_valid(_t) END AS _jv FROM txt),
dup AS (
  SELECT DISTINCT j._rid FROM jv j, json_tree(j._t) e
  WHERE j._jv AND e.key IS NOT NULL
  GROUP BY j._rid, e.parent, e.key HAVING count(*) > 1
)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, _t,
       _jv AND _rid NOT IN (SELECT _rid FROM dup) AS valid
FROM jv
"""
