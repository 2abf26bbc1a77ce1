"""Alerts for devices that fall silent, kept right whatever order the log is read in.

A device's records are reduced to *spans*: stretches of broker time without a silence.
Each micro-batch joins its records to the stored spans, so the state is as large as the
number of silences, not of records.  A late record can close a silence, which withdraws
its alert.  A retried batch starts from what was there before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import payload
from pitwall.functions.timetext import MICROS_PER_SECOND
from pitwall.sources import tables
from pitwall.sources.topic_log import keep_topics, read_log_stream
from pitwall.sources.workspace import materialize
from pitwall.streaming.runner import await_completion, writer_id_for

SILENCE_SECONDS = 300
_SILENCE_US = SILENCE_SECONDS * MICROS_PER_SECOND

#: Rows are only added: a span that has grown is stored again, and its older, shorter rows stay true.
#: So no row is ever ``gone``; the column is there for tables that were created with it.
SPAN_SCHEMA = (
    T.StructType().add("span_key", "string").add("id", "integer").add("first_us", "long").add("last_us", "long").add("gone", "boolean")
)
#: An alert that a later record has disproved stays as a row with ``gone`` set.
ALERT_SCHEMA = (
    T.StructType().add("alert_key", "string").add("id", "integer")
    .add("silent_since", "timestamp").add("resumed_at", "timestamp").add("gone", "boolean")
)


def heard(records: DataFrame) -> DataFrame:
    """Log records as ``(id, first_us, last_us)`` pieces of broker time, each as short as its one record."""
    rows = records.select(payload.parse_payload("value").getField("id").alias("id"), F.unix_micros("timestamp").alias("_us"))
    return rows.select("id", F.col("_us").alias("first_us"), F.col("_us").alias("last_us"))


def spans(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Join ``(id, first_us, last_us)`` pieces of a device that no silence separates; pieces may overlap.

    ``next_us`` is when the device's next span begins, and ``known`` tells whether ``stored`` has the span as it is.
    Pieces without a device only tell how far the log has come; they become one span.  Those without a time tell nothing.
    """
    length = F.col("last_us") - F.col("first_us")
    pieces = stored.select("id", "first_us", "last_us", length.alias("_stored")).unionByName(
        new.select("id", "first_us", "last_us", F.lit(None).cast("long").alias("_stored"))
    )
    joined = [F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.max("_stored").alias("_stored")]
    # Pieces that begin within one such stretch can't have a silence between them.
    stretch = F.floor(F.col("first_us") / F.lit(_SILENCE_US)).alias("_stretch")
    pieces = pieces.where(F.col("first_us").isNotNull()).groupBy("id", stretch).agg(*joined)

    order = Window.partitionBy("id").orderBy("first_us", "last_us")
    reached = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("id").isNotNull() & (F.col("first_us") > F.col("_reached") + _SILENCE_US)
    marked = pieces.withColumn("_reached", reached).withColumn("_opens", F.coalesce(opens, F.lit(False)).cast("int"))
    found = marked.withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.groupBy("id", "_span").agg(*joined)
    # No stored piece is longer than the span that holds it, and one as long is the span itself.
    known = F.coalesce(F.col("_stored") == length, F.lit(False)).alias("known")
    following = F.lead("first_us").over(Window.partitionBy("id").orderBy("_span")).alias("next_us")
    return found.select("id", "first_us", "last_us", following, known)


def silences(current: DataFrame) -> DataFrame:
    """The alerts that follow from all current spans: the end of each span that another record is far enough from."""
    clock = current.agg(F.max("last_us")).first()[0]
    ended = current.where(F.col("id").isNotNull())
    ended = ended.where(F.col("next_us").isNotNull() | (F.col("last_us") + _SILENCE_US < F.lit(clock)))
    return ended.select(
        F.concat_ws("/", "id", "last_us").alias("alert_key"), "id", F.timestamp_micros("last_us").alias("silent_since"),
        F.timestamp_micros("next_us").alias("resumed_at"), F.lit(False).alias("gone"),
    )


def silence_sink(state: str, alerts: str, checkpoint: str):
    """A ``foreachBatch`` function that keeps the spans in table ``state`` and the alerts in table ``alerts`` up to date."""
    writer = writer_id_for(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = tables.rows_without(spark, state, writer, batch_id)
        current = materialize(spans(stored, heard(batch)), "spans")
        grown = current.where(~F.col("known")).withColumn("span_key", F.concat_ws("/", "id", "first_us"))
        tables.append(grown.withColumn("gone", F.lit(False)), state, writer_id=writer, batch_id=batch_id)

        # Alerts that no longer follow from the spans are written as gone.
        raised = tables.scan_without(spark, alerts, writer, batch_id, "alert_key").where("not gone")
        changed = tables.changes(raised, silences(current), "alert_key").withColumn("gone", F.col("change") == "delete")
        tables.append(materialize(changed.drop("change"), "changed"), alerts, writer_id=writer, batch_id=batch_id)

    return handle


def create_silence_tables(spark: SparkSession, state: tuple[str, str], alerts: tuple[str, str]) -> None:
    """Create the two tables of the watch, each given by name and folder, unless they exist."""
    tables.create_table(spark, *state, SPAN_SCHEMA)
    tables.create_table(spark, *alerts, ALERT_SCHEMA)


def watch_silence(
    spark: SparkSession, log_dir: str, topics, state: str, alerts: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Bring the alerts up to date with all records of a log folder that the checkpoint has not seen yet."""
    stream = keep_topics(read_log_stream(spark, log_dir, max_files_per_trigger=max_files_per_trigger), topics)
    writer = stream.select("value", "timestamp").writeStream.option("checkpointLocation", checkpoint)
    await_completion(writer.trigger(availableNow=True).foreachBatch(silence_sink(state, alerts, checkpoint)).start())


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every silence of more than five minutes: ``id``, ``silent_since``, and ``resumed_at`` (null while it lasts)."""
    return tables.scan(spark, alerts, key="alert_key").where("not gone").select("id", "silent_since", "resumed_at")


# Reference answer in DuckDB SQL over a view ``records`` (id, us): the device, if any, and
# the broker time of every subscribed record.
SILENCE_ALERTS_SQL = f"""
WITH t AS (SELECT id, us, lead(us) OVER (PARTITION BY id ORDER BY us) AS next FROM (SELECT DISTINCT id, us FROM records))
SELECT id, make_timestamptz(us) AS silent_since, make_timestamptz(next) AS resumed_at
FROM t WHERE id IS NOT NULL AND coalesce(next, (SELECT max(us) FROM records)) > us + {_SILENCE_US}
"""
