"""Kafka topics as a topic log, through Spark's Kafka connector.

The connector's columns are the envelope (key, value, topic, partition, offset,
timestamp, timestampType), so every transform that runs on a Parquet log runs on
Kafka unchanged.  The connector jar must be on the classpath
(``spark-sql-kafka-0-10`` built for the cluster's Spark and Scala versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.schemas import ENVELOPE_COLUMNS

KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def kafka_available(spark: SparkSession) -> bool:
    """True when the Kafka connector is on the session's classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(KAFKA_PROVIDER)
        return True
    except Exception:
        return False


def require_kafka(spark: SparkSession) -> None:
    if not kafka_available(spark):
        raise RuntimeError(
            "The Kafka connector is not on the classpath; add spark-sql-kafka-0-10 for this Spark version."
        )


def source_options(
    bootstrap: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    extra: dict | None = None,
) -> dict:
    """Reader options: exact topic names, from the earliest retained record by default.

    ``min_partitions`` splits large topic partitions over more tasks; the offset cap
    bounds the first micro-batch after a long outage.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def read_stream(spark: SparkSession, bootstrap: str, topics: list[str], **kw) -> DataFrame:
    """Subscribed topics as an unbounded envelope stream."""
    require_kafka(spark)
    return spark.readStream.format("kafka").options(**source_options(bootstrap, topics, **kw)).load() \
        .select(*ENVELOPE_COLUMNS)


def read_batch(spark: SparkSession, bootstrap: str, topics: list[str], ending_offsets: str = "latest", **kw) -> DataFrame:
    """Subscribed topics from the starting offsets up to ``ending_offsets``, as a batch."""
    require_kafka(spark)
    opts = source_options(bootstrap, topics, **kw)
    opts["endingOffsets"] = ending_offsets
    return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)


def write_batch(messages: DataFrame, bootstrap: str, extra: dict | None = None) -> None:
    """Produce messages (``topic``, ``value`` and optionally ``key``) to their topics."""
    require_kafka(messages.sparkSession)
    cols = [c for c in ("key", "value", "topic") if c in messages.columns]
    opts = {"kafka.bootstrap.servers": bootstrap}
    opts.update(extra or {})
    messages.select(*cols).write.format("kafka").options(**opts).save()
