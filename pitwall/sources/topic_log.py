"""Topic logs stored as Parquet files with the Kafka envelope columns.

A log folder holds Parquet files (optionally partitioned by ``topic``) whose rows
are records: ``key, value, topic, partition, offset, timestamp, timestampType``.
Reads always pass the envelope schema, so nothing is inferred and a stream source
can start on an empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

# Up to this many subscribed names are inlined as an IN list, which Parquet can use
# for row-group and partition pruning; longer lists fall back to a semi join.
MAX_INLINE_TOPICS = 10_000
# Bytes of files that one micro-batch of a log stream takes, unless it is told a number of files.
BYTES_PER_TRIGGER = 64 << 30
# Compressed bytes of a row group.  Payloads take long to parse, so several tasks should share a large file.
ROW_GROUP_BYTES = 2 << 20


def read_log(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """Read a topic log (a folder, or one file via ``file_glob`` on its folder) in batch.

    Parquet splits by row group, so a log is parsed by as many tasks as it has row
    groups; producers should not write one large group.
    """
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic-log folder as an unbounded stream from its earliest file.

    A log that may also be a single file has to be named by a pattern, such as ``{log}.parquet``.

    A micro-batch takes at most ``max_files_per_trigger`` files, or else files of up to
    ``BYTES_PER_TRIGGER`` together, so a backlog is worked off in batches of bounded size.

    New files that appear in the folder are picked up by later micro-batches; the
    checkpoint of the query that consumes this stream records which files were read.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def subscribed_topics(subscriptions: DataFrame, consumer_group: str) -> DataFrame:
    """Distinct topic names a consumer group subscribes to, as listed (no trimming or case folding)."""
    return (
        subscriptions.where(F.col("consumer_group") == F.lit(consumer_group))
        .select("topic")
        .where(F.col("topic").isNotNull())
        .distinct()
    )


def keep_topics(log: DataFrame, topics: DataFrame | list[str]) -> DataFrame:
    """Keep the log rows whose topic equals one of ``topics`` exactly.

    A short list is inlined as ``topic IN (...)`` so the filter reaches the Parquet
    scan; a longer one becomes a left-semi join, which never repeats log rows even
    when a name is listed twice.
    """
    if isinstance(topics, list):
        names = sorted(set(topics))
    else:
        head = [r[0] for r in topics.select("topic").distinct().limit(MAX_INLINE_TOPICS + 1).collect()]
        if len(head) > MAX_INLINE_TOPICS:
            return log.join(topics.select("topic").distinct(), on="topic", how="left_semi").select(*log.columns)
        names = sorted(head)
    if not names:
        return log.where(F.lit(False))
    return log.where(F.col("topic").isin(names))


def write_log(
    df: DataFrame, path: str, mode: str = "append", tasks_per_topic: int | None = None, extra: tuple[str, ...] = ()
) -> None:
    """Write envelope rows, with the columns in ``extra``, to a log folder, partitioned by topic for topic pruning on read.

    Each topic is gathered first, so it gets few files: adaptive execution splits large
    topics by size.  Micro-batches run without it, so they name how many tasks share a topic.
    """
    cols = [c for c in ENVELOPE_COLUMNS if c in df.columns]
    rows = df.select(*cols, *extra)
    if tasks_per_topic:
        rows = rows.repartition("topic", F.pmod(F.xxhash64("partition", "offset"), F.lit(tasks_per_topic)))
    else:
        rows = rows.hint("rebalance", "topic")
    rows.write.mode(mode).option("parquet.block.size", str(ROW_GROUP_BYTES)).partitionBy("topic").parquet(path)


def to_envelope(df: DataFrame) -> DataFrame:
    """Fill the envelope columns a producer leaves unset (key, broker time, time type) with nulls."""
    types = {f.name: f.dataType for f in ENVELOPE_SCHEMA.fields}
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in ENVELOPE_COLUMNS]
    )
