"""Streaming jobs: the stream ends where the batch job does, and restarts change nothing."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest_jobs, log_jobs, publish_jobs
from pitwall.plans.common import ingested, log
from pitwall.sources import tables
from pitwall.sources.workspace import fresh_dir
from pitwall.streaming import generate
from tests.compare import rows_of_spark


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_retried_batch_leaves_one_copy(spark, sf001):
    table, root = ingest_jobs.fresh_table(spark, "retry")
    tables.create_table(spark, table, root)
    rows = ingested(spark, sf001)
    tables.append(rows, table, writer_id="w", batch_id=3)
    tables.append(rows, table, writer_id="w", batch_id=3)
    assert tables.scan(spark, table, keyed=False).count() == rows.count()


def test_generator_stream_equals_table_and_resumes(spark, sf001):
    devices = spark.read.parquet(os.path.join(sf001, "devices.parquet"))
    out, ckpt = fresh_dir(spark, "gen"), fresh_dir(spark, "ckpt")
    generate.run_generator(spark, devices, out, ckpt, ticks=3)
    generate.run_generator(spark, devices, out, ckpt, ticks=6)
    got = generate.read_generated(spark, out)
    want = publish_jobs.generate(devices, 6, 7, "2026-04-10T00:00:00Z", 5)
    _same(got, want)


def test_a_large_fleet_is_drawn_by_several_tasks(spark):
    devices = spark.range(2 * generate.DEVICES_PER_TASK + 1).withColumnRenamed("id", "device_id")
    ids = generate.device_ids(devices.union(devices))
    assert ids.rdd.getNumPartitions() == 3
    assert ids.count() == ids.distinct().count() == devices.count()
    assert generate.device_ids(devices.limit(5)).rdd.getNumPartitions() == 1


@pytest.fixture(scope="module")
def in_folders(spark, sf001) -> str:
    """The same tables, with the topic log as a folder of several files."""
    folder = fresh_dir(spark, "tables")
    log(spark, sf001).repartition(3).write.parquet(f"{folder}/topic_log.parquet")
    spark.read.parquet(f"{sf001}/subscriptions.parquet").write.parquet(f"{folder}/subscriptions.parquet")
    return folder


@pytest.fixture(scope="module")
def no_records(spark, sf001) -> str:
    """Tables of which the topic log is a folder without files."""
    folder = fresh_dir(spark, "no_records")
    os.makedirs(f"{folder.removeprefix('file:')}/topic_log.parquet")
    spark.read.parquet(f"{sf001}/subscriptions.parquet").write.parquet(f"{folder}/subscriptions.parquet")
    return folder


def test_audit_lines_keep_any_character(spark, sf001, monkeypatch):
    rows = log(spark, sf001).limit(2).withColumn("value", F.lit("a\u0000b\nc").cast("binary"))
    monkeypatch.setattr(log_jobs, "log", lambda spark, data_dir: rows)
    lines = [r["line"] for r in log_jobs.message_log(spark, sf001).collect()]
    assert len(lines) == 2 and all(line.endswith(": a\u0000b\nc") for line in lines)
