"""Load-test readings emitted as a stream: one tick of every device per trigger."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.common import read_table
from pitwall.plans.publish_jobs import GENERATED_COLUMNS, reading_columns
from pitwall.sources.workspace import fresh_dir, materialize

TICK_DIR = "tick"
#: Devices that one task draws in a tick, well under a second of work.
DEVICES_PER_TASK = 10_000


def tick_sink(ids: DataFrame, out: str, ticks: int, seed: int, start: str, interval_s: int,
              finished: threading.Event):
    """``foreachBatch`` function drawing one tick of all devices per micro-batch.

    Micro-batch n is tick n; the draws come from the device ids with the tick as a
    literal (no join), and each tick is written to its own folder, replaced whole if the
    batch is retried.  A micro-batch past the last tick fails instead of being committed,
    so a later run with more ticks continues right after the last one.
    """
    # The expressions are the same for every tick, so they are built once.
    columns = reading_columns(seed, start, interval_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The source emits one row per batch, numbered from 0, so batch n carries tick n.
        tick = int(batch_id)
        if tick >= ticks:
            finished.set()
            raise RuntimeError(f"tick {tick} is past the last")
        rows = ids.select("id", F.lit(tick).cast("long").alias("tick")).select(*columns)
        # The folder names the tick.  As no number in the plan then differs between ticks, Spark
        # compiles the drawing code once.
        rows.drop("tick").write.mode("overwrite").parquet(f"{out}/{TICK_DIR}={tick:06d}")
        if tick == ticks - 1:
            finished.set()

    return handle


def device_ids(devices: DataFrame) -> DataFrame:
    """The distinct ids, stored in as many parts as a tick needs tasks.

    The stream's own plans run without adaptive execution, so a tick starts one task for
    each part: few for a small fleet, more as it grows.
    """
    ids = materialize(devices.select(F.col("device_id").alias("id")).distinct(), "device_ids")
    return materialize(ids.repartition(max(1, -(-ids.count() // DEVICES_PER_TASK))), "device_ids")


def run_generator(spark: SparkSession, devices: DataFrame, out: str, checkpoint: str, ticks: int = 720,
                  seed: int = 7, start: str = "2026-04-10T00:00:00Z", interval_s: int = 5,
                  trigger_interval: str = "0 seconds") -> None:
    """Emit ticks until the last one is written; restarting on the same checkpoint continues at the next tick."""
    finished = threading.Event()
    ids = device_ids(devices)
    source = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    q = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger_interval)
        .foreachBatch(tick_sink(ids, out, ticks, seed, start, interval_s, finished))
        .start()
    )
    try:
        while not finished.is_set():
            if q.exception() is not None and not finished.is_set():
                raise RuntimeError(str(q.exception()))
            finished.wait(0.5)
    finally:
        q.stop()


def read_generated(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).withColumn("tick", F.col("tick").cast("long")).select(*GENERATED_COLUMNS)


def telemetry_generate_stream(spark: SparkSession, data_dir: str, ticks: int = 720) -> DataFrame:
    """Emit the load-test readings of every registered device as a stream and read them back."""
    out, ckpt = fresh_dir(spark, "generated"), fresh_dir(spark, "ckpt_generate")
    run_generator(spark, read_table(spark, data_dir, "devices"), out, ckpt, ticks=ticks)
    return read_generated(spark, out)
