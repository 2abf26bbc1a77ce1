"""Intermediate results written once to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps that read the result in several branches, or after an executor is
    lost, then start from the files.  Joins on a written table also shuffle both
    sides themselves, which lets adaptive execution split a hot key.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query inside as soon as it has ended.

    For large queries whose result is stored or collected, and whose shuffles no later
    query reads.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
