"""Run one pitwall job from the command line and write its result as Parquet.

    spark-submit --py-files pitwall.zip -m pitwall <job> <data_dir> <out_dir>
    python -m pitwall <job> <data_dir> <out_dir>

The session comes from ``spark-submit`` (or the local defaults); the result is
written to ``out_dir``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import (
    curation_jobs,
    device_jobs,
    ingest_jobs,
    log_jobs,
    model_jobs,
    publish_jobs,
    registry_jobs,
    store_jobs,
    upkeep_jobs,
)
from pitwall.streaming import generate
from pitwall.streaming import jobs as stream_jobs

MODULES = (
    ingest_jobs, log_jobs, device_jobs, store_jobs, upkeep_jobs, curation_jobs, registry_jobs, publish_jobs, model_jobs,
    stream_jobs, generate,
)


def available_jobs() -> dict:
    """Every public job function of the plan and streaming modules: ``job(spark, data_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run ``job`` over ``data_dir``, write the result to ``out_dir`` and return it read back."""
    jobs = available_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; choose from: {', '.join(sorted(jobs))}")
    jobs[job](spark, data_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description="Run one pitwall job and write its result.")
    parser.add_argument("job", help="job name, for example batch_ingest or device_sessions")
    parser.add_argument("data_dir", help="folder holding one Parquet file per table")
    parser.add_argument("out_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pitwall-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.out_dir)
