"""pitwall: vehicle telemetry ingest and analysis on Spark.

Raw JSON readings arrive on topic logs (a Kafka topic or a Parquet log with the
Kafka envelope columns).  pitwall decodes, validates, parses and flattens them
into keyed 12-column reading rows, stores them in retry-safe keyed tables, and
runs fleet reports over the result, in batch or as Structured Streaming jobs.

Packages:
    functions  column expressions (decode, parse, key, time text, encode)
    sources    topic logs, keyed tables and connector adapters
    operators  DataFrame -> DataFrame building blocks (ingest, routing, sequences)
    plans      complete jobs over a data folder, one function per report
    streaming  checkpointed streaming jobs
"""

from pitwall.schemas import ENVELOPE_SCHEMA, READING_COLUMNS, TABLE_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "READING_COLUMNS", "TABLE_SCHEMA"]
