"""Broker and store adapters: options and DDL (the connectors themselves are not installed here)."""

import pytest

from pitwall.sources import cassandra, kafka


def test_kafka_source_options():
    opts = kafka.source_options("b1:9092,b2:9092", ["t2", "t1", "t1"], min_partitions=64, max_offsets_per_trigger=10)
    assert opts["subscribe"] == "t1,t2"
    assert opts["startingOffsets"] == "earliest"
    assert opts["minPartitions"] == "64" and opts["maxOffsetsPerTrigger"] == "10"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_store_cql_is_keyed_on_uuid():
    ks, tbl = cassandra.table_cql("telemetry", "readings", replication=1)
    assert ks.startswith("CREATE KEYSPACE IF NOT EXISTS telemetry")
    assert "PRIMARY KEY (uuid)" in tbl and "uuid uuid" in tbl and "timestamp text" in tbl


def test_missing_connectors_fail_clearly(spark):
    if kafka.kafka_available(spark):
        pytest.skip("Kafka connector present")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        kafka.read_stream(spark, "localhost:9092", ["t"])
    with pytest.raises(RuntimeError):
        cassandra.read_rows(spark, "telemetry", "readings")
