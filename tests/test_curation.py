"""Jobs that clean, reroute, compare and look up readings: against SQL and their own laws."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import ingest
from pitwall.operators.sequence import numbered
from pitwall.plans import curation_jobs, device_jobs
from pitwall.plans.common import log, read_table
from pitwall.plans.ingest_jobs import batch_ingest, fresh_table, redelivery_dedup
from pitwall.schemas import ENVELOPE_COLUMNS, KEY_COLUMN, TABLE_COLUMNS
from pitwall.sources import tables
from tests.compare import rows_of_spark


def test_curation_puts_every_reading_in_one_table_and_can_be_repeated(spark, sf001):
    rows, devices = redelivery_dedup(spark, sf001), read_table(spark, sf001, "devices")
    clean, quarantine = fresh_table(spark, "clean"), fresh_table(spark, "quarantine")
    seen = []
    for _ in range(2):
        curation_jobs.load_curated(rows, devices, clean, quarantine)
        seen.append([rows_of_spark(spark.table(name).select(*schema.names)) for name, schema in (
            (clean[0], curation_jobs.CLEAN_SCHEMA), (quarantine[0], curation_jobs.QUARANTINE_SCHEMA))])
    assert seen[0] == seen[1]
    both = spark.table(clean[0]).select("uuid").union(spark.table(quarantine[0]).select("uuid"))
    assert rows_of_spark(both) == rows_of_spark(rows.select("uuid"))


def test_a_fault_is_named(spark):
    good = dict.fromkeys((c for c in TABLE_COLUMNS), 5) | {"rpm": 6000, "timestamp": "2026-01-01T00:00:00.000000Z"}
    cases = [
        ({}, True, None),
        ({"gear": None}, True, "gear is missing"),
        ({"timestamp": "2026-02-30T00:00:00.000000Z"}, True, "timestamp is malformed"),
        ({"steer": 451}, True, "steer is out of range"),
        ({"steer": -450}, True, None),
        ({}, False, "device is not registered"),
    ]
    schema = "uuid string, " + ", ".join(f"{c} {'string' if c == 'timestamp' else 'int'}" for c in TABLE_COLUMNS[1:]) + ", known boolean"
    made = [(str(i), *[(good | change)[c] for c in TABLE_COLUMNS[1:]], known) for i, (change, known, _) in enumerate(cases)]
    found = spark.createDataFrame(made, schema).select("uuid", curation_jobs.fault(F.col("known"))).collect()
    assert {int(r[0]): r[1] for r in found} == {i: want for i, (_, _, want) in enumerate(cases)}


def test_rerouting_again_changes_nothing(spark, sf001):
    devices = read_table(spark, sf001, "devices")
    once = curation_jobs.topic_reroute(spark, sf001).select(*ENVELOPE_COLUMNS)
    assert rows_of_spark(curation_jobs.rerouted(once, devices).select(*ENVELOPE_COLUMNS)) == rows_of_spark(once)
    assert once.count() == log(spark, sf001).select("topic", "partition", "offset").distinct().count()


def test_only_repeated_records_are_shuffled_to_keep_one_of_each(spark, monkeypatch):
    made = [("a", 0, 0, "x"), ("a", 0, 0, "x"), ("a", 0, 1, "x"), ("a", 1, 0, "x"), ("b", 0, 0, None), (None, 0, 0, "y"), (None, 0, 0, "y")]
    rows = spark.createDataFrame(made, "topic string, partition int, offset long, value string")
    kept = ingest.first_copies(rows, ["topic", "partition", "offset"])
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(kept) == rows_of_spark(rows.distinct())
    monkeypatch.setattr(ingest, "MAX_REPEATED", 1)
    assert rows_of_spark(ingest.first_copies(rows, ["topic", "partition", "offset"])) == rows_of_spark(rows.distinct())
    assert ingest.first_copies(rows.limit(0), ["topic", "partition", "offset"]).count() == 0


def test_numbers_have_no_gaps_across_slices(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("k"), (F.col("id") * 7 % 5000).alias("t"))
    got = numbered(rows, "k", ["t"], "n", target_rows=300).orderBy("k", "t").collect()
    for key, size in (("a", 4500), ("b", 500)):
        assert [r["n"] for r in got if r["k"] == key] == list(range(size))


def test_minute_state_carries_any_value_without_sorting_the_carried_rows(spark):
    least, most = -(2**31), 2**31 - 1
    channels = {c: least if k % 2 else most for k, c in enumerate(c for c in TABLE_COLUMNS if c not in ("uuid", "id", "timestamp"))}
    rows = spark.createDataFrame([("a", 1)], "uuid string, id int").withColumn("reading_time", F.lit("2026-04-10 00:00:30").cast("timestamp"))
    state = device_jobs.minute_state(rows.select("*", *[F.lit(v).cast("int").alias(c) for c, v in channels.items()]))
    assert [{c: r[c] for c in channels} for r in state.collect()] == [channels] * 5
    plan = state._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan[:plan.index("Generate")]


def test_minute_state_takes_each_channel_from_its_own_latest_reading(spark):
    others = [f"cast(null as int) {c}" for c in TABLE_COLUMNS if c not in ("uuid", "id", "timestamp", "gear", "rpm")]
    made = [("b", "12:00:10", 2, 7000), ("a", "12:00:10", 3, None), ("c", "12:02:59", None, 8000), ("d", "12:09:00", None, None)]
    rows = spark.createDataFrame(made, "uuid string, at string, gear int, rpm int").selectExpr(
        "uuid", "1 id", "timestamp('2026-01-01 ' || at) reading_time", "gear", "rpm", *others)
    got = device_jobs.minute_state(rows).orderBy("minute").selectExpr("minute(minute)", "gear", "rpm").collect()
    assert [tuple(r) for r in got] == [
        (0, 3, 7000), (1, 3, 7000), (2, 3, 8000), (3, 3, 8000), (4, 3, 8000), (5, None, 8000), (6, None, 8000),
        *[(m, None, None) for m in range(9, 14)],
    ]


def _rows_read(df) -> int:
    """Rows that the file scan of an executed query handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "AdaptiveSparkPlan" in plan.getClass().getName() else plan
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_a_lookup_reads_only_parts_that_may_hold_the_key(spark, sf001):
    name, root = fresh_table(spark, "by_key")
    tables.create_table(spark, name, root, lookup_key=KEY_COLUMN)
    batch_ingest(spark, sf001, table=name, root=root)
    stored = tables.scan(spark, name)
    first, last = stored.agg(F.min("uuid"), F.max("uuid")).first()
    assert rows_of_spark(tables.lookup(spark, name, [first, last, "no key"])) == rows_of_spark(stored.where(F.col("uuid").isin(first, last)))
    assert tables.lookup(spark, name, []).count() == 0
    absent = [first + "x", first[:-1] + "y"]  # within the range of the keys
    assert _rows_read(tables.lookup(spark, name, absent)) == 0
    tables.compact(spark, name, root)
    assert _rows_read(tables.lookup(spark, name, absent)) == 0
    assert _rows_read(tables.lookup(spark, name, [first])) > 0
