"""Keyed table lifecycle: create never drops, reset empties, appends match by name, upserts are idempotent."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitwall.plans.common import log, read_table
from pitwall.plans.ingest_jobs import batch_ingest, fresh_table, ingest_reconciliation, store
from pitwall.plans.store_jobs import export_by_day, stored_rows, table_create
from pitwall.schemas import TABLE_COLUMNS
from pitwall.sources import tables
from pitwall.sources.topic_log import read_log, write_log
from pitwall.sources.workspace import fresh_dir
from tests.compare import rows_of_spark


def test_lifecycle(spark, sf001):
    name, root = fresh_table(spark, "life")
    rows = stored_rows(spark, sf001)
    tables.create_table(spark, name, root)
    tables.append(rows.select(*reversed(TABLE_COLUMNS)), name)
    assert rows_of_spark(tables.scan(spark, name, keyed=False)) == rows_of_spark(rows)
    tables.create_table(spark, name, root)
    assert tables.scan(spark, name, keyed=False).count() == rows.count()
    tables.reset_table(spark, name, root)
    assert tables.scan(spark, name, keyed=False).count() == 0


def test_upsert_twice_changes_nothing(spark, sf001):
    name, root = fresh_table(spark, "ups")
    store(stored_rows(spark, sf001), name, root, distinct_keys=True)
    assert tables.keys_unique(spark, name)
    batch = read_table(spark, sf001, "store_updates")
    tables.upsert(batch, name)
    once = rows_of_spark(tables.scan(spark, name))
    tables.upsert(batch, name)
    assert rows_of_spark(tables.scan(spark, name)) == once
    tables.compact(spark, name, root)
    assert rows_of_spark(tables.scan(spark, name)) == once
    assert tables.keys_unique(spark, name)
    tables.append(batch.limit(5), name)
    assert not tables.keys_unique(spark, name)
    assert tables.scan(spark, name).count() == len(once)


def test_keyed_scan_keeps_newest(spark):
    name, root = fresh_table(spark, "newest")
    tables.create_table(spark, name, root)
    base = spark.createDataFrame([("k1", 1), ("k2", 2)], "uuid string, id int")
    rows = base.select("uuid", "id", *[F.lit(None).cast("int").alias(c) for c in TABLE_COLUMNS[2:-1]],
                       F.lit("t").alias("timestamp"))
    tables.append(rows, name, writer_id="w", batch_id=0)
    tables.append(rows.withColumn("id", F.col("id") + 10), name, writer_id="w", batch_id=1)
    got = {r["uuid"]: r["id"] for r in tables.scan(spark, name).collect()}
    assert got == {"k1": 11, "k2": 12}


def test_create_leaves_an_existing_table_alone(spark, sf001):
    tables.create_table(spark, "telemetry.readings", fresh_dir(spark, "own"))
    own = stored_rows(spark, sf001).limit(3)
    tables.append(own, "telemetry.readings", writer_id="own", batch_id=0)
    before = rows_of_spark(tables.scan(spark, "telemetry.readings"))
    assert rows_of_spark(table_create(spark, sf001)) == before


def test_batch_written_during_a_compaction_is_kept(spark, sf001, monkeypatch):
    name, root = fresh_table(spark, "busy")
    rows = stored_rows(spark, sf001)
    late = rows.limit(5).withColumn("uuid", F.concat(F.lit("late-"), "uuid"))
    store(rows, name, root, distinct_keys=False)
    listed = tables._partitions

    def append_after_listing(spark, name):
        found = listed(spark, name)
        monkeypatch.setattr(tables, "_partitions", listed)
        tables.append(late, name)
        return found

    monkeypatch.setattr(tables, "_partitions", append_after_listing)
    tables.compact(spark, name, root)
    assert rows_of_spark(tables.scan(spark, name)) == rows_of_spark(rows.union(late))


def _files(spark, name):
    return {r[0] for r in spark.table(name).select(F.input_file_name()).distinct().collect()}


def test_merging_a_small_batch_leaves_the_stored_files_alone(spark, sf001):
    name, root = fresh_table(spark, "merged")
    store(stored_rows(spark, sf001), name, root, distinct_keys=True)
    before = _files(spark, name)
    tables.upsert(read_table(spark, sf001, "store_updates").limit(5), name)
    assert before < _files(spark, name)


def test_version_written_during_a_compaction_stays_the_newest(spark, sf001, monkeypatch):
    name, root = fresh_table(spark, "newer")
    rows = stored_rows(spark, sf001)
    newer = rows.limit(5).withColumn("rpm", F.lit(-1))
    want = rows_of_spark(newer)
    store(rows, name, root)
    listed = tables._partitions

    def upsert_after_listing(spark, name):
        found = listed(spark, name)
        monkeypatch.setattr(tables, "_partitions", listed)
        tables.append(newer, name)
        return found

    monkeypatch.setattr(tables, "_partitions", upsert_after_listing)
    tables.compact(spark, name, root)
    assert rows_of_spark(tables.scan(spark, name).where("rpm = -1")) == want


def test_compaction_compares_only_keys_that_repeat(spark, sf001, monkeypatch):
    """The same rows come out if there are too many such keys to tell them apart first."""
    compared = []
    latest = tables.latest_per_key
    monkeypatch.setattr(tables, "latest_per_key", lambda df, *a: compared.append(df.count()) or latest(df, *a))
    rows = stored_rows(spark, sf001)
    again = rows.limit(3).withColumn("rpm", F.lit(-1)).localCheckpoint()
    found = []
    for most in (tables.MAX_REPEATED_KEYS, 0):
        monkeypatch.setattr(tables, "MAX_REPEATED_KEYS", most)
        name, root = fresh_table(spark, "repeats")
        store(rows, name, root, distinct_keys=True)
        tables.append(again.union(again), name)
        compared.clear()
        tables.compact(spark, name, root)
        assert compared == [9 if most else rows.count() + 6]
        assert tables.keys_unique(spark, name)
        found.append(rows_of_spark(tables.scan(spark, name)))
    kept = rows.join(again.select("uuid"), "uuid", "left_anti").select(*rows.columns)
    assert found == [rows_of_spark(kept.union(again))] * 2


def test_large_topics_of_a_log_are_read_by_several_tasks(spark, sf001):
    payload = F.encode(F.concat(*[F.uuid() for _ in range(10)]), "utf-8")
    big = log(spark, sf001).limit(1).crossJoin(spark.range(20_000)).withColumn("value", payload)
    folder = fresh_dir(spark, "large_topic")
    write_log(big.drop("id").coalesce(1), folder, tasks_per_topic=1)
    (file,) = read_log(spark, folder).inputFiles()
    assert pq.ParquetFile(unquote(urlparse(file).path)).num_row_groups > 1


def test_deletion_takes_all_versions_and_leaves_other_batches(spark, sf001):
    name, root = fresh_table(spark, "deleted")
    tables.create_table(spark, name, root)
    some = stored_rows(spark, sf001).limit(4).drop("uuid", "id")
    rows = spark.createDataFrame([("a", 1), ("b", 42), ("c", None), ("d", 42)], "uuid string, id int").crossJoin(some.limit(1))
    tables.append(rows, name)
    tables.append(rows.where("uuid = 'a'").withColumn("id", F.lit(42)), name)  # was 1, is 42: goes
    tables.append(rows.where("uuid = 'd'").withColumn("id", F.lit(7)), name)  # was 42, is 7: stays
    untouched = _files(spark, name) - {f for f in _files(spark, name) if spark.read.parquet(f).where("id = 42").take(1)}
    assert tables.delete_where(spark, name, root, F.col("id") == 42) == 2
    assert {(r["uuid"], r["id"]) for r in tables.scan(spark, name).collect()} == {("c", None), ("d", 7)}
    assert not spark.table(name).where("id = 42").take(1)
    assert {f for f in untouched if spark.read.parquet(f).where("id = 7").take(1)} <= _files(spark, name)
    assert tables.delete_where(spark, name, root, F.col("id") == 42) == 0


def test_topics_and_days_get_few_files(spark, sf001):
    log_dir, days = fresh_dir(spark, "gathered_log"), fresh_dir(spark, "gathered_days")
    rows = log(spark, sf001)
    write_log(rows.repartition(40), log_dir)
    write_log(rows.repartition(40), f"{log_dir}-batch", tasks_per_topic=2)
    export_by_day(stored_rows(spark, sf001).repartition(40), days)
    for folder, most in ((log_dir, 1), (f"{log_dir}-batch", 2), (days, 1)):
        files = spark.read.parquet(folder).select(F.input_file_name().alias("f")).distinct()
        per_folder = files.groupBy(F.regexp_replace("f", "/[^/]*$", "")).count()
        assert max(r["count"] for r in per_folder.collect()) <= most
    assert rows_of_spark(read_log(spark, log_dir)) == rows_of_spark(rows)


def test_reconciliation_finds_lost_rows(spark, sf001):
    name, root = fresh_table(spark, "lossy")
    whole = batch_ingest(spark, sf001)
    store(whole.where(~F.col("uuid").startswith("a")), name, root)
    lost = whole.where(F.col("uuid").startswith("a")).count()
    found = ingest_reconciliation(spark, sf001, table=name).agg(F.sum("records"), F.sum("ingested_rows")).first()
    assert lost > 0 and found[0] - found[1] == lost
