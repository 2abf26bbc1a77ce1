"""Keyed reading tables on Parquet that stay correct across retries and replays.

A table is registered in the session catalog and stored under a *generation*
folder.  Rows carry three hidden columns: ``_written_at`` (write time) and the
partition columns ``_writer_id`` and ``_batch_id``.  A writer that names its batch
overwrites only that batch's partition, so a retried micro-batch replaces its own
earlier attempt instead of adding a second copy.  A keyed scan keeps the newest
row per key, so an upsert only adds the batch; compaction and deletions write a new
generation in place of the batches that they change, because a Parquet table cannot be
overwritten from itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import KEY_COLUMN, TABLE_COLUMNS, TABLE_SCHEMA
from pitwall.sources.workspace import fresh_dir, materialize

# Table property: "true" while every key is known to appear once (a fresh batch
# load or a compacted generation); any later append clears it.
UNIQUE_KEYS = "pitwall.unique_keys"
# Table property: the column whose values every file sums up in Bloom filters, for lookups by key.
LOOKUP_KEY = "pitwall.lookup_key"

WRITTEN_AT = "_written_at"
WRITER_ID = "_writer_id"
BATCH_ID = "_batch_id"
# Up to this many key hashes are sent to every task when a table is compacted (about 50 MB).
MAX_REPEATED_KEYS = 2_000_000
HIDDEN = (WRITTEN_AT, WRITER_ID, BATCH_ID)


def _generation(root: str) -> str:
    return f"{root.rstrip('/')}/gen-{uuid.uuid4().hex[:12]}"


def _namespace(name: str) -> str | None:
    parts = name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder currently holding the table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in fields)


def _bloom_options(lookup_key: str | None) -> dict[str, str]:
    """Parquet options that give every row group a Bloom filter of the column, as large as its values need."""
    if lookup_key is None:
        return {}
    return {f"parquet.bloom.filter.enabled#{lookup_key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def _register(spark: SparkSession, name: str, data_fields, location: str, lookup_key: str | None = None) -> None:
    options = ", ".join(f"'{k}' '{v}'" for k, v in _bloom_options(lookup_key).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(data_fields)}, `{WRITTEN_AT}` TIMESTAMP, "
        f"`{WRITER_ID}` STRING, `{BATCH_ID}` BIGINT) USING parquet {f'OPTIONS ({options}) ' if options else ''}"
        f"PARTITIONED BY ({WRITER_ID}, {BATCH_ID}) LOCATION '{location}'"
        + (f" TBLPROPERTIES ('{LOOKUP_KEY}' = '{lookup_key}')" if lookup_key else "")
    )


def create_table(spark: SparkSession, name: str, root: str, schema=TABLE_SCHEMA, lookup_key: str | None = None) -> None:
    """Create the namespace and the typed table unless they exist; never drops or empties.

    ``root`` is the folder under which the table's generations live.  With ``lookup_key``,
    :func:`lookup` by that column skips the parts of the table that lack the wanted keys.
    """
    ns = _namespace(name)
    if ns:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    if table_exists(spark, name):
        return
    _register(spark, name, schema.fields, _generation(root), lookup_key)


def reset_table(spark: SparkSession, name: str, root: str, schema=TABLE_SCHEMA) -> None:
    """Drop the table if present and recreate it empty, in a new generation folder."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, root, schema)


def _data_columns(spark: SparkSession, name: str) -> list[str]:
    return [c for c in spark.table(name).columns if c not in HIDDEN]


def append(df: DataFrame, name: str, writer_id: str | None = None, batch_id: int | None = None) -> None:
    """Add a batch to the table, matching columns by name whatever order the batch has.

    With ``writer_id`` and ``batch_id`` the write replaces that batch's partition, so
    running it again (a retry) leaves one copy.  Without them the batch gets a fresh
    writer id and is simply added.
    """
    spark = df.sparkSession
    mark_unique(spark, name, False)
    cols = _data_columns(spark, name)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks columns {missing} of table {name}")
    # Columns that the table got later stand after the write time, and inserts go by position.
    order = [c for c in spark.table(name).columns if c not in (WRITER_ID, BATCH_ID)]
    rows = df.select(*cols, F.current_timestamp().alias(WRITTEN_AT)).select(*order)
    if writer_id is None or batch_id is None:
        writer_id, batch_id = f"w{uuid.uuid4().hex[:16]}", 0
        rows.withColumn(WRITER_ID, F.lit(writer_id)).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")) \
            .write.insertInto(name, overwrite=False)
        return
    view = f"_pitwall_batch_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in order)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION ({WRITER_ID} = '{writer_id}', {BATCH_ID} = {int(batch_id)}) "
            f"SELECT {select} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def mark_unique(spark: SparkSession, name: str, unique: bool) -> None:
    """Record whether every key of the table is known to appear once."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{UNIQUE_KEYS}' = '{str(unique).lower()}')")


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == key), None)


def keys_unique(spark: SparkSession, name: str) -> bool:
    return _property(spark, name, UNIQUE_KEYS) == "true"


def is_empty(spark: SparkSession, name: str) -> bool:
    return not spark.sql(f"SHOW PARTITIONS {name}").take(1)


def scan(spark: SparkSession, name: str, keyed: bool = True, key: str = KEY_COLUMN) -> DataFrame:
    """Every stored row with its data columns; a keyed scan keeps the newest row per key.

    The keyed scan is one hash aggregation on the key with a map-side partial step,
    so many versions of one key are reduced before the shuffle.  A table whose keys
    are known to be unique (a fresh load or a compacted generation) is read as it is.
    """
    t = spark.table(name)
    cols = [c for c in t.columns if c not in HIDDEN]
    if not keyed or keys_unique(spark, name):
        return t.select(*cols)
    return latest_per_key(t, key, list(HIDDEN), cols)


def current_matching(
    spark: SparkSession, name: str, matching: Callable[[DataFrame], DataFrame], key: str = KEY_COLUMN
) -> DataFrame:
    """The rows of a keyed scan that the filter ``matching`` keeps, without reducing the whole table by key.

    Only keys of which some version matches can have a current row that does, so only
    their versions are compared.
    """
    t = spark.table(name)
    cols = [c for c in t.columns if c not in HIDDEN]
    if keys_unique(spark, name):
        return matching(t).select(*cols)
    versions = t.join(matching(t).select(key).distinct(), key, "left_semi")
    return matching(latest_per_key(versions, key, list(HIDDEN), cols)).select(*cols)


def lookup(spark: SparkSession, name: str, wanted: list[str], key: str = KEY_COLUMN) -> DataFrame:
    """The current rows of single keys; a key that the table lacks gives no row.

    Each key is an equality that reaches the Parquet scan (a long ``IN`` list would reach it
    as a mere range), so row groups whose Bloom filter lacks all wanted keys are not read.
    For more keys than a plan can list, some thousands, join :func:`scan` instead.
    """
    terms = [F.col(key) == F.lit(k) for k in sorted(set(wanted))] or [F.lit(False)]
    while len(terms) > 1:  # pairwise, so that the expression stays shallow
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2:]
    t = spark.table(name).where(terms[0])
    cols = [c for c in t.columns if c not in HIDDEN]
    return t.select(*cols) if keys_unique(spark, name) else latest_per_key(t, key, list(HIDDEN), cols)


def batch_rows(spark: SparkSession, name: str, writer_id: str, batch_id: int) -> DataFrame:
    """The rows of one batch as it was written, repeats included."""
    t = spark.table(name).where((F.col(WRITER_ID) == writer_id) & (F.col(BATCH_ID) == batch_id))
    return t.select(*[c for c in t.columns if c not in HIDDEN])


def _without(spark: SparkSession, name: str, writer_id: str, batch_id: int) -> DataFrame:
    return spark.table(name).where((F.col(WRITER_ID) != writer_id) | (F.col(BATCH_ID) != batch_id))


def rows_without(spark: SparkSession, name: str, writer_id: str, batch_id: int) -> DataFrame:
    """The rows of all batches but one, with every version of a key."""
    t = _without(spark, name, writer_id, batch_id)
    return t.select(*[c for c in t.columns if c not in HIDDEN])


def scan_without(spark: SparkSession, name: str, writer_id: str, batch_id: int, key: str = KEY_COLUMN) -> DataFrame:
    """The keyed scan as it is without one batch: what a retry of that batch has to start from."""
    t = _without(spark, name, writer_id, batch_id)
    return latest_per_key(t, key, list(HIDDEN), [c for c in t.columns if c not in HIDDEN])


def changes(before: DataFrame, after: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """What turns ``before`` into ``after``: one row per key that differs, with ``change`` and the row's columns.

    ``change`` is ``insert``, ``update`` or ``delete``; a deleted row has its old values.
    Both sides hold each key once and have the same columns.  Nulls are equal to each other.
    """
    cols = before.columns
    old = before.select(F.col(key).alias("_old_key"), F.struct(*cols).alias("_old"))
    new = after.select(F.col(key).alias("_new_key"), F.struct(*cols).alias("_new"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full")
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    found = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
    return found.select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*")


def apply_changes(rows: DataFrame, feed: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Bring a copy of a table up to date with a change feed; applying it again changes nothing."""
    kept = rows.join(feed.select(key), key, "left_anti").select(*rows.columns)
    return kept.unionByName(feed.where("change != 'delete'").select(*rows.columns))


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple, all ``cols`` of it."""
    payload = [c for c in cols if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in cols])


def _current_rows(t: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """As :func:`latest_per_key` over a table's batches, for whole tables in which most keys occur once.

    Hashes of the keys tell which may occur more often; only their rows are compared, and
    the others need no shuffle.  With too many such keys for every task to hold, all rows are compared.
    """
    spark, hashed = t.sparkSession, F.xxhash64(key).alias("_key_hash")
    repeated = t.groupBy(hashed).count().where("count > 1").select("_key_hash")
    path = fresh_dir(spark, "repeated_keys")
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    if repeated.count() > MAX_REPEATED_KEYS:
        return latest_per_key(t, key, list(HIDDEN), cols)
    rows, repeated = t.withColumn("_key_hash", hashed), F.broadcast(repeated)
    once = rows.join(repeated, "_key_hash", "left_anti").select(*cols)
    return once.unionByName(latest_per_key(rows.join(repeated, "_key_hash", "left_semi"), key, list(HIDDEN), cols))


def _replace(spark: SparkSession, name: str, rows: DataFrame, root: str, replaced: list[str]) -> str:
    """Write ``rows`` as a new generation that takes the place of the batches in ``replaced``.

    The new files are added as one partition before the old partitions are dropped from
    the catalog (their files stay), so the table exists at every moment, and a batch
    written meanwhile is kept.  Rows keep their write time, so that a newer version
    written meanwhile stays the newest.

    Rows are sorted by device and time inside each task (no extra shuffle), so
    device and time lookups on the new generation skip row groups.
    """
    cols = _data_columns(spark, name)
    target, writer = _generation(root), f"c{uuid.uuid4().hex[:16]}"
    (
        rows.select(*cols, WRITTEN_AT)
        .sortWithinPartitions(*[c for c in ("id", "timestamp") if c in cols])
        .write.mode("errorifexists")
        .options(**_bloom_options(_property(spark, name, LOOKUP_KEY)))
        .parquet(target)
    )
    spark.sql(f"ALTER TABLE {name} ADD PARTITION ({WRITER_ID} = '{writer}', {BATCH_ID} = 0) LOCATION '{target}'")
    if replaced:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(replaced)}")
    return target


def _partition(writer_id: str, batch_id: int) -> str:
    return f"PARTITION ({WRITER_ID} = '{writer_id}', {BATCH_ID} = {batch_id})"


def _partitions(spark: SparkSession, name: str) -> list[str]:
    """The table's batches as ``PARTITION (...)`` clauses."""
    rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    values = [dict(part.split("=", 1) for part in r["partition"].split("/")) for r in rows]
    return [_partition(v[WRITER_ID], v[BATCH_ID]) for v in values]


def upsert(batch: DataFrame, name: str, order: str = "written_at", key: str = KEY_COLUMN) -> None:
    """Merge a batch of keyed rows so that each key holds its newest version.

    A key present in the batch takes its batch row with the greatest ``order``
    value, replacing the stored row whole (nulls included); other keys keep their
    stored row.  Only the batch is reduced by key and written; the stored files stay as
    they are until the table is compacted.  Merging the same batch again changes nothing.
    """
    append(latest_per_key(batch, key, [order], _data_columns(batch.sparkSession, name)), name)


def compact(spark: SparkSession, name: str, root: str, key: str = KEY_COLUMN) -> str:
    """Rewrite the table to one current row per key in a new generation folder."""
    replaced = _partitions(spark, name)
    t = spark.table(name)
    cols = [*_data_columns(spark, name), WRITTEN_AT]
    rows = t.select(*cols) if keys_unique(spark, name) else _current_rows(t, key, cols)
    target = _replace(spark, name, rows, root, replaced)
    mark_unique(spark, name, len(_partitions(spark, name)) == 1)
    return target


def delete_where(spark: SparkSession, name: str, root: str, condition: Column, key: str = KEY_COLUMN) -> int:
    """Delete the current rows that satisfy ``condition``, with all their versions; returns how many batches changed.

    Older versions that satisfy it go as well, so that nothing of them stays in the
    table's files.  Only the batches that hold such rows are written anew.  A condition
    that is null for a row keeps it.
    """
    condition = F.coalesce(condition, F.lit(False))
    unique, t = keys_unique(spark, name), spark.table(name)
    doomed = materialize(current_matching(spark, name, lambda rows: rows.where(condition), key).select(key), "deleted")
    gone = t.join(doomed, key, "left_semi").unionByName(t.where(condition))
    hit = gone.select(WRITER_ID, BATCH_ID).distinct().collect()  # at most one row a batch of the table
    if not hit:
        return 0
    batches = spark.createDataFrame(hit, f"{WRITER_ID} string, {BATCH_ID} long")
    kept = t.join(F.broadcast(batches), [WRITER_ID, BATCH_ID], "left_semi").where(~condition)
    _replace(spark, name, kept.join(doomed, key, "left_anti"), root, [_partition(*r) for r in hit])
    mark_unique(spark, name, unique)
    return len(hit)


def add_columns(spark: SparkSession, name: str, fields: T.StructType) -> None:
    """Extend the table by the columns that it lacks; rows stored before have null in them."""
    present = set(spark.table(name).columns)
    missing = [f for f in fields if f.name not in present]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(missing)})")


def read_rows(spark: SparkSession, path: str, columns=TABLE_COLUMNS) -> DataFrame:
    """Read stored reading rows from Parquet files, columns by name in table order."""
    return spark.read.parquet(path).select(*columns)
