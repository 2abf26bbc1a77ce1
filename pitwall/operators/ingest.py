"""The ingest transform: topic-log envelope rows in, flat keyed reading rows out.

Every step is a narrow projection of built-in expressions, so the transform is the
same for batch and streaming DataFrames and never shuffles.  Deduplication of
repeated log records is a separate, keyed step (:func:`distinct_records`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import keys, payload
from pitwall.schemas import COORDINATES, PAYLOAD_SCHEMA, READING_COLUMNS, TABLE_COLUMNS, TIRE_CORNERS, TIRE_SUFFIX
from pitwall.sources.workspace import materialize

# Up to this many hashes of repeated records are sent to every task (about 50 MB).
MAX_REPEATED = 2_000_000


def decode(df: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Add the payload read as UTF-8 text (invalid sequences become U+FFFD)."""
    return df.withColumn(out, payload.decode_text(value))


def parse(df: DataFrame, value: str = "value", keep=COORDINATES) -> DataFrame:
    """Coordinates plus the eight payload fields; ``tire_temps`` stays JSON text."""
    return df.select(*keep, payload.parse_payload(value).alias("_p")).select(*keep, "_p.*")


def parse_nested(df: DataFrame, column: str = "tire_temps") -> DataFrame:
    """Replace a JSON-text column by its parsed tire-temperature struct."""
    return df.withColumn(column, payload.parse_tires(F.col(column)))


def flatten(df: DataFrame, column: str = "tire_temps", suffix: str = TIRE_SUFFIX) -> DataFrame:
    """Turn each field of the tire struct into a top-level ``<corner><suffix>`` column."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, *[F.col(column).getField(c).alias(c + suffix) for c in TIRE_CORNERS])


def project(df: DataFrame) -> DataFrame:
    """Pick and order the eleven reading columns; the payload key ``Brake`` becomes ``brake``.

    Names are given explicitly, so the result is the same under case-sensitive resolution.
    """
    cols = []
    for name in READING_COLUMNS:
        source = "Brake" if name == "brake" else name
        cols.append(F.col(f"`{source}`").alias(name))
    extra = [c for c in df.columns if c == "uuid"]
    return df.select(*extra, *cols)


def with_key(df: DataFrame, log_id: str | None, out: str = "uuid") -> DataFrame:
    """Add the row key: derived from ``log_id`` and the log coordinates, or random when ``log_id`` is None."""
    key = keys.random_key() if log_id is None else keys.row_key(log_id)
    return df.withColumn(out, key)


def ingest(log: DataFrame, log_id: str | None = "fleet", keep=(), channels: T.StructType = T.StructType()) -> DataFrame:
    """One keyed 12-column reading row per log row (no deduplication).

    Nothing is filtered: a payload that cannot be parsed still yields its key and
    eleven nulls.  ``keep`` names envelope columns to carry along (for reports that
    need the topic or broker time); ``channels`` are further payload keys, which become
    columns after the twelve.  Stacked projections make sure the
    payload parse, the tire parse and the key digest are each evaluated once per row.
    """
    coords = [c for c in COORDINATES if c not in keep]
    digest = F.expr("uuid()") if log_id is None else keys.key_digest(log_id)
    # Most payloads are plain and read at once; only the others go through the parse that takes any text.
    plain = F.lit(None).cast(payload.READING_SCHEMA) if len(channels) else payload.plain_reading("value")
    read = log.select(*keep, *coords, F.col("value").alias("_value"), plain.alias("_plain"), digest.alias("_key_digest"))
    other = F.when(F.col("_plain").isNull(), payload.parse_payload("_value", channels))
    parsed = read.select(*keep, "_plain", other.alias("_p"), "_key_digest")
    key = F.col("_key_digest") if log_id is None else keys.uuid_from_hex(F.col("_key_digest"))
    scalars = [f.name for f in PAYLOAD_SCHEMA if f.name != "tire_temps"]
    fields = parsed.select(
        *keep, key.alias("uuid"), *[F.coalesce(F.col("_plain").getField(c), F.col("_p").getField(c)).alias(c) for c in scalars],
        *[payload.channel_value(F.col("_p"), f).alias(f.name) for f in channels],
        F.coalesce(F.col("_plain.tire_temps"), payload.parse_tires(F.col("_p.tire_temps"))).alias("_t"),
    )
    body = {"brake": F.col("`Brake`")}
    for corner in TIRE_CORNERS:
        body[corner + TIRE_SUFFIX] = F.col("_t").getField(corner)
    return fields.select(*keep, *[body.get(c, F.col(f"`{c}`")).alias(c) for c in TABLE_COLUMNS], *channels.names)


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per log record: exact repeats of a record collapse.

    Rows equal in (topic, partition, offset) are copies, so their parsed rows are
    equal in every column and a plain ``distinct`` over the row (keyed by the uuid,
    which is a digest of the coordinates) removes the repeats.  It plans as a hash
    aggregate with a map-side partial step, so a record copied many times is
    reduced before the shuffle.
    """
    return rows.distinct()


def first_copies(records: DataFrame, coordinates: list[str]) -> DataFrame:
    """One row of those with equal ``coordinates``, for wide rows of which few are repeats.

    Hashes of the coordinates tell which rows may be repeats; only these are shuffled whole.
    With too many of them for every task to know, all rows are.  ``records`` is read several
    times, so it should be stored.
    """
    rows = records.withColumn("_hash", F.xxhash64(*coordinates))
    repeated = materialize(rows.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated")
    if repeated.count() > MAX_REPEATED:
        return materialize(records.dropDuplicates(coordinates), "first_copies")
    known = F.broadcast(repeated)
    # Stored, so that every reader gets the same copy.
    kept = materialize(rows.join(known, "_hash", "left_semi").dropDuplicates(coordinates), "first_copies")
    return rows.join(known, "_hash", "left_anti").unionByName(kept).drop("_hash")
