"""One definition of the reading, from which the wire, parse and table schemas follow."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Channel:
    """A numeric reading channel, its wire key and its generator range (inclusive)."""

    column: str
    wire_key: str
    lo: int
    hi: int


# Top-level integer channels: (table column, payload key, generator range).
# The payload spells the brake key with a capital B; the table column is lower case.
TOP_CHANNELS = (
    Channel("rpm", "rpm", 6000, 15000),
    Channel("gear", "gear", 1, 6),
    Channel("steer", "steer", -450, 450),
    Channel("throttle_position", "throttle_position", 0, 100),
    Channel("brake", "Brake", 0, 100),
)

# Tire corners inside the nested "tire_temps" object, each 0..99.
TIRE_CORNERS = ("front_left", "front_right", "rear_left", "rear_right")
TIRE_SUFFIX = "_temp"
TIRE_CHANNELS = tuple(Channel(c + TIRE_SUFFIX, c, 0, 99) for c in TIRE_CORNERS)

ALL_CHANNELS = TOP_CHANNELS + TIRE_CHANNELS

# Payload key order on the wire.
WIRE_KEYS = ("id", "timestamp", "rpm", "gear", "steer", "throttle_position", "Brake", "tire_temps")

# Stored reading columns in table order, after the key.
READING_COLUMNS = (
    "id",
    "brake",
    "front_left_temp",
    "front_right_temp",
    "gear",
    "rear_left_temp",
    "rear_right_temp",
    "rpm",
    "steer",
    "throttle_position",
    "timestamp",
)
KEY_COLUMN = "uuid"
TABLE_COLUMNS = (KEY_COLUMN,) + READING_COLUMNS

# Payload as parsed in the first step: tire_temps stays raw JSON text so that an
# object and a JSON-encoded string holding one are both accepted.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
        T.StructField("steer", T.IntegerType()),
        T.StructField("throttle_position", T.IntegerType()),
        T.StructField("Brake", T.IntegerType()),
        T.StructField("tire_temps", T.StringType()),
    ]
)

TIRE_SCHEMA = T.StructType([T.StructField(c, T.IntegerType()) for c in TIRE_CORNERS])

TABLE_SCHEMA = T.StructType(
    [T.StructField(KEY_COLUMN, T.StringType())]
    + [
        T.StructField(c, T.StringType() if c == "timestamp" else T.IntegerType())
        for c in READING_COLUMNS
    ]
)

# Columns of Spark's Kafka source; file logs use the same ones.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)
COORDINATES = ("topic", "partition", "offset")


def table_ddl() -> str:
    """Column list of the reading table in SQL DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in TABLE_SCHEMA.fields)
