"""Stable row keys derived from a record's position in a topic log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_hex(h: Column) -> Column:
    """Shape 32 hex digits as a UUID: version nibble 3, variant nibble 8."""
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-8"),
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def key_digest(log_id: str, topic="topic", partition="partition", offset="offset") -> Column:
    """Lower-case hex MD5 of ``<log_id>:<topic>:<partition>:<offset>`` (decimal numbers)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset)]
    text = F.concat_ws(":", F.lit(log_id), cols[0], cols[1].cast("string"), cols[2].cast("string"))
    return F.md5(text)


def row_key(log_id: str, topic="topic", partition="partition", offset="offset") -> Column:
    """UUID-shaped key from the MD5 of ``<log_id>:<topic>:<partition>:<offset>``.

    The same record always gets the same key, so replays and retried writes land
    on the rows they wrote before; one payload at two offsets gets two keys.
    """
    return uuid_from_hex(key_digest(log_id, topic, partition, offset))


def random_key() -> Column:
    """A random version-4 UUID per row (keys differ on every evaluation of the plan)."""
    return F.expr("uuid()")
