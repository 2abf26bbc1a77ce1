"""Reading-time text: formatting and strict parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The only accepted reading-time form: 27 characters, six fraction digits, literal T and Z.
ISO_MICROS_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$"
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def iso_from_micros(us: Column) -> Column:
    """Epoch microseconds as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` (UTC) by integer arithmetic."""
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")
    tod = us - days.cast("long") * F.lit(MICROS_PER_DAY)
    secs = F.floor(tod / F.lit(MICROS_PER_SECOND)).cast("long")
    frac = tod - secs * F.lit(MICROS_PER_SECOND)
    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit("T"),
        _pad(F.floor(secs / 3600), 2),
        F.lit(":"),
        _pad(F.floor(secs / 60) % 60, 2),
        F.lit(":"),
        _pad(secs % 60, 2),
        F.lit("."),
        _pad(frac, 6),
        F.lit("Z"),
    )


def iso_text(ts: Column, dtype: T.DataType = T.TimestampType()) -> Column:
    """A timestamp as 27-character microsecond ISO text in UTC.

    ``TIMESTAMP`` values are instants and are rendered in UTC; ``TIMESTAMP_NTZ`` values
    are wall-clock values and are rendered as they are, with no zone shift.  Neither
    depends on the session time zone or daylight-saving rules.
    """
    if isinstance(dtype, T.TimestampNTZType):
        s = ts.cast("string")
        return F.concat(
            F.replace(F.substring(s, 1, 19), F.lit(" "), F.lit("T")),
            F.lit("."),
            F.rpad(F.substring(s, 21, 6), 6, "0"),
            F.lit("Z"),
        )
    return iso_from_micros(F.unix_micros(ts))


def is_iso_micros(text: Column) -> Column:
    """True when the text has exactly the reading-time form and is a valid date and time."""
    return F.coalesce(text.rlike(ISO_MICROS_REGEX) & reading_time(text).isNotNull(), F.lit(False))


def reading_time(text: Column) -> Column:
    """The reading time as a TIMESTAMP instant, or null unless the text is strictly well-formed."""
    ts = F.try_to_timestamp(text, F.lit(ISO_MICROS_PATTERN))
    return F.when(text.rlike(ISO_MICROS_REGEX), ts)


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def floor_to(ts: Column, seconds: int) -> Column:
    """Truncate an instant to a whole multiple of ``seconds`` since the epoch (UTC-aligned)."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))
