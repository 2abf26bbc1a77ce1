"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC record is a header line, whose fields depend on the file's version, and a block of
declared length.  A WARC record has named fields; what ARC lacks (identifiers, digests,
record types) is derived from the records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.llm.storage import stored

#: Fields of a record's header line by the version that the file's first record states.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100

_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ARC = "url string, ip string, date string, number long, head binary, payload binary"
_WARC = "number long, record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def read_arc(spark: SparkSession, path: str, *, number_field: str = "X-Page-Id") -> DataFrame:
    """``(url, ip, date, number, head, payload)`` of every capture in the ARC files under ``path``, gzipped or not.

    ``head`` is the HTTP status line with its fields, ``payload`` what follows.  ``number``
    is the crawler's own number of the capture, from the HTTP field ``number_field``; null
    if absent.  A file is read by one task, as ARC files are closed at about 100 MB.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_arc_records, number_field=number_field), _ARC)


def convert_arc(spark: SparkSession, source: str, target: str) -> None:
    """Write a WARC record for every capture in the ARC files under ``source`` to files under ``target``.

    Of captures with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest number is a ``response`` and the others are ``revisit`` records that refer to
    it, without the payload.  All others are responses, as are repeated rows of the
    smallest number and captures without a number.
    """
    captures = read_arc(spark, source).withColumn("digest", F.sha2("payload", 256))
    large = captures.filter(F.octet_length("payload") >= LEAST_SHARED)
    first = large.groupBy("digest").agg(F.min("number").alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = stored(first.select("digest", "first"), "first-captures")
    rows = captures.join(first, "digest", "left")
    # The text writer passes bytes through unchanged, and two line ends close a WARC record.
    rows.select(_warc_record().cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(target)


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``path``; without ``payloads`` that column is null."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_warc_records, payloads=payloads), _WARC)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of each record under ``path``.

    A revisit has the size and digest of the payload that it refers to, and that page's id.
    """
    records = stored(read_warc(spark, path, payloads=False), "warc-records")
    originals = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("number").alias("original"), F.col("payload_bytes").alias("full_bytes")
    )
    # Repeated rows share an identifier.
    originals = stored(originals.dropDuplicates(["refers_to"]).join(records.select("refers_to").distinct(), "refers_to"), "originals")
    return records.join(originals, "refers_to", "left").select(
        F.col("number").alias("page_id"),
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )


def _record_id(number: Column) -> Column:
    """A stable identifier in the form of a UUID, from the capture's number or else its address and time."""
    name = F.md5(F.concat_ws(" ", F.coalesce(number.cast("string"), F.concat_ws(" ", "url", "date", "digest"))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-a$4-$5"), F.lit(">"))


def _warc_record() -> Column:
    revisit = F.coalesce(F.col("number") != F.col("first"), F.lit(False))
    kept = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    time = F.regexp_replace(F.rpad("date", 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("number"))),
        F.concat(F.lit("WARC-Date: "), time),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first")), F.lit(f"\r\nWARC-Profile: {_PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length("head") + F.octet_length(kept)).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(fields.cast("binary"), F.col("head"), kept)


def _open(content: memoryview) -> memoryview:
    """The bytes of a file, unpacked if it is gzipped (as one member or many)."""
    if bytes(content[:2]) != b"\x1f\x8b":
        return content
    parts, left = [], content
    while len(left):
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(left))
        left = member.unused_data
    return memoryview(b"".join(parts))


def _line(data: memoryview, at: int) -> tuple[bytes, int]:
    """The line that begins at ``at`` and where the next one does."""
    size = 256
    while (end := bytes(data[at:at + size]).find(b"\n")) < 0:
        if at + size >= len(data):
            return bytes(data[at:]), len(data)
        size *= 4
    return bytes(data[at:at + end]), at + end + 1


def _http(block: memoryview, field: str) -> tuple[memoryview, memoryview, int | None]:
    """The HTTP head with its blank line, the payload, and the number in ``field``."""
    if bytes(block[:5]) != b"HTTP/":
        return block[:0], block, None
    size = 1 << 12
    while (head := bytes(block[:size]).find(b"\r\n\r\n") + 4) < 4:
        if size >= len(block):
            return block[:0], block, None
        size *= 4
    for line in bytes(block[:head]).split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == field.lower().encode() and value.strip().lstrip(b"-").isdigit():
            return block[:head], block[head:], int(value)
    return block[:head], block[head:], None


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows in batches of some MB; the last field of a row is its payload."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1] or b"") + 200
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _arc_records(batches: Iterator[pa.RecordBatch], number_field: str) -> Iterator[pa.RecordBatch]:
    text, binary = pa.string(), pa.binary()
    schema = pa.schema({"url": text, "ip": text, "date": text, "number": pa.int64(), "head": binary, "payload": binary})

    def records(data: memoryview) -> Iterator[tuple]:
        fields, at = ARC_FIELDS[b"1"], 0
        while at < len(data):
            line, at = _line(data, at)
            if not line.strip():
                continue
            # The address may hold spaces in careless archives; the other fields do not.
            values = line.strip().rsplit(b" ", len(fields) - 1)
            if line.startswith(b"filedesc:"):
                # The first record always has a header of version 1 and states the version of the others.
                length = int(line.split()[-1])
                fields = ARC_FIELDS.get(bytes(data[at:at + length]).split(b" ", 1)[0].strip(), fields)
                at += length
                continue
            if len(values) != len(fields) or not values[-1].isdigit():
                raise ValueError(f"not an ARC header line: {line[:200]!r}")
            record = dict(zip(fields, values, strict=True))
            length = int(record["length"])
            head, payload, number = _http(data[at:at + length], number_field)
            at += length
            yield (*(record[f].decode("utf-8", "replace") for f in ("url", "ip", "date")), number, bytes(head), bytes(payload))

    for batch in batches:
        for content in batch.column("content"):
            yield from _batches(records(_open(memoryview(content.as_buffer()))), schema)


def _warc_records(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    text, long = pa.string(), pa.int64()
    schema = pa.schema({
        "number": long, "record_id": text, "record_type": text, "refers_to": text,
        "payload_digest": text, "payload_bytes": long, "payload": pa.binary(),
    })

    def records(data: memoryview) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            line, at = _line(data, at)
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
                continue
            fields = {}
            while (line := _line(data, at)) and line[0].strip():
                name, _, value = line[0].decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
                at = line[1]
            at = line[1]
            length = int(fields["content-length"])
            _, payload, number = _http(data[at:at + length], "X-Page-Id")
            at += length
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
            if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
            yield (
                number, fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                digest, len(payload), bytes(payload) if payloads else None,
            )

    for batch in batches:
        for content in batch.column("content"):
            yield from _batches(records(_open(memoryview(content.as_buffer()))), schema)
