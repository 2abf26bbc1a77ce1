"""Token ids in binary shard files with constant-time access by document key.

A shard holds, in this order: a header; the documents' keys; where each document's ids
begin; a minimal perfect hash over the keys with a fingerprint and a document number per
slot; and the ids, back to back.  All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitwall.llm.storage import stored
from pitwall.llm.tokens import encoder, read_tokenizer
from pitwall.llm.words import mix, slices
from pitwall.sources.workspace import fresh_dir

MAGIC = 0x31534B54
#: A shard is closed once it holds so many ids; its file stays below 100 MB for texts of usual length.
SHARD_IDS = 8_000_000

_DOCUMENT = "doc_id long, part long, shard long, start long, ids binary"

_HEADER = np.dtype([
    ("magic", "<u4"), ("id_bytes", "<u4"), ("part", "<u4"), ("shard", "<u4"),
    ("documents", "<u8"), ("keyless", "<u8"), ("ids", "<u8"), ("levels", "<u8"),
])


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array.  Keys that meet no other key in it are settled there; the
    rest go on to the next, smaller one.  A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), 2 * len(keys) + 1)
            alone = np.bincount(place, minlength=2 * len(keys) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ mix(np.array([level]))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key that was not indexed."""
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            place = self._place(keys[open_], k, len(level))
            hit = level[place]
            slots[open_[hit]] = self.before[k] + self.ranks[k][place[hit]]
            open_ = open_[~hit]
        return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0x5F356495)) >> np.uint64(32)).astype("<u4")


class Shard:
    """A shard file's content, read in place."""

    def __init__(self, content: bytes):
        self.header = np.frombuffer(content, _HEADER, 1)[0]
        if self.header["magic"] != MAGIC:
            raise ValueError("not a token shard")
        self.at = _HEADER.itemsize
        documents = int(self.header["documents"])

        def take(kind: str, count: int) -> np.ndarray:
            found = np.frombuffer(content, kind, count, self.at)
            self.at += found.nbytes
            return found

        self.keys = take("<i8", documents)
        self.starts = take("<u8", documents + 1).astype(np.int64)
        sizes = take("<u8", int(self.header["levels"])).tolist()
        bits = [np.unpackbits(take("u1", -(-size // 8)), count=size).astype(bool) for size in sizes]
        self.index = PerfectHash(bits)
        self.prints = take("<u4", int(self.index.before[-1]))
        self.numbers = take("<u4", int(self.index.before[-1]))
        self.payload = take(f"<u{self.header['id_bytes']}", int(self.header["ids"]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document with each key, or -1."""
        slots = self.index.slots(keys)
        found = slots >= 0
        found[found] = self.prints[slots[found]] == fingerprints(keys[found])
        numbers = np.full(len(keys), -1)
        numbers[found] = self.numbers[slots[found]]
        found[found] = self.keys[numbers[found]] == keys[found]
        return np.where(found, numbers, -1)

    def ids(self, number: int) -> np.ndarray:
        return self.payload[self.starts[number]:self.starts[number + 1]]


def shard_bytes(keys: pa.Array, starts: np.ndarray, ids: np.ndarray, id_bytes: int, part: int, shard: int) -> bytes:
    """A shard's content.  Documents without a key come first; of a repeated key the first document is indexed."""
    values = np.asarray(keys.fill_null(0)).astype("<i8")
    distinct, first = np.unique(values[keys.null_count:], return_index=True)
    index = PerfectHash.of(distinct)
    slots = index.slots(distinct)
    prints, numbers = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    prints[slots], numbers[slots] = fingerprints(distinct), first + keys.null_count
    header = np.array([(MAGIC, id_bytes, part, shard, len(values), keys.null_count, len(ids), len(index.levels))], _HEADER)
    sizes = np.array([len(level) for level in index.levels], "<u8")
    parts = [header, values, starts.astype("<u8"), sizes, *map(np.packbits, index.levels), prints, numbers, ids.astype(f"<u{id_bytes}")]
    return b"".join(p.tobytes() for p in parts)


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, *, end_id: int = 0) -> None:
    """Write all documents' ids to shard files under ``path``, in ascending order of ``doc_id``.

    Null and empty texts hold the end id alone.  Rows without ``doc_id`` come first and
    have no index entry; repeated rows are all kept.  Ids take two bytes if the
    vocabulary allows it, else four.  Spark commits the files, so a lost executor
    leaves no half-written shard.
    """
    definition = read_tokenizer(tokenizer_path)
    largest = max(end_id, encoder(definition, end_id).tokenizer.get_vocab_size() - 1)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    build = partial(_build, definition=definition, end_id=end_id, id_bytes=2 if largest < 1 << 16 else 4)
    shards = ordered.mapInArrow(build, "content binary")
    # The text writer passes bytes through unchanged and adds a line end, which readers ignore.
    shards.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, part, shard, start, ids)`` of every document under ``path``; ``start`` counts ids within the shard.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_documents, _DOCUMENT)


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The documents with these keys, as :func:`read_token_files` gives them, found through the index of every shard.

    A key that no shard holds gives no row; one that is repeated gives the first document of each shard that holds it.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_documents, wanted=np.unique(np.array(doc_ids, "<i8"))), _DOCUMENT)


def token_file_listing(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents' ids to token files, read them back, and list what each document holds there."""
    spark = documents.sparkSession
    path = fresh_dir(spark, "token-files")
    write_token_files(documents, tokenizer_path, path)
    found = read_token_files(spark, path).select(
        "doc_id", "part", "shard", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found = stored(found, "token-listing")
    shards = found.groupBy("part", "shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part", "shard")) - F.col("n")
    shards = shards.select("part", "shard", before.alias("before"))
    return found.join(shards, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def _build(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition, end_id).encode
    part, shard = TaskContext.get().partitionId(), 0
    keys, counts, ids, size = [], [], [], 0

    def closed() -> pa.RecordBatch:
        starts = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        content = shard_bytes(pa.concat_arrays(keys), starts, np.concatenate(ids), id_bytes, part, shard)
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    for batch in slices(batches, "text", 1 << 20):
        found, bounds = encode(batch.column("text"))
        # A copy, as the column itself would keep the texts of its batch in memory until the shard is closed.
        keys.append(batch.column("doc_id").take(np.arange(batch.num_rows)))
        counts.append(np.diff(bounds))
        ids.append(found.astype(f"<u{id_bytes}"))
        size += len(found)
        if size >= SHARD_IDS:
            yield closed()
            shard += 1
            keys, counts, ids, size = [], [], [], 0
    if keys:
        yield closed()


def _documents(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            shard = Shard(content.as_buffer())
            keyless = int(shard.header["keyless"])
            if wanted is None:
                keys = shard.keys[keyless:]
                found = shard.find(keys)
                if (found < 0).any():
                    raise ValueError("a key of the shard is not in its index")
                # The index leads to the first document of a repeated key; the others follow it.
                numbers = np.concatenate((np.arange(keyless), found + np.arange(len(keys)) - np.searchsorted(keys, keys)))
            else:
                found = shard.find(wanted)
                numbers = found[found >= 0]
            for at in range(0, len(numbers), 1000):
                some = numbers[at:at + 1000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.keys[some], mask=some < keyless),
                        pa.array(np.full(len(some), int(shard.header["part"]))),
                        pa.array(np.full(len(some), int(shard.header["shard"]))),
                        pa.array(shard.starts[some]),
                        pa.array([shard.ids(n).astype("<u4").tobytes() for n in some], pa.binary()),
                    ],
                    ["doc_id", "part", "shard", "start", "ids"],
                )
