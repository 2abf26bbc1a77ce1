"""Pack token sequences of any length into training sequences of one capacity.

The pieces to pack are seen as a cutting-stock problem over a histogram of their lengths.
A pattern says how many pieces of each histogram class fill one sequence.  A linear
program chooses how often to use each pattern; new patterns are priced by a knapsack
program over classes (column generation).  Both depend on the number of classes only,
never on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pitwall.llm.storage import stored
from pitwall.llm.tokens import encoder, read_tokenizer
from pitwall.llm.words import slices

#: Classes of the length histogram.  A piece counts as long as its class, which costs half a class of padding.
CLASSES = 256
#: Column generation ends when no solution can use this share fewer sequences.
GAP = 0.001


def token_pieces(documents: DataFrame, tokenizer_path: str, *, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: every document's ids, cut into pieces.

    A document gives full pieces of ``capacity`` ids while it lasts, then a half piece if
    it can, then the rest.  Without the half pieces, rests of over half a sequence could
    not be paired, and much of each sequence would be padding.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts give one
    piece with the end id alone.  Repeated rows give repeated pieces.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = partial(_cut, definition=read_tokenizer(tokenizer_path), capacity=capacity, end_id=end_id)
    return texts.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (a piece's place in its sequence) to ``pieces``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); all other
    columns are carried along.  It is read twice, so pass a stored table.  The pieces of a
    sequence lie side by side from 0.  An empty table stays empty.

    Full pieces are a sequence each and are not moved.  The others are ranked within
    their class of lengths, and each pattern takes the next ranks of the classes it uses.
    Ranks are counted in groups of about the square root of a class's rows, so that a
    common length is spread over many tasks.
    """
    unit = max(1, capacity // CLASSES)
    short = pieces.filter(F.col("length") < capacity).withColumn("class", F.ceil(F.col("length") / unit))
    demand = {r["class"]: r["n"] for r in short.groupBy("class").agg(F.count("*").alias("n")).collect()}
    slots, sequences = _slots(cutting_patterns(demand, capacity // unit))
    spark = pieces.sparkSession
    # At most CLASSES rows here, and there as many patterns as classes plus those that fill up the rounding.
    groups = F.broadcast(spark.createDataFrame([(c, int(np.ceil(np.sqrt(n)))) for c, n in demand.items()], "class long, groups long"))
    slots = F.broadcast(spark.createDataFrame(slots, "class long, first_rank long, last_rank long, copies long, first_sequence long"))
    part = short.join(groups, "class").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "groups"))
    counts = part.groupBy("class", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("class").orderBy("part")) - F.col("n")
    before = counts.select("class", "part", before.alias("before"))
    in_part = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start")) - 1
    ranked = part.withColumn("rank", in_part).join(before, ["class", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(slots, "class").filter("rank between first_rank and last_rank").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("copies"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    columns = [F.col(c) for c in pieces.columns]
    packed = placed.select(*columns, "sequence_id", (F.sum("length").over(in_sequence) - F.col("length")).alias("offset"))
    full = pieces.filter(F.col("length") == capacity).select(
        *columns, (F.lit(sequences) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.union(full)


def pack_documents(documents: DataFrame, tokenizer_path: str, *, capacity: int = 1024) -> DataFrame:
    """Tokenize and pack whole documents; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(documents, tokenizer_path, capacity=capacity), "pieces"), capacity=capacity)


def packed_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in place of them."""
    pieces = stored(token_pieces(documents, tokenizer_path), "pieces")
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def _cut(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition, end_id).encode
    for batch in slices(batches, "text", 1 << 20):
        ids, bounds = encode(batch.column("text"))
        tokens = np.diff(bounds)
        full, rest = np.divmod(tokens, capacity)
        halves = (rest > capacity // 2).astype(int)
        pieces = full + halves + (rest > 0)
        row = np.repeat(np.arange(len(tokens)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = number * capacity - np.where(number > full[row], capacity - capacity // 2, 0)
        length = np.diff(np.append(start, 0))
        last = number == pieces[row] - 1
        length[last] = (tokens[row] - start)[last]
        offsets = (np.append(bounds[row] + start, bounds[-1]) * 4).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(start),
                pa.array(length),
                pa.array(tokens[row]),
                pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            ],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )


def _slots(patterns: list[tuple[dict[int, int], int]]) -> tuple[list[tuple], int]:
    """Which ranks of a class go to which sequences, and the number of sequences."""
    taken: dict[int, int] = {}
    slots, sequence = [], 0
    for pattern, times in patterns:
        for length, copies in pattern.items():
            first = taken.get(length, 0)
            taken[length] = first + copies * times
            slots.append((length, first, taken[length] - 1, copies, sequence))
        sequence += times
    return slots, sequence


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(copies of each length, number of sequences)`` that together use up ``demand`` exactly."""
    if not demand:
        return []
    lengths = np.array(sorted(demand))
    wanted = np.array([demand[length] for length in lengths.tolist()], np.int64)
    columns, amounts = _linear_program(lengths, wanted.astype(float), capacity)
    left, patterns = wanted.copy(), []

    def use(column: np.ndarray, times: int) -> None:
        if times > 0:
            left[:] -= column * times
            patterns.append(({int(lengths[i]): int(column[i]) for i in np.flatnonzero(column)}, int(times)))

    for column, amount in zip(columns, amounts, strict=True):
        use(column, min(int(amount + 1e-6), *(left[column > 0] // column[column > 0])))
    # What rounding left is less than a sequence of each pattern: use them once more if they still fit.
    for k in np.argsort(-(amounts % 1), kind="stable"):
        column = columns[k]
        use(column, min(1, *(left[column > 0] // column[column > 0])))
    while left.any():
        column, room = np.zeros_like(left), capacity
        while len(fits := np.flatnonzero((left > column) & (lengths <= room))):
            column[fits[-1]] += 1
            room -= lengths[fits[-1]]
        use(column, int(min(left[column > 0] // column[column > 0])))
    return patterns


def _linear_program(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, so that all ``wanted`` is covered by few sequences."""
    size = len(lengths)
    copies = capacity // lengths
    columns = np.diag(copies).astype(np.int64)
    inverse = np.diag(1.0 / copies)
    amounts = wanted / copies
    for _ in range(20 * size):
        prices = inverse.sum(axis=0)
        column, value = _best_pattern(lengths, prices, capacity)
        if value <= 1 + GAP:
            break
        change = inverse @ column
        up = change > 1e-9
        ratios = np.full(size, np.inf)
        ratios[up] = amounts[up] / change[up]
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[out] = column
    return columns, amounts


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable pattern at these prices, by dynamic programming over the filled length."""
    price = np.full(capacity + 1, -1.0)
    price[lengths[prices > 0]] = prices[prices > 0]
    price = price[1:]
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for filled in range(1, capacity + 1):
        value = price[:filled] + best[filled - 1::-1]
        pick = int(value.argmax())
        best[filled], last[filled] = value[pick], pick + 1
        if best[filled] < best[filled - 1]:
            best[filled], last[filled] = best[filled - 1], 0
    column, at = np.zeros(len(lengths), np.int64), capacity
    while at > 0:
        if last[at]:
            column[np.searchsorted(lengths, last[at])] += 1
        at -= last[at] or 1
    return column, best[capacity]
