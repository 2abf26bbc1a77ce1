"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive as Arrow string columns.  Words are found in the UTF-8 bytes, which is
exact as long as the separators are ASCII: bytes of longer characters are 0x80 and up.
Only the letters A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but space, tab, newline, vertical tab, form feed and carriage return.
NON_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every character beyond ASCII.
LETTERS_DIGITS = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1000, 1256, dtype=np.uint64))


class Words(NamedTuple):
    """Words in text order: hash, byte range in ``data``, and the range of words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[rows[0]:rows[-1]]
    return data, rows - rows[0]


def split_words(texts: pa.Array, kept: np.ndarray = NON_SPACE) -> Words:
    """The words (longest runs of ``kept`` bytes) of every text."""
    raw, rows = text_bytes(texts)
    data = _LOWER[raw]
    inside = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(starts, rows)
    return Words(range_hashes(data[inside], ends - starts), starts, ends, bounds, data)


def range_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash for each of the consecutive byte ranges of ``data`` with these lengths, none empty."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    codes = _BYTE_CODES[data]
    codes *= mix(np.arange(lengths.max(), dtype=np.uint64))[np.arange(len(data)) - np.repeat(first, lengths)]
    return mix(np.add.reduceat(codes, first))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each, and at least one row."""
    for batch in batches:
        _, rows = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(rows, rows[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


_PLACES = mix(np.arange(5000, 5064, dtype=np.uint64)) | np.uint64(1)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words, wherever texts begin or end."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _PLACES[k]
    return mix(total)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles, sorted; a shorter text is one shingle."""
    every = runs(words.hashes, width)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(every[a:b - width + 1]))
        else:
            sets.append(runs(words.hashes[a:b], b - a) if b > a else every[:0])
    return sets
