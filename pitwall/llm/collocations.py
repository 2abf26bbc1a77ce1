"""Phrases whose words occur together far more often than apart, mined with FM-indexes over words.

The texts are cut into shards.  Every shard gets an FM-index over its words, in which
phrases are intervals; an interval is extended by one word at a time, and its counterpart
in the index of the reversed text is kept beside it, which tells how phrases go on to
either side.  Counts are summed over all shards.  A phrase is only extended if it is
frequent in the whole corpus, as a rare one has no frequent extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.storage import shuffle_files_dropped, stored
from pitwall.llm.words import mix, range_hashes, runs, slices, split_words

#: Punctuation and line ends, which no phrase crosses.
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_INSIDE = ~ENDS & ~np.isin(np.arange(256), [0x20, 0x09])
SHARD_BYTES = 2 << 20
#: Size of the filter of frequent phrases that every task gets, in bits.  It only saves work:
#: rare phrases that slip through are counted as well, and dropped by their counts.
FILTER_BITS = 1 << 26
#: Bits of the hashes by which phrases are counted for the filters.
HASH_BITS = 40

#: What stands for a piece's end and for a rare word in a shard's text; other words follow.
_END, _RARE = 0, 1
_FOUND = "lang string, words int, phrase string, n long, left long, right long"


def frequent_phrases(documents: DataFrame, *, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``(lang, words, phrase, n, left, right)`` of all phrases that occur ``min_count`` times in a language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``).  Texts are cut into pieces at
    ``. , ; : ! ?`` and line ends, and those into words at spaces and tabs; only A-Z are
    lower-cased.  A phrase has up to ``max_words`` words of one piece; ``n`` counts all its
    occurrences, overlapping ones too, ``left`` and ``right`` those with a further word
    before and after them in their piece.  The phrase of no words stands for all words:
    its ``n`` is their number.  Null and empty texts have no phrases; repeated rows count each.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    filters: list[np.ndarray] = []
    for _ in range(max_words):
        counts = texts.mapInArrow(partial(_hashed_counts, filters=filters), "phrase long, n long")
        frequent = counts.groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        filters = [*filters, _phrase_filter(frequent)]
    found = texts.mapInArrow(partial(_phrases, filters=filters), _FOUND)
    sums = [F.sum(c).alias(c) for c in ("n", "left", "right")]
    return found.groupBy("lang", "words", "phrase").agg(*sums).filter((F.col("n") >= min_count) | (F.col("words") == 0))


def collocations(
    documents: DataFrame, *, top: int = 2000, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50
) -> DataFrame:
    """Each language's ``top`` phrases of two words or more: ``(lang, rank, phrase, a, l, r, n, score, left, right)``.

    A phrase that occurs ``a`` times scores 1000000 * a * a / (l * r), rounded down, where
    its first words occur ``l`` times and the rest ``r`` times; of all ways to cut it in two,
    the lowest score counts, then the first.  Phrases inside a longer one that makes up
    ``absorbed_percent`` of their occurrences are left out.  Equal scores are ranked by
    ``a``, then by the phrase's bytes.  ``n`` is the number of words in the language.
    Languages without such phrases, and tables without rows, give none.
    """
    frequent = frequent_phrases(documents, max_words=max_words, min_count=min_count)
    with shuffle_files_dropped(documents.sparkSession):
        frequent = stored(frequent, "phrases")
    longer = frequent.filter("words > 2").select("lang", F.explode(_inner_phrases()).alias("phrase"), F.col("n").alias("longer"))
    longer = stored(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), "longer-phrases")
    kept = frequent.filter("words > 1").join(longer, ["lang", "phrase"], "left")
    kept = kept.filter(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("n"), F.lit(True)))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "left", "right", cut.alias("k"))
    first = F.expr("substring_index(phrase, ' ', k)")
    cuts = stored(cuts.withColumns({"first": first, "rest": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)")}), "cuts")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    lowest = F.min(F.struct(_score().alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(*(F.first(c).alias(c) for c in ("a", "left", "right")), lowest)
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "left", "right")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks all phrases of a language.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    sizes = frequent.filter("words = 0").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "left", "right")


def _inner_phrases() -> Column:
    """The phrases of two words or more inside a longer one."""
    return F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"
    )


def _score() -> Column:
    """Exact up to counts of 15 digits."""
    wide = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    return F.expr("({a} * {a} * 1000000) div ({l} * {r})".format(**wide))


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each of ``phrases``; at most FILTER_BITS / 64 rows reach the driver."""
    bit = f"pmod(phrase, {FILTER_BITS})"
    with shuffle_files_dropped(phrases.sparkSession):
        cells = phrases.groupBy(F.expr(f"{bit} div 64").alias("cell"))
        table = cells.agg(F.expr(f"bit_or(shiftleft(1L, cast({bit} % 64 as int)))").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return found.view(np.uint64)


def _passes(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (cells[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


class _Shard(NamedTuple):
    """The words of some texts, with an end after each piece.

    ``hashes`` tell words of different languages apart, ``text`` numbers them, and
    ``names`` and ``langs`` say what the numbers (less two) stand for; ``sizes`` are the
    numbers of words in the texts.
    """

    hashes: np.ndarray
    text: np.ndarray
    names: pa.Array
    langs: pa.Array
    sizes: np.ndarray


def _shard(batch: pa.RecordBatch, filters: list[np.ndarray]) -> _Shard:
    words = split_words(batch.column("text"), _INSIDE)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
    hashes = mix(words.hashes ^ _language_codes(batch.column("lang"))[row])
    # A piece ends where the text does or where an end lies between two words.
    ends = np.cumsum(ENDS[words.data])[words.starts]
    cuts = np.flatnonzero((np.diff(row) > 0) | (np.diff(ends) > 0)) + 1
    known = _passes(runs(hashes, 1), filters[0]) if filters else np.ones(len(hashes), bool)
    _, first, numbers = np.unique(hashes[known], return_index=True, return_inverse=True)
    first = np.flatnonzero(known)[first]
    text = np.full(len(hashes), _RARE)
    text[known] = numbers + _RARE + 1
    sizes = (words.ends - words.starts)[first]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    letters = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[first] - offsets[:-1], sizes)]
    return _Shard(
        np.append(np.insert(hashes, cuts, 0), np.uint64(0)),
        np.append(np.insert(text, cuts, _END), _END),
        pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]),
        batch.column("lang").take(pa.array(row[first])),
        np.diff(words.bounds),
    )


def _language_codes(langs: pa.Array) -> np.ndarray:
    found = langs.dictionary_encode()
    names = [f"{name}\n".encode() for name in found.dictionary.to_pylist()]
    codes = range_hashes(np.frombuffer(b"".join(names), np.uint8), np.array([len(name) for name in names], np.int64))
    return codes[found.indices.to_numpy()]


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``text`` begin, in order of their first ``depth`` words."""
    base = top = int(text.max()) + 1
    key = text
    for k in range(1, depth):
        if top * base >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            top = int(key.max()) + 1
        key = key * base + np.roll(text, -k)
        top *= base
    return np.argsort(key)


class _Level(NamedTuple):
    """Phrases of one length: a place of each in the text, and how often it occurs, also with a word before or after it."""

    places: np.ndarray
    n: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _levels(text: np.ndarray, alive: list[np.ndarray], depth: int, sides: bool) -> Iterator[_Level]:
    """The phrases of one word, two words and so on, up to ``depth`` words.

    ``alive`` tells for each length at which places frequent phrases begin; others are left out.  ``text`` ends
    with the end of a piece.  Without ``sides`` there is no index of the reversed text, and
    ``left`` and ``right`` are empty.
    """
    order = _sorted_suffixes(text, depth)
    rank = np.empty(len(text), np.int64)
    rank[order] = np.arange(len(text))
    before, step = text[order - 1], rank[order - 1]
    if sides:
        back = text[::-1]
        after = back[_sorted_suffixes(back, depth) - 1]
        lefts, rights = (np.concatenate(([0], np.cumsum(side != _END))) for side in (before, after))

    n = np.bincount(text)
    start = np.cumsum(n) - n
    word = np.arange(_RARE + 1, len(n))
    start, n = start[word], n[word]
    reverse = start
    for length in range(1, depth + 1):
        if length <= len(alive):
            kept = alive[length - 1][order[start]]
            start, reverse, n = start[kept], reverse[kept], n[kept]
        around = (lefts[start + n] - lefts[start], rights[reverse + n] - rights[reverse]) if sides else (n[:0], n[:0])
        yield _Level(order[start], n, *around)
        if length == depth or not len(n):
            return
        # Extend to the left: each word before an interval's suffixes gives an interval.
        first = np.cumsum(n) - n
        interval = np.repeat(np.arange(len(n)), n)
        members = np.arange(len(interval)) - np.repeat(first - start, n)
        key = interval * (int(text.max()) + 1) + before[members]
        by = np.argsort(key)
        groups = np.flatnonzero(np.diff(key[by], prepend=-1))
        if not len(groups):
            return
        interval, word = interval[by[groups]], before[members[by[groups]]]
        target = np.minimum.reduceat(step[members[by]], groups)
        # In the reversed text's index the words after an interval are in order, too.
        reverse = reverse[interval] + groups - first[interval]
        n = np.diff(groups, append=len(key))
        kept = (word > _RARE) & alive[length - 1][order[target]]
        start, reverse, n = target[kept], reverse[kept], n[kept]


def _frequent_levels(shard: _Shard, filters: list[np.ndarray], depth: int, sides: bool = True) -> Iterator[_Level]:
    alive = []
    for words, cells in enumerate(filters, 1):
        alive.append(np.append(_passes(runs(shard.hashes, words), cells), np.zeros(words - 1, bool)))
    return _levels(shard.text, alive, depth, sides)


def _hashed_counts(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are one word longer than those in the last of ``filters``."""
    words = len(filters) + 1
    for batch in slices(batches, "text", SHARD_BYTES):
        shard = _shard(batch, filters)
        for level in list(_frequent_levels(shard, filters, words, sides=False))[words - 1:]:
            hashes = runs(shard.hashes, words)[level.places] & np.uint64((1 << HASH_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(level.n)], ["phrase", "n"])


def _phrases(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SHARD_BYTES):
        shard = _shard(batch, filters)
        none = np.zeros(batch.num_rows, np.int64)
        yield _found(batch.column("lang"), 0, pa.array([""] * batch.num_rows), _Level(none, shard.sizes, none, none))
        for words, level in enumerate(_frequent_levels(shard, filters, len(filters)), 1):
            numbers = [pa.array(shard.text[level.places + k] - _RARE - 1) for k in range(words)]
            names = [shard.names.take(which) for which in numbers]
            phrases = pc.binary_join_element_wise(*names, " ") if words > 1 else names[0]
            yield _found(shard.langs.take(numbers[0]), words, phrases, level)


def _found(langs: pa.Array, words: int, phrases: pa.Array, level: _Level) -> pa.RecordBatch:
    columns = [langs, pa.array(np.full(len(langs), words, np.int32)), phrases, *map(pa.array, level[1:])]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n", "left", "right"])
