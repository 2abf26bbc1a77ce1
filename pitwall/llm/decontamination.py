"""Find and remove documents that hold passages of benchmark items, by suffix arrays.

Each block of training text gets a suffix array over its words.  Every suffix of every
benchmark item is looked up in it by binary search, which gives all places of a match and
how far each match runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.words import LETTERS_DIGITS, slices, split_words

#: Benchmark text sent with a task at once, in characters; more text takes further passes over the documents.
BLOCK_CHARS = 8_000_000

_RESULT = "n_words long, matches array<struct<start: long, end: long>>, items array<string>, longest long"


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, carry: list[str] | None = None
) -> DataFrame:
    """Where each document repeats ``window`` or more consecutive words of an item of ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and any character beyond ASCII, with A-Z
    lower-cased.  An item shorter than ``window`` must occur whole.  The result has, per
    row of ``documents``:

    - ``document``: a struct of the columns named in ``carry`` (by default all), so no name can clash;
    - ``n_words``; ``matches``: the matched word ranges, apart and in order, ends exclusive;
    - ``items``: the distinct ids of the items found, as strings; an item without an id still counts as a match;
    - ``longest``: words of the longest match with one item.

    Null and empty texts have no words and no matches; null and empty items match
    nothing; repeated rows give repeated results.
    """
    columns = documents.columns if carry is None else carry
    documents = documents.select(F.struct(*documents.columns).alias("document"), *_nothing())
    blocks = list(_blocks(benchmark)) or [[]]
    for number, block in enumerate(blocks, 1):
        kept = columns if number == len(blocks) else documents.schema["document"].dataType.names
        kind = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in documents.schema["document"].dataType if f.name in kept)
        search = partial(_search, items=block, window=window, kept=kept)
        documents = documents.mapInArrow(search, f"document struct<{kind}>, {_RESULT}")
    return documents


def decontaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents without any match, with their columns as they were."""
    return benchmark_matches(documents, benchmark, window=window).filter("size(matches) = 0").select("document.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words belong to matches, and a digest of the items found."""
    found = benchmark_matches(documents.select("doc_id", "text"), benchmark, carry=["doc_id"])
    n_hit = F.aggregate("matches", F.lit(0).cast("long"), lambda total, m: total + m["end"] - m["start"])
    return found.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "longest",
    )


def _nothing() -> list:
    fields = (field.strip().split(" ", 1) for field in ("n_words long", "longest long"))
    empty = {name: F.lit(0).cast(kind).alias(name) for name, kind in fields}
    matches = F.array().cast("array<struct<start: long, end: long>>").alias("matches")
    return [empty["n_words"], matches, F.array().cast("array<string>").alias("items"), empty["longest"]]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in lists of bounded size."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("text is not null")
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


class _Items:
    """The suffixes of a block of items, as numbers of words in the block's own vocabulary.

    Suffixes that begin with the same window are looked up once, however often items repeat it.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), LETTERS_DIGITS)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        sizes = np.diff(words.bounds)
        item = np.repeat(np.arange(len(items)), sizes)
        left = np.repeat(words.bounds[1:], sizes) - np.arange(len(item))
        need = np.minimum(window, sizes)[item]
        #: A zero after each item ends every match.
        self.text = np.insert(numbers + 1, words.bounds[1:], 0) if len(items) else np.zeros(1, np.int64)
        self.item_of_word = np.repeat(np.arange(len(items)), sizes + 1)
        starts = np.flatnonzero(left >= need)
        item, need, starts = item[starts], need[starts], starts + item[starts]
        self.count, self.window = len(items), window
        self.low, first, kind = np.unique(_records(self.text, starts, window, need, 0), return_index=True, return_inverse=True)
        self.high = _records(self.text, starts[first], window, need[first], 0xFFFFFFFF)
        self.need = need[first]
        self.shortest = int(need.min()) if len(starts) else 0
        #: The items of each window, one window after the other.
        owners = np.unique(kind * max(1, len(items)) + item)
        self.owner = owners % max(1, len(items))
        self.owners = np.searchsorted(owners, np.arange(len(self.low) + 1) * max(1, len(items)))


def _records(text: np.ndarray, starts: np.ndarray, width: int, lengths: np.ndarray | None = None, rest: int = 0) -> np.ndarray:
    """The ``width`` words from each start as byte strings that sort like them; ``rest`` stands for words past ``lengths``."""
    text = np.concatenate((text, np.zeros(width, text.dtype))).astype(">u4")
    found = text[starts[:, None] + np.arange(width)]
    if lengths is not None:
        found[np.arange(width) >= lengths[:, None]] = rest
    return np.ascontiguousarray(found).view(f"S{4 * width}").ravel()


def _search(batches: Iterator[pa.RecordBatch], items: list, window: int, kept: list[str]) -> Iterator[pa.RecordBatch]:
    tests = _Items(items, window)
    names = [item_id for item_id, _ in items]
    for whole in batches:
        texts = whole.column("document").field("text").cast(pa.string())
        whole = whole.append_column("text", texts)
        for batch in slices(iter([whole]), "text", 1 << 20):
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            spans, pairs, lengths = _matches(words, tests)
            document = batch.column("document")
            before = zip(*(batch.column(c).to_pylist() for c in ("matches", "items", "longest")), strict=True)
            results = [([(m["start"], m["end"]) for m in matches], set(found), longest) for matches, found, longest in before]
            for r, start, end in spans.tolist():
                results[r][0].append((start, end))
            for r, i in pairs.tolist():
                if names[i] is not None:
                    results[r][1].add(names[i])
            longest = np.maximum([longest for _, _, longest in results], lengths)
            merged = [_merged(matches) for matches, _, _ in results]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.StructArray.from_arrays([document.field(c) for c in kept], kept),
                    pa.array(np.diff(words.bounds)),
                    pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(found) for _, found, _ in results], pa.list_(pa.string())),
                    pa.array(longest, pa.int64()),
                ],
                ["document", "n_words", "matches", "items", "longest"],
            )


def _matches(words, tests: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where items' suffixes match the texts: (row, first word, end) of each window, (row, item), and the longest match per row."""
    rows = len(words.bounds) - 1
    nothing = np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64), np.zeros(rows, np.int64)
    if not len(tests.low) or not len(words.hashes):
        return nothing
    at = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
    numbers = np.where(tests.vocabulary[at] == words.hashes, at + 1, 0)
    # A zero after each text, so that no match runs into the next one.
    text = np.insert(numbers, words.bounds[1:], 0)
    # A suffix can only begin a match if as many known words follow as the shortest match has.
    unknown = np.append(np.flatnonzero(text == 0), len(text))
    until = unknown[np.searchsorted(unknown, np.arange(len(text)))] - np.arange(len(text))
    suffixes = np.flatnonzero(until >= tests.shortest)
    if not len(suffixes):
        return nothing
    records = _records(text, suffixes, tests.window)
    order = np.argsort(records, kind="stable")
    records, suffixes = records[order], suffixes[order]
    low, high = np.searchsorted(records, tests.low), np.searchsorted(records, tests.high, "right")
    window, index = _expanded(low, high)
    if not len(window):
        return nothing
    place, need = suffixes[index], tests.need[window]
    row = np.searchsorted(words.bounds[1:] + np.arange(rows), place, "left")
    first = place - row - words.bounds[row]

    # A text that repeats a window names its items once.
    named = np.unique(row * len(tests.low) + window)
    of_row, of_window = np.divmod(named, len(tests.low))
    which, owner = _expanded(tests.owners[of_window], tests.owners[of_window + 1])
    pairs = np.unique(of_row[which] * tests.count + tests.owner[owner])
    pairs = np.stack(np.divmod(pairs, tests.count), 1)

    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, row, need)
    # Every match lies within words that windows cover, and in an item found.
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + need, -1)
    hit = np.cumsum(cover[:-1]) > 0
    kept = hit | np.append(False, hit[:-1])
    found = np.zeros(tests.count, bool)
    found[pairs[:, 1]] = True
    runs = _longest_common(np.where(hit, text, 0)[kept], tests.text[found[tests.item_of_word]])
    row_of = np.repeat(np.arange(rows), np.diff(words.bounds) + 1)[kept]
    whole = runs >= tests.window
    np.maximum.at(longest, row_of[whole], runs[whole])
    return np.stack((row, first, first + need), 1), pairs, longest


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indexes of the ranges ``low`` to ``high``, each with the number of its range."""
    count = high - low
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)


def _longest_common(text: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each place in ``text``, how many words from there on also stand somewhere in ``items``; zeros match nothing.

    One suffix array holds both, built by doubling: ``ranks[k]`` orders suffixes by their
    first 2^k words.  The longest match of a suffix is with the item suffix next before or after it.
    """
    both = np.concatenate((text, items, [0]))
    ends = np.flatnonzero(both == 0)
    both[ends] = both.max() + 1 + np.arange(len(ends))
    ranks = [np.unique(both, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() + 1 < len(both):
        width = 1 << (len(ranks) - 1)
        then = np.zeros(len(both), np.int64)
        then[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(len(both) + 1) + then, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    from_items = order >= len(text)
    at = np.arange(len(both))
    before = np.maximum.accumulate(np.where(from_items, at, -1))
    after = np.minimum.accumulate(np.where(from_items, at, len(both))[::-1])[::-1]
    longest = np.zeros(len(both), np.int64)
    for near in (before, after):
        has = ~from_items & (near >= 0) & (near < len(both))
        ours, theirs = order[has], order[near[has]]
        length = np.zeros(len(ours), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            length += (ranks[k][ours + length] == ranks[k][theirs + length]).astype(np.int64) << k
        longest[ours] = np.maximum(longest[ours], length)
    return longest[:len(text)]


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged
