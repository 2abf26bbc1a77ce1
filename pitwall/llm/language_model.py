"""A hierarchical Pitman-Yor language model over words.

Every restaurant seats the tokens of one context at tables; each table serves one word,
drawn from the parent restaurant.  Here every word is the context of the word after it, and
the end of a text that of the next text's first word.  All contexts share one parent, the
restaurant of all words, which spells new words letter by letter through restaurants of
letter contexts.

The seating is sampled by Gibbs sweeps, and predictions are averages over several of them.
Words and word pairs are Spark tables that grow with the text.

As each token is the context of just one other, a text's probability splits into a factor
for each word (its own probability, and how far the words after it are left to the parent)
and one for each pair of words that the training texts hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.language_id import is_held_out
from pitwall.llm.storage import shuffle_files_dropped, stored
from pitwall.llm.words import NON_SPACE, mix, range_hashes, slices, split_words

#: Words and pairs that make up at least one in so many tokens are looked up in the tasks, all others by joins.
FREQUENT = 1 << 20
#: Pairs are joined in so many shares, one after the other, so that few shuffle files exist at a time.
SHARES = 4
#: Hashed letter contexts.
SPELLINGS = 1 << 14
#: Discounts and strengths of the word and the letter restaurants.
WORDS, LETTERS = (0.7, 10.0), (0.5, 2.0)
BURN_IN, SAMPLES = 2, 4

#: The end of a text, a token like any other; no word holds a line end.
_END = np.frombuffer(b"\n", np.uint8)
_END_HASH = range_hashes(_END, np.array([1]))[0]


@dataclass(frozen=True)
class WordModel:
    """What a task needs to score texts: frequent ``words`` and ``pairs`` (sorted hashes) with their log10 factors.

    ``spelling`` has log10 probabilities of a letter after a hashed context, and ``fresh`` is
    the log10 probability that a word is spelled anew.
    """

    words: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray
    spelling: np.ndarray
    tokens: int
    types: int
    fresh: float


def seat(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray, room: np.ndarray, discount: float, strength: float, rng) -> np.ndarray:
    """Seat the ``customers`` of every dish anew and return its number of tables.

    ``parent`` is the dish's probability in the parent restaurant; ``room`` is the number
    of tables in its restaurant, of which ``tables`` are the dish's own so far.  The first customer opens a
    table; each later one joins a table or opens one as the Chinese restaurant process
    says.  Of a dish with many customers, a thirtieth of those seated come in at a time.
    """
    found = np.minimum(customers, 1).astype(float)
    open_ = np.flatnonzero(customers > 1)
    seated = 1
    while len(open_):
        group = np.minimum(max(1, seated // 30), customers[open_] - seated).astype(np.int64)
        new = (strength + discount * (room[open_] - tables[open_] + found[open_])) * parent[open_]
        old = seated - discount * found[open_]
        found[open_] += rng.binomial(group, new / (new + old))
        seated += max(1, seated // 30)
        open_ = open_[customers[open_] > seated]
    return found


def restaurants(counts: np.ndarray, base: np.ndarray, discount: float, strength: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Average predictions of restaurants (rows of ``counts``) that share one parent, and of the parent over ``base``."""
    rng = np.random.default_rng(seed)
    row, dish = np.nonzero(counts)
    customers = counts[row, dish]
    seats = counts.sum(axis=1)
    tables, parent_tables = np.ones(len(row)), np.zeros(len(base))
    total, total_parent, parent = np.zeros(counts.shape, np.float32), np.zeros(len(base)), base
    for sweep in range(BURN_IN + SAMPLES):
        room = np.bincount(row, tables, len(counts))
        tables = seat(customers, tables, parent[dish], room[row], discount, strength, rng)
        sent = np.bincount(dish, tables, len(base))
        parent_room = np.full(len(base), parent_tables.sum())
        parent_tables = seat(sent, parent_tables, base, parent_room, discount, strength, rng)
        opened = parent_tables.sum()
        parent = (sent - discount * parent_tables + (strength + discount * opened) * base) / (sent.sum() + strength)
        if sweep >= BURN_IN:
            share = (strength + discount * np.bincount(row, tables, len(counts))) / (seats + strength) / SAMPLES
            for of, weight in zip(total, share, strict=True):
                of += weight * parent
            total[row, dish] += (customers - discount * tables) / (seats[row] + strength) / SAMPLES
            total_parent += parent / SAMPLES
    return total, total_parent


def train_words(documents: DataFrame, frequent: int = FREQUENT) -> tuple[WordModel, DataFrame, DataFrame]:
    """Learn from all words of ``documents(text)``; null counts as empty.

    Returns the model and the tables ``(word, count, score)`` and ``(pair, score)`` of all
    words and pairs that make up less than one in ``frequent`` tokens.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    cells = words.mapInArrow(_letter_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    letters = np.zeros(SPELLINGS * 256, np.int32)  # at most one row of the table above for each of these
    letters[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    spelling = np.log10(restaurants(letters.reshape(SPELLINGS, 256), np.full(256, 1 / 256), *LETTERS, seed=2)[0])
    spelled = stored(words.mapInArrow(partial(_spelled, spelling=spelling), "word long, count long, base double"), "spelled")

    pairs = texts.mapInArrow(_pair_counts, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
    pairs = stored(pairs, "pairs")
    # One table for each pair to begin with; only pairs that occur again can have more.
    known, _ = _word_restaurant(spelled, pairs.withColumn("tables", F.lit(1.0)), types)
    again = _with_words(pairs.filter("n > 1"), known).select("before", "word", F.col("n").alias("customers"), F.col("chance").alias("parent"), "room")
    again = again.mapInArrow(_seated, "before long, word long, customers long, parent double, room double, tables double")
    again = again.select("before", "word", F.col("customers").alias("n"), "tables")
    pairs = pairs.filter("n = 1").withColumn("tables", F.lit(1.0)).unionByName(stored(again, "seated-pairs"))
    known, fresh = _word_restaurant(spelled, pairs, types)

    discount, strength = WORDS
    left = (F.col("room") * discount + strength) / (F.col("count") + strength)
    known = known.select("word", "count", F.log10(F.col("chance") * left).alias("score"), "chance", "room")
    gain = (F.col("n") - F.col("tables") * discount) / ((F.col("room") * discount + strength) * F.col("chance"))
    gain = F.log10(gain + 1).cast("float").alias("score")
    pairs = _by_share(
        lambda share: _with_words(pairs.filter(share(F.col("before").bitwiseXOR(F.col("word")))), known)
        .select("before", "word", "n", gain)
        .mapInArrow(_pair_keys, "pair long, n long, score float"),
        "pair-scores",
    )

    top = known.filter(F.col("count") * frequent >= tokens).select("word", "count", "score").toArrow()  # at most ``frequent``
    top_pairs = pairs.filter(F.col("n") * frequent >= tokens).select("pair", "score").toArrow()  # at most ``frequent``
    hashes, keys = top["word"].to_numpy().view(np.uint64), top_pairs["pair"].to_numpy().view(np.uint64)
    order, pair_order = np.argsort(hashes), np.argsort(keys)
    model = WordModel(
        hashes[order],
        top["count"].to_numpy()[order],
        top["score"].to_numpy()[order],
        keys[pair_order],
        top_pairs["score"].to_numpy()[pair_order],
        spelling,
        int(tokens),
        int(types),
        fresh,
    )
    rare = known.filter(F.col("count") * frequent < tokens).select("word", "count", "score")
    return model, rare, pairs.filter(F.col("n") * frequent < tokens).select("pair", "score")


def score_texts(documents: DataFrame, model: WordModel, rare: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``documents(doc_id, text)``.

    Scores are log10 probabilities of the whole text with its end; ``base_score`` is that
    of word frequencies with 0.1 added to each.  ``n_known`` counts tokens that occur in
    the training texts.  Null counts as empty; repeated rows are scored each.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(
        partial(_score, model=model),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: long, fresh: float>>, pairs array<long>",
    )
    # Rows are numbered after they are written, so that the numbers stay the same.
    rows = stored(rows, "scored").withColumn("row", F.monotonically_increasing_id())
    found = rows.select("row", F.inline("rare")).join(rare, "word", "left")
    base = F.log10((F.coalesce("count", F.lit(0)) + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
    found = found.groupBy("row").agg(
        F.count("count").alias("known"), F.sum(base).alias("base"), F.sum(F.coalesce("score", F.col("fresh").cast("double"))).alias("more")
    )
    others = rows.select("row", F.explode("pairs").alias("pair"))
    linked = _by_share(
        lambda share: others.filter(share("pair")).join(pairs.filter(share("pair")), "pair").groupBy("row").agg(F.sum("score").alias("linked")),
        "linked",
    )
    linked = linked.groupBy("row").agg(F.sum("linked").alias("linked"))
    return rows.join(found, "row", "left").join(linked, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0)) + F.coalesce("linked", F.lit(0.0))).alias("score"),
    )


def score_report(documents: DataFrame) -> DataFrame:
    """Score all documents by a model that a tenth of them had no part in (``held_out``)."""
    held_out = is_held_out("doc_id", 10, 0)
    with shuffle_files_dropped(documents.sparkSession):
        model, rare, pairs = train_words(documents.filter(~held_out))
    return score_texts(documents, model, rare, pairs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, object]:
    """Hashes of all words with an end after each text, where each text's begin, and the words."""
    words = split_words(texts, NON_SPACE)
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.bounds + np.arange(len(words.bounds)), words


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = 0
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), NON_SPACE)
        ends += batch.num_rows
        _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        starts, sizes = words.starts[first], (words.ends - words.starts)[first]
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        letters = words.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        found = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        yield pa.RecordBatch.from_arrays([found, pa.array(counts)], ["word", "n"])
    if ends:
        yield pa.RecordBatch.from_arrays([pa.array([b"\n"]), pa.array([ends])], ["word", "n"])


def _places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``words``, or their number if it is not there."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, len(words))


def _pairs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each token; before a text's first it is the end of a text."""
    before = np.roll(hashes, 1)
    before[bounds[:-1]] = _END_HASH
    return before


def _keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before) + words)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, bounds, _ = _tokens(batch.column("text"))
        before = _pairs(hashes, bounds)
        _, first, counts = np.unique(_keys(before, hashes), return_index=True, return_counts=True)
        found = [pa.array(column[first].view(np.int64)) for column in (before, hashes)]
        yield pa.RecordBatch.from_arrays([*found, pa.array(counts)], ["before", "word", "n"])


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, words = (batch.column(name).to_numpy().view(np.uint64) for name in ("before", "word"))
        yield pa.RecordBatch.from_arrays([pa.array(_keys(before, words).view(np.int64)), batch.column("n"), batch.column("score")], ["pair", "n", "score"])


def _cells(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table cell of each letter after the three before it, with an end after each word, and where words begin."""
    begins = np.cumsum(sizes) - sizes
    text = np.insert(letters, begins + sizes, 10).astype(np.uint64)
    begins = begins + np.arange(len(sizes))
    place = np.arange(len(text)) - np.repeat(begins, sizes + 1)
    context = np.zeros(len(text), np.uint64)
    for back in (3, 2, 1):
        context = context * np.uint64(257) + np.where(place >= back, np.roll(text, back) + np.uint64(1), np.uint64(0))
    return (mix(context) % np.uint64(SPELLINGS) * np.uint64(256) + text).astype(np.int64), begins


def _word_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets).astype(np.int64)


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SPELLINGS * 256, np.int64)
    for batch in batches:
        if batch.num_rows:
            cells, _ = _cells(*_word_bytes(batch.column("word")))
            total += np.bincount(cells, minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["cell", "n"])


def _spelled(batches: Iterator[pa.RecordBatch], spelling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The probability of each word's letters."""
    for batch in batches:
        if batch.num_rows:
            letters, sizes = _word_bytes(batch.column("word"))
            cells, begins = _cells(letters, sizes)
            base = 10 ** np.add.reduceat(spelling.ravel()[cells].astype(float), begins)
            hashes = range_hashes(letters, sizes).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("n"), pa.array(base)], ["word", "count", "base"])


def _seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the average number of ``tables`` of each row's ``customers``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        customers, parent, room = (batch.column(name).to_numpy() for name in ("customers", "parent", "room"))
        rng = np.random.default_rng([7, int(batch.column("word")[0].as_py()) & (1 << 63) - 1])
        tables, total = np.ones(len(customers)), np.zeros(len(customers))
        for sweep in range(BURN_IN + SAMPLES):
            tables = seat(customers, tables, parent, np.maximum(room, tables), *WORDS, rng)
            if sweep >= BURN_IN:
                total += tables / SAMPLES
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*batch.schema.names, "tables"])


def _by_share(build: Callable[[Callable], DataFrame], name: str) -> DataFrame:
    """All rows of ``build(share)``, where ``share`` turns a column of hashes into a filter for each share in turn."""
    parts = []
    for k in range(SHARES):
        part = build(lambda column, k=k: F.pmod(column, F.lit(SHARES)) == k)
        with shuffle_files_dropped(part.sparkSession):
            parts.append(stored(part, name))
    return reduce(DataFrame.unionByName, parts)


def _word_restaurant(spelled: DataFrame, pairs: DataFrame, types: int) -> tuple[DataFrame, float]:
    """The parent of all contexts, whose customers are the tables of ``pairs(before, word, tables)``.

    Returns ``(word, count, room, chance)``, with the number of tables in the word's own
    restaurant and its probability in the parent, and the log10 probability of a new word.
    """
    sent = pairs.groupBy("word").agg(F.round(F.sum("tables")).cast("long").alias("customers"))
    room = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("tables").alias("own"))
    found = spelled.join(sent, "word").join(room, "word")
    found = found.select("word", "count", "own", "customers", F.col("base").alias("parent"), F.lit(float(types)).alias("room"))
    kind = "word long, count long, own double, customers long, parent double, room double, tables double"
    found = stored(found.mapInArrow(_seated, kind), "word-restaurant")
    customers, tables = found.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
    discount, strength = WORDS
    anew = (strength + discount * tables) / (customers + strength)
    chance = (F.col("customers") - F.col("tables") * discount) / (customers + strength) + F.col("parent") * anew
    return found.select("word", "count", F.col("own").alias("room"), chance.alias("chance")), float(np.log10(anew))


def _with_words(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Add the ``chance`` of each pair's word and the ``room`` of the word before it."""
    before = known.select(F.col("word").alias("before"), "room")
    return pairs.join(known.select("word", "chance"), "word").join(before, "before")


def _score(batches: Iterator[pa.RecordBatch], model: WordModel) -> Iterator[pa.RecordBatch]:
    size = len(model.words)
    base = np.append(np.log10((model.counts + 0.1) / (model.tokens + 0.1 * (model.types + 1))), 0)
    word_scores, pair_scores = np.append(model.scores, 0), np.append(model.pair_scores, 0)
    for batch in slices(batches, "text"):
        hashes, bounds, words = _tokens(batch.column("text"))
        places = _places(hashes, model.words)
        known = places < size
        keys = _keys(_pairs(hashes, bounds), hashes)
        pairs = _places(keys, model.pairs)
        scores = word_scores[places] + pair_scores[pairs]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        # Words without a row: their place in the text, and their probability if they are new.
        rare = np.flatnonzero(~known)
        text = np.searchsorted(bounds, rare, "right") - 1
        ends = hashes[rare] == _END_HASH
        at = np.minimum(rare - text, max(0, len(words.starts) - 1))
        starts = np.where(ends, 0, words.starts[at] if len(words.starts) else 0)
        sizes = np.where(ends, 1, (words.ends - words.starts)[at] if len(words.starts) else 1)
        first = np.cumsum(sizes) - sizes
        data = words.data if len(words.data) else _END
        letters = data[np.arange(sizes.sum()) + np.repeat(starts - first, sizes)]
        letters[first[ends]] = 10
        fresh = np.zeros(0)
        if len(rare):
            cells, begins = _cells(letters, sizes)
            fresh = np.add.reduceat(model.spelling.ravel()[cells].astype(float), begins) + model.fresh
        offsets = np.searchsorted(rare, bounds).astype(np.int32)
        unknown = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(fresh.astype(np.float32))], ["word", "fresh"])
        others = np.flatnonzero(pairs == len(model.pairs))
        total = partial(np.bincount, row, minlength=len(bounds) - 1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.array(total(known).astype(np.int64)),
                pa.array(total(base[places])),
                pa.array(total(scores)),
                pa.ListArray.from_arrays(pa.array(offsets), unknown),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(others, bounds).astype(np.int32)), pa.array(keys[others].view(np.int64))),
            ],
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "pairs"],
        )
