"""Exact top-k lexical search by two trees, one over the queries and one over the documents.

A node holds the largest value that its members have for each term, so the product of two
nodes is a bound on all scores between them.  Where it lies below the weakest of the best
scores found so far for the node's queries, the whole batch of pairs is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pitwall.llm.storage import stored
from pitwall.llm.words import LETTERS_DIGITS, slices, split_words

#: Items searched at once, and their text in bytes; more items take further passes over the documents.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 19
#: Members of a tree's node, and numbers in the table of a batch of documents.
WIDTH, CELLS = 8, 1 << 22


class Corpus(NamedTuple):
    """Documents with terms, and all terms in them."""

    documents: int
    terms: int


def ranked_documents(documents: DataFrame, items: DataFrame, *, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` of the ``k`` best documents for every row of ``items(item_id, text)``.

    ``documents`` has a whole number ``doc_id`` and ``text``.  Terms are runs of letters and
    digits, and of any character beyond ASCII; only A-Z are lower-cased.  A term weighs more
    the fewer documents hold it; its share of a score grows with its occurrences, less so in
    long documents (see ``term_weight`` and ``term_shares``).  A term that an item repeats
    counts each time.  Documents that score 0 are not listed; equal scores are ranked by
    ``doc_id``.

    Null and empty texts have no terms, so such items find nothing.  Repeated rows of either
    table are ranked each; documents without an id count in the statistics but are not listed.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [_search_block(texts, block, k) for block in _blocks(items)]
    kind = items.schema["item_id"].dataType.simpleString()
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found).select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of the ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_shares(times: np.ndarray, sizes: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What ``times`` occurrences of a term give, before its weight, in documents of ``sizes`` terms; in whole numbers."""
    longer = 75 + 25 * sizes * corpus.documents // max(1, corpus.terms)
    return 1_000_000_000 * times // np.maximum(1, 1000 * times + 12 * longer)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The items with text in lists of bounded size, one at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("text is not null")
    for item_id, text in rows.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _search_block(texts: DataFrame, block: list[tuple[str | None, str]], k: int) -> DataFrame:
    """The best documents for the items of a block."""
    words = split_words(pa.array([text for _, text in block], pa.string()), LETTERS_DIGITS)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    queries = np.zeros((len(block), len(vocabulary)), np.int64)
    np.add.at(queries, (np.repeat(np.arange(len(block)), np.diff(words.bounds)), terms), 1)

    kind = "doc_id long, size long, terms array<int>, times array<int>"
    counts = stored(texts.mapInArrow(partial(_term_counts, vocabulary=vocabulary), kind), "term-counts")
    corpus = Corpus(*counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first())
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row a term of the block
    queries *= np.array([term_weight(corpus.documents, holding.get(t, 0)) for t in range(len(vocabulary))], np.int64)

    search = partial(_search, queries=queries, corpus=corpus, k=k)
    best = counts.filter("doc_id is not null and size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    ids = texts.sparkSession.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "item int, item_id string")
    return best.filter(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has each of the vocabulary's."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), LETTERS_DIGITS)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
        known = np.flatnonzero(vocabulary[at] == words.hashes) if len(vocabulary) else at[:0]
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))[known]
        pairs, times = np.unique(row * len(vocabulary) + at[known], return_counts=True)
        row, terms = np.divmod(pairs, max(1, len(vocabulary)))
        bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (terms, times)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds)), *lists], ["doc_id", "size", "terms", "times"])


def _tree(rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of the rows in a tree's leaves, and the largest values by node: first of single rows, last of few nodes."""
    # Rows that get most from the same term lie together.
    order = np.lexsort((-rows.max(axis=1), rows.argmax(axis=1)))
    levels = [rows[order]]
    while len(levels[-1]) > WIDTH:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), WIDTH)))
    return order, levels


def _search(batches: Iterator[pa.RecordBatch], queries: np.ndarray, corpus: Corpus, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every query."""
    if not queries.any():
        return
    # Products of whole numbers are exact in floating point up to 2**53, and much faster.
    exact = np.float64 if queries.sum(axis=1).max(initial=0) * 1_000_000 < 1 << 53 else np.int64
    order, levels = _tree(queries.astype(exact))
    scores, ids = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), np.iinfo(np.int64).max)
    for batch in batches:
        size = max(1, CELLS // max(1, queries.shape[1]))
        for at in range(0, batch.num_rows, size):
            some = batch.slice(at, size)
            doc_ids = some.column("doc_id").to_numpy()
            leaves, nodes = _tree(_shares(some, queries.shape[1], corpus).astype(exact))
            for query, documents, found in _pairs(levels, nodes, scores[order]):
                _keep_best(scores, ids, order[query], found, doc_ids[leaves[documents]], k)
    item, place = np.nonzero(scores)
    yield pa.RecordBatch.from_arrays(
        [pa.array(item.astype(np.int32)), pa.array(ids[item, place]), pa.array(scores[item, place])], ["item", "doc_id", "score"]
    )


def _shares(batch: pa.RecordBatch, terms: int, corpus: Corpus) -> np.ndarray:
    """A row for each document with what it gives for each term."""
    lists = batch.column("terms")
    row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
    times = batch.column("times").flatten().to_numpy().astype(np.int64)
    table = np.zeros((batch.num_rows, terms), np.int64)
    table[row, lists.flatten().to_numpy()] = term_shares(times, batch.column("size").to_numpy()[row], corpus)
    return table


def _pairs(levels: list[np.ndarray], nodes: list[np.ndarray], scores: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query, documents, scores)`` for the pairs that no bound rules out, from the trees' tops down."""
    weakest = [scores[:, -1]]
    for _ in levels[1:]:
        weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), WIDTH)))
    q, d = len(levels) - 1, len(nodes) - 1
    alive = np.ones((len(levels[q]), len(nodes[d])), bool)
    while True:
        rows = np.flatnonzero(alive.any(axis=1))
        if q == 0 and d == 0:
            break
        columns = np.flatnonzero(alive.any(axis=0))
        # A document that equals the weakest score may still have the smaller id.
        bound = levels[q][rows] @ nodes[d][columns].T
        kept = np.zeros_like(alive)
        kept[np.ix_(rows, columns)] = (bound > 0) & (bound >= weakest[q][rows, None])
        alive &= kept
        if q > 0:
            q -= 1
            alive = np.repeat(alive, WIDTH, axis=0)[:len(levels[q])]
        if d > 0:
            d -= 1
            alive = np.repeat(alive, WIDTH, axis=1)[:, :len(nodes[d])]
    for first in range(0, len(alive), WIDTH):
        group = slice(first, first + WIDTH)
        documents = np.flatnonzero(alive[group].any(axis=0))
        if len(documents):
            found = levels[0][group] @ nodes[0][documents].T
            for query, values in enumerate(found, first):
                good = (values > 0) & (values >= weakest[0][query])
                if good.any():
                    yield query, documents[good], values[good].astype(np.int64)


def _keep_best(scores: np.ndarray, ids: np.ndarray, query: int, found: np.ndarray, doc_ids: np.ndarray, k: int) -> None:
    found, doc_ids = np.concatenate((scores[query], found)), np.concatenate((ids[query], doc_ids))
    best = np.lexsort((doc_ids, -found))[:k]
    scores[query], ids[query] = found[best], doc_ids[best]
