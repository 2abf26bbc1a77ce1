"""Toxic texts, found by averaged subword embeddings and a linear softmax.

A word is the average of vectors for its character n-grams, a passage the average of its
words, and a linear layer with a softmax says how likely the passage is toxic.  Vectors and
layer are trained together.  A misspelt word that no training text holds still shares most
n-grams with the word that it stands for.  A document is as toxic as its worst passage, so
that a few words are not lost in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.language_id import is_held_out
from pitwall.llm.storage import stored
from pitwall.llm.words import LETTERS_DIGITS, Words, mix, runs, slices, split_words

#: Subword vectors, by a hash of the n-gram, and their length; sizes of the n-grams in bytes, with a mark at both ends of a word.
BUCKETS, DIMENSIONS, SIZES = 1 << 20, 8, (3, 4, 5, 6)
#: Training texts that must hold an n-gram for it to get a vector; what fewer hold tells texts apart, not what they say.
LEAST = 6
#: Words of a passage.
PASSAGE = 3
STEPS, RATE, LAYER_RATE, MOMENTUM = 50, 1000.0, 0.1, 0.9


class ToxicityModel(NamedTuple):
    """What the averaged vectors and the linear layer give for each subword, and the layer's offset."""

    evidence: np.ndarray
    offset: float


def train_toxicity(documents: DataFrame, labels: DataFrame, *, per_label: int = 1000, max_bytes: int = 6 << 20) -> ToxicityModel:
    """Learn from ``documents(doc_id, text)`` with a row in ``labels(doc_id, toxic)``.

    About ``per_label`` texts of either label are used, drawn by a hash of the id, and of
    these as many as hold ``max_bytes``; of a label with fewer, all.  Rows with a null id, text
    or label are left out.  Without texts of both labels every text scores their common
    label, or 0 if there are none.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    # Only ids are shuffled to find the labelled texts; the few that are drawn are then read by id.
    drawn = texts.select("doc_id", F.xxhash64("doc_id").alias("draw"), F.octet_length("text").alias("size"))
    drawn = stored(drawn.join(known, "doc_id"), "labelled")
    sizes = {r["toxic"]: (r["n"], r["bytes"]) for r in drawn.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 9.0 if True in sizes else -9.0)
    shares = {label: min(1.0, per_label / n, max_bytes / 2 / max(1, size)) for label, (n, size) in sizes.items()}
    share = F.when(F.col("toxic"), shares[True]).otherwise(shares[False])
    drawn = drawn.filter(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "toxic").distinct()
    sample = texts.join(F.broadcast(drawn), "doc_id").select("toxic", "text").orderBy("text", "toxic").toArrow()
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(float))


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents(doc_id, text)``: how likely the text is toxic, from 0 to 1.

    The whole text is read, and nothing else.  Null texts and those without words score
    what the model gives a passage without evidence; repeated rows are scored each.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, model=model), f"doc_id {kind}, score double")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model that a fifth of them had no part in (``held_out``)."""
    held_out = is_held_out("doc_id", 5, 0)
    model = train_toxicity(documents.filter(~held_out), labels)
    found = toxicity_scores(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _subwords(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each subword of the words numbered ``which``, and where each word's begin."""
    sizes = (words.ends - words.starts)[which]
    first = np.cumsum(sizes + 2) - sizes - 2
    letters = np.full((sizes + 2).sum(), 0x20, np.int64)
    letters[_pick(first + 1, sizes)] = words.data[_pick(words.starts[which], sizes)]
    codes = mix(letters)
    word = np.repeat(np.arange(len(which)), sizes + 2)
    grams, owners = [], []
    for size in SIZES:
        # Words too short for this size have no such n-grams.
        at = np.flatnonzero(word[:max(0, len(word) - size + 1)] == word[size - 1:])
        grams.append((runs(codes, size)[at] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[at])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(grams)[order], np.searchsorted(owners[order], np.arange(len(which)))


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each passage, in words, and the text that it is from; a text without words has none.

    A passage begins at every word that has enough words after it; a shorter text is one passage.
    """
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, np.maximum(1, sizes - PASSAGE + 1), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    begin = bounds[:-1][text] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return begin, np.minimum(begin + PASSAGE, bounds[1:][text]), text


def _pick(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and sizes, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _average(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)))
    return (total[end] - total[begin]) / (end - begin).reshape(-1, *[1] * (values.ndim - 1))


def _fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train vectors and layer together; each step looks at the passage of every text that seems worst so far."""
    words = split_words(texts, LETTERS_DIGITS)
    _, first, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
    grams, starts = _subwords(words, first)
    sizes = np.diff(starts, append=len(grams))
    owner = np.repeat(np.arange(len(first)), sizes)
    texts_with = _texts_with(grams, starts, sizes, words.bounds, numbers)
    begin, end, text = _passages(words.bounds)
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    label = toxic[text[heads]]
    weight = np.where(label > 0, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    # Rare n-grams take longer steps, as few texts speak for them.
    rate = np.where(texts_with >= LEAST, RATE * len(label) / np.maximum(1, texts_with), 0)
    used = np.flatnonzero(rate)
    vectors, moves = np.zeros((len(used), DIMENSIONS)), np.zeros((len(used), DIMENSIONS))
    layer = np.random.default_rng(3).normal(0, (2 * DIMENSIONS) ** -0.5, (DIMENSIONS, 2))
    offset, evidence = np.zeros(2), np.zeros(BUCKETS)
    for _ in range(STEPS):
        # With two labels, only the difference of the layer's sides matters to the softmax.
        side = layer[:, 1] - layer[:, 0]
        evidence[used] = vectors @ side
        by_word = np.bincount(owner, evidence[grams], len(first)) / sizes
        looks = _average(by_word[numbers], begin, end)
        worst = np.lexsort((-looks, text))[heads]
        chance = 1 / (1 + np.exp(-np.clip(looks[worst] + offset[1] - offset[0], -30, 30)))
        error = (chance - label) * weight
        size = end[worst] - begin[worst]
        to_word = np.bincount(numbers[_pick(begin[worst], size)], np.repeat(error / size, size), len(first)) / sizes
        slope = np.bincount(grams, to_word[owner], BUCKETS)[used]
        to_side = vectors.T @ slope
        moves = MOMENTUM * moves - np.outer(rate[used] * slope, side)
        vectors += moves
        layer += LAYER_RATE * np.outer(to_side, [1, -1])
        offset += error.sum() * np.array([1, -1])
    evidence[used] = vectors @ (layer[:, 1] - layer[:, 0])
    return ToxicityModel(evidence.astype(np.float32), float(offset[1] - offset[0]))


def _texts_with(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How many texts hold each subword."""
    total = np.zeros(BUCKETS, np.int64)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.unique(numbers[a:b])
        total[np.unique(grams[_pick(starts[own], sizes[own])])] += 1
    return total


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), LETTERS_DIGITS)
        _, first, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
        grams, starts = _subwords(words, first)
        total = np.concatenate(([0.0], np.cumsum(model.evidence[grams], dtype=float)))
        ends = np.append(starts[1:], len(grams))
        by_word = (total[ends] - total[starts]) / (ends - starts)
        begin, end, text = _passages(words.bounds)
        logit = np.full(batch.num_rows, -np.inf)
        np.maximum.at(logit, text, _average(by_word[numbers], begin, end))
        logit = np.where(np.isfinite(logit), logit, 0.0) + model.offset
        score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
