"""Language identification by error-correcting output codes.

Every language has a codeword.  For each bit of it a binary classifier over character
n-grams says which half of the languages a text looks like, and the codeword that is
nearest to all answers wins.  One wrong bit does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.words import slices, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 15
#: How many times the usual loss a text may have and still count as one in a known language.
MARGIN = 1.5
#: Evidence that a bit is taken to need at least; languages that the classifiers can't tell apart give less.
LEAST_TRUST = 0.05

#: Letters as they are, in lower case for A-Z; all else is one kind of space.
_LETTER = np.array([b | 0x20 if chr(b).isalpha() and b < 0x80 else b if b >= 0x80 else 0x20 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: +1 or -1 by language and bit; ``weights``: evidence by n-gram and bit; ``trust``: expected margin by language and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def train_languages(documents: DataFrame) -> LanguageModel:
    """Learn from all of ``documents(text, lang)``; rows without text or language are left out."""
    counts = _labelled(documents).mapInArrow(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket")
    found = counts.agg(F.sum("n").alias("n")).collect()  # at most BUCKETS for each language, and one for its name
    languages = sorted({lang for lang, _, _ in found})
    if not languages:
        return LanguageModel([], *(np.zeros((0, 0)) for _ in range(3)))
    table = np.zeros((len(languages), BUCKETS))
    for lang, bucket, n in found:
        table[languages.index(lang), bucket] += n
    # Languages weigh the same before they are smoothed, else the amounts of their texts would tell them apart.
    table *= table.sum() / len(languages) / np.maximum(1, table.sum(axis=1, keepdims=True))
    table += 0.5
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.log(((codes > 0).T @ table) / (codes > 0).sum(axis=0)[:, None]) - np.log(
        ((codes < 0).T @ table) / (codes < 0).sum(axis=0)[:, None]
    )
    return LanguageModel(languages, codes, np.ascontiguousarray(weights.T, np.float32), np.abs(table @ weights.T))


def _labelled(documents: DataFrame) -> DataFrame:
    labelled = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    return labelled.filter("lang is not null and text is not null")


def usual_losses(documents: DataFrame, model: LanguageModel) -> dict[int, float]:
    """The loss that 99 % of all labelled texts of a size stay below, by the binary logarithm of their bytes.

    Short texts tell less, so a size is never given less than a longer one, and a size
    without labelled texts is given as much as the next shorter one that has some.
    """
    sized = _labelled(documents).withColumn("size", _size("text"))
    found = identify_languages(sized, model, carry=["size"]).filter("loss is not null")
    usual, most = {}, 0.0
    for size, loss in sorted(found.groupBy("document.size").agg(F.percentile_approx("loss", 0.99, 10000)).collect(), reverse=True):
        usual[size] = most = max(most, loss)
    for size in range(min(usual, default=0), max(usual, default=0)):
        usual.setdefault(size + 1, usual[size])
    return usual


def _size(text: str):
    return F.floor(F.log2(F.octet_length(F.col(text).cast("string")))).cast("int")


def codewords(languages: int) -> np.ndarray:
    """Codewords of +1 and -1: all ways to part up to five languages in two, else the best of some random codes."""
    if languages <= 5:
        ways = range(1, 1 << max(0, languages - 1))
        return np.array([[1 if way >> k & 1 else -1 for way in ways] for k in range(languages)]).reshape(languages, -1)
    rng = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(languages)))

    def apart(code: np.ndarray) -> int:
        near = code @ code.T - 2 * bits * np.eye(languages, dtype=int)
        return -int(near.max()) if (np.abs(code.sum(axis=0)) < languages).all() else -bits

    return max((rng.choice([-1, 1], (languages, bits)) for _ in range(50)), key=apart)


def identify_languages(documents: DataFrame, model: LanguageModel, *, carry: list[str] | None = None) -> DataFrame:
    """``document``, ``lang_pred``, ``score``, ``ambiguous`` and ``loss`` for every row of ``documents``.

    ``document`` is a struct of the columns named in ``carry`` (by default all).  Only
    ``text`` is looked at, all of it.  ``score`` (0 to 1) says how far the best codeword
    is ahead; ``ambiguous`` marks texts whose two nearest codewords are about as near.
    ``loss`` says how far the text is from the best codeword.  A text that is null or has
    no letter gets ``und``, 0 and no loss; every text gets ``und`` and 0 if the model knows
    no language.
    """
    columns = documents.columns if carry is None else carry
    kind = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in documents.schema if f.name in columns)
    rows = documents.select(F.struct(*columns).alias("document"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        partial(_identify, model=model), f"document struct<{kind}>, lang_pred string, score double, ambiguous boolean, loss double"
    )


def with_known_language(documents: DataFrame, model: LanguageModel, usual: dict[int, float]) -> DataFrame:
    """The documents in a language of the model, with their columns as they were.

    Texts without letters go, and those whose loss is more than ``MARGIN`` times the
    ``usual`` one of their size.  Texts shorter than all in ``usual`` stay, as do all with
    letters if the model knows no language.
    """
    found = identify_languages(documents, model).filter("loss is not null")
    if model.languages and usual:
        limits = F.create_map(*(F.lit(x) for size, loss in usual.items() for x in (size, MARGIN * loss)))
        size = F.least(_size("document.text"), F.lit(max(usual)))
        found = found.filter(F.col("loss") <= F.coalesce(limits[size], F.lit(float("inf"))))
    return found.select("document.*")


def is_held_out(doc_id, parts: int, part: int):
    """Whether the CRC-32 of the id's text has the remainder ``part``; a row without an id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(True))


def language_report(documents: DataFrame) -> DataFrame:
    """Predict every document's language by a model that a third of them had no part in (``held_out``)."""
    held_out = is_held_out("doc_id", 3, 1)
    model = train_languages(documents.filter(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), model, carry=["doc_id"])
    return found.select("document.doc_id", "lang_pred", "score", "ambiguous").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes from each byte on, with two spaces after each text, and where each text's begin."""
    data, rows = text_bytes(texts)
    codes = _LETTER[np.insert(data, np.repeat(rows[1:], 2), 0x20)]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    mixed = mixed[np.arange(len(data)) + 2 * np.repeat(np.arange(len(rows) - 1), np.diff(rows))]
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64), rows


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text", 1 << 20):
        buckets, rows = _ngrams(batch.column("text"))
        for lang, a, b in zip(batch.column("lang").to_pylist(), rows[:-1], rows[1:], strict=True):
            totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            np.add.at(totals[lang], buckets[a:b], 1)
    for lang, total in totals.items():
        # A language that has only empty texts is named all the same.
        found = np.union1d(np.flatnonzero(total), 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(total[found])], ["lang", "bucket", "n"]
        )


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    ascii_letter = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
    for batch in slices(batches, "text", 1 << 20):
        texts = batch.column("text")
        data, rows = text_bytes(texts)
        size = np.diff(rows)
        full = np.flatnonzero(size)
        lettered = np.zeros(len(size), bool)
        if len(full):
            lettered[full] = np.logical_or.reduceat(ascii_letter[data], rows[:-1][full])
        for k in full[~lettered[full]]:
            lettered[k] = any(map(str.isalpha, texts[int(k)].as_py()))
        best, score, close = np.full(len(size), len(model.languages)), np.zeros(len(size)), np.zeros(len(size), bool)
        loss = np.zeros(len(size))
        if len(full) and model.languages:
            buckets, _ = _ngrams(texts)
            losses = _losses(np.add.reduceat(model.weights[buckets], rows[:-1][full], axis=0) / size[full, None], model)
            ranked = np.sort(losses, axis=1)
            best[full], loss[full] = losses.argmin(axis=1), ranked[:, 0]
            score[full] = 1 - ranked[:, 0] / ranked[:, 1] if len(model.languages) > 1 else 1.0
            close[full] = score[full] < 0.05
        best[~lettered], score[~lettered], close[~lettered] = len(model.languages), 0, False
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(names[best], pa.string()), pa.array(score), pa.array(close), pa.array(loss, mask=~lettered)],
            ["document", "lang_pred", "score", "ambiguous", "loss"],
        )


def _losses(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How far each text is from each codeword: exponential losses, weighted by how well a bit tells the language."""
    if not model.codes.size:
        return np.zeros((len(margins), len(model.languages)))
    trust = np.maximum(model.trust, LEAST_TRUST)
    scaled = np.clip(2 * margins / trust.mean(axis=0), -30, 30)
    trust = trust / trust.sum(axis=1, keepdims=True)
    return np.stack([np.exp(-scaled * code) @ weight for code, weight in zip(model.codes, trust, strict=True)], axis=1)
