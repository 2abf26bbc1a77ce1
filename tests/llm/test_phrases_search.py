"""Phrase mining, lexical search and toxicity on small rows made up for the tests.

The rows hold nulls, empty texts, repeated rows, ties, and extra columns whose names clash
with those of the results.
"""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pitwall.llm import collocations, lexical_search, toxicity

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, score double, n string, phrase string, size int, rank int"


def table(spark, rows):
    """Documents with columns named like those of the results."""
    return spark.createDataFrame([(i, text, lang, 1.5, "x", None, 3, None) for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["a", "b", "C", "dé", "ee", "f-g", "#", "h'i"]
    found = []
    for i in range(150):
        text = "".join(rng.choice(words[:2 + i % 7]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        found.append((i, text, ("x", "y", None)[i % 3]))
    return found + [(200, None, "x"), (201, "", "x"), (202, " \t.", "z"), (0, found[0][1], "x"), (203, "b " * 3000, "y")]


def brute_phrases(rows, longest):
    counts, around = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"][()] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    phrase = tuple(words[at:at + size])
                    counts[lang or "und"][phrase] += 1
                    around[lang or "und", "left"][phrase] += at > 0
                    around[lang or "und", "right"][phrase] += at + size < len(words)
    return counts, around


@pytest.mark.parametrize(("longest", "shard"), [(1, 1 << 22), (3, 1 << 22), (3, 300), (4, 500)])
def test_frequent_phrases_equal_brute_force(spark, monkeypatch, rows, longest, shard):
    """Also when the texts lie in many shards."""
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    counts, around = brute_phrases(rows, longest)
    want = {
        (lang, " ".join(p)): (len(p), n, around[lang, "left"][p], around[lang, "right"][p])
        for lang, of in counts.items() for p, n in of.items() if n >= 10 or not p
    }
    found = collocations.frequent_phrases(table(spark, rows).repartition(3), max_words=longest).collect()
    assert {(r["lang"], r["phrase"]): (r["words"], r["n"], r["left"], r["right"]) for r in found} == want


def brute_collocations(rows, top):
    counts, _ = brute_phrases(rows, 3)
    for lang, of in counts.items():
        found = []
        for p, a in of.items():
            if len(p) < 2 or a < 10:
                continue
            longer = [q for q, n in of.items() if len(q) > len(p) and n >= 10 and 100 * n >= 50 * a]
            if any(q[k:k + len(p)] == p for q in longer for k in range(len(q))):
                continue
            score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, of[()], -score


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, rows, top):
    found = collocations.collocations(table(spark, rows), top=top)
    assert sorted(tuple(r)[:8] for r in found.collect()) == sorted(brute_collocations(rows, top))


def test_collocation_scores_are_exact_for_large_counts(spark):
    counts = spark.createDataFrame([(3 * 10**13 + 7, 4 * 10**13 + 1, 5 * 10**13)], "a long, l long, r long")
    a, l, r = counts.first()
    assert counts.select(collocations._score()).first()[0] == 1_000_000 * a * a // (l * r)


def test_no_phrases_without_rows(spark):
    assert collocations.collocations(table(spark, [])).collect() == []


def brute_search(rows, items, k):
    docs = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))) for i, t, _ in rows]
    docs = [(i, terms) for i, terms in docs if terms]
    holding, total = Counter(t for _, terms in docs for t in terms), sum(sum(terms.values()) for _, terms in docs)
    for item_id, text in items:
        found = []
        for i, terms in docs:
            m = 75 + 25 * sum(terms.values()) * len(docs) // total
            words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * terms[t] // (1000 * terms[t] + 12 * m))
                for t in words if terms[t]
            )
            if score > 0 and i is not None:
                found.append((-score, i))
        yield from ((item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize(("cells", "block"), [(1 << 22, 512), (200, 2)])
def test_search_equals_brute_force(spark, monkeypatch, rows, cells, block):
    """Also in small batches, where bounds rule out most pairs, and with the items in many blocks."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = random.Random(3)
    names = [f"{a}{b}" for a in "klmnop" for b in "qrstuvwx"]
    documents = rows + [(300 + i, " ".join(rng.choice(names[:5 + i % 40]) for _ in range(i % 50)), "x") for i in range(400)] + [(None, "kq kr", "x")]
    items = [(1, "A b, b"), (2, None), (3, "..."), (4, "unseen"), (5, "kq KR ks; dé"), (6, " ".join(names)), (7, documents[-90][1]), (9, "ox")]
    given = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int")
    found = lexical_search.ranked_documents(table(spark, documents).repartition(3), given, k=20)
    assert found.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(documents, items, 20))


def test_search_without_documents_or_items(spark, rows):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.ranked_documents(table(spark, []), items).collect() == []
    assert lexical_search.ranked_documents(table(spark, rows), items.limit(0)).collect() == []


def test_misspelt_words_are_found_in_held_out_texts(spark):
    """The toxic words are made up; held-out texts hold them only with one letter doubled."""
    rng = random.Random(6)
    clean, bad = [f"{a}{b}{c}" for a in "bdkt" for b in "aeiou" for c in ("lin", "mor", "sat")], ["zwuxxig", "qorvuzz", "vyxxop"]

    def text(toxic, misspelt):
        words = [rng.choice(clean) for _ in range(rng.randrange(20, 400))]
        for _ in range(2 * toxic):
            word = rng.choice(bad)
            at = rng.randrange(1, len(word) - 1)
            words.insert(rng.randrange(len(words)), word[:at] + word[at] + word[at:] if misspelt else word)
        return " ".join(words)

    held_out = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    rows = [(i, text(i % 3 == 0, i in held_out), "en") for i in range(900)] + [(1000, None, "en"), (1001, "", None), (1001, "", None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 7.0) for i in range(900)] + [(1000, None, 0.0)], "doc_id long, toxic int, score double")
    found = toxicity.toxicity_report(table(spark, rows), labels).collect()
    assert len(found) == len(rows)
    tested = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert {r["doc_id"] for r in tested} == set(held_out)
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in tested) > 0.95 * len(tested)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    assert all(r["predicted"] == 0 for r in found if r["doc_id"] >= 1000)


@pytest.mark.parametrize(("given", "want"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)])
def test_toxicity_without_labels_of_both_kinds(spark, given, want):
    labels = spark.createDataFrame(given, "doc_id long, toxic int")
    model = toxicity.train_toxicity(table(spark, [(1, "a b", "en"), (2, "c", "en")]), labels)
    scores = toxicity.toxicity_scores(table(spark, [(1, "a b", "en"), (3, None, "en")]), model).collect()
    assert [round(r["score"]) for r in scores] == [want, want]
