"""The corpus pipeline as a whole and stage by stage, on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline
from pitwall.sources.workspace import fresh_dir

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "mo", "ti", "ru") for b in ("len", "sor", "vat", "nim", "dug")]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(12)]
    # A near copy, a benchmark passage, a secret, equal rows, and rows without text.
    texts += [texts[0] + " kalen", f"{texts[1][:150]} {PASSAGE} {texts[2][:150]}", f"{texts[3][::-1]} password=abcdef123"]
    return [(i, t, "en", len(t)) for i, t in enumerate(texts)] + [(4, texts[4], "en", 9), (50, None, "en", None), (51, "", None, 0), (50, None, "en", None)]


def stages_of(spark, rows, schema):
    data_dir = fresh_dir(spark, "pipeline-data")
    spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{data_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), name)
        yield name, docs, {r["doc_id"]: r["text"] for r in docs.collect()}, docs.count()
    yield "packing", corpus_pipeline.run(spark, data_dir), {}, 0


@pytest.mark.parametrize("schema", ["doc_id long, text string, lang string, n_chars int", "doc_id long, text string, lang string, size int"])
def test_every_stage_takes_effect(spark, rows, schema):
    left = set(range(15))
    for name, docs, texts, count in stages_of(spark, rows, schema):
        if name == "packing":
            assert {r["doc_id"] for r in docs.collect()} == left
            break
        left -= {"near_duplicates": {12}, "decontamination": {13}}.get(name, set())
        assert set(texts) == left
        assert count == len(left) + (name == "language")
        assert ("abcdef123" in texts[14]) == (name != "secrets")
        assert [f.name for f in docs.schema] == [c.split()[0] for c in schema.split(", ")]


def test_empty_table(spark):
    for name, docs, _, count in stages_of(spark, [], "doc_id long, text string, lang string"):
        assert count == 0 and docs.count() == 0, name
