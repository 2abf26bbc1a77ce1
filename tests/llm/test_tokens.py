"""Encoding, packing and token files: exact round trips against the tokenizer itself."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing, token_files, tokens
from pitwall.sources.workspace import fresh_dir

ODD = ["a  b\n\n c   d", "<|endoftext|> a\n <|endoftext|>b", "", None, " ", "\n \n", "it's  we'll\tdon't", "é\x1c\x1f a 中文　 字",
       "a\r\n b", "a   b  c", "  lead", "trail  ", "a.b,c;;d x...  y 1,2.3 $5%", "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in ODD]


def documents(spark):
    return spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(ODD)], "doc_id long, text string, start int, ids int")


def test_pieces_encode_like_whole_texts(path, expected):
    ids, bounds = tokens.encoder(tokens.read_tokenizer(path)).encode(pa.array(ODD))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected


def test_packing_holds_every_id_once(spark, path, expected):
    rows = packing.pack_documents(documents(spark), path, capacity=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, ids in enumerate(expected):
        pieces = sorted(texts[doc_id])
        assert sum((p for _, p in pieces), []) == ids
        assert [start for start, _ in pieces] == np.cumsum([0, *(len(p) for _, p in pieces[:-1])]).tolist()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(documents(spark).limit(0), path).collect() == []


@pytest.mark.parametrize("scale", [1, 50, 10_000])
def test_patterns_use_up_the_demand_with_little_waste(scale):
    rng = random.Random(scale)
    demand = {length: rng.randint(1, 2 * scale) for length in range(1, 65)}
    used = defaultdict(int)
    patterns = packing.cutting_patterns(demand, 128)
    for pattern, times in patterns:
        assert sum(length * copies for length, copies in pattern.items()) <= 128
        for length, copies in pattern.items():
            used[length] += copies * times
    assert used == demand
    assert 128 * sum(times for _, times in patterns) <= 1.01 * sum(length * n for length, n in demand.items()) + 256


@pytest.fixture
def several_shards(spark):
    """Each partition of the documents writes a shard of its own."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_files_round_trip(spark, several_shards, path, expected):
    target = fresh_dir(spark, "tokens")
    more = spark.createDataFrame([(None, "no id", 0, 0), (3, "again", 0, 0)], documents(spark).schema)
    token_files.write_token_files(documents(spark).union(more), path, target)
    rows = token_files.read_token_files(spark, target).collect()
    found = {(r["doc_id"], r["ids"]) for r in rows}
    assert len(rows) == len(ODD) + 2
    assert {(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(expected)} < found
    assert None in {i for i, _ in found}
    some = token_files.find_documents(spark, target, [7, 0, 13, 7, 99]).collect()
    assert {(r["doc_id"], r["ids"]) for r in some} == {(i, np.array(expected[i], "<u4").tobytes()) for i in (0, 7, 13)}
    assert len({(r["part"], r["shard"]) for r in some}) > 1 and len(some) == 3


def test_listing_counts_ids_over_all_shards(spark, several_shards, path, expected):
    rows = token_files.token_file_listing(documents(spark), path).orderBy("doc_id").collect()
    sizes = [len(ids) for ids in expected]
    assert [(r["start"], r["n_tokens"]) for r in rows] == [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]


def test_shards_find_documents_by_key():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    starts = np.arange(len(keys) + 1) * 2
    content = token_files.shard_bytes(pa.array(keys), starts, np.arange(2 * len(keys)), 4, 0, 0)
    shard = token_files.Shard(content)
    assert np.array_equal(shard.find(keys), np.arange(len(keys)))
    assert (shard.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert shard.ids(7).tolist() == [14, 15]
    assert len(shard.prints) == len(keys)


def test_packing_a_large_batch_takes_little_memory(path):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": ["some words, " * 170] * 4000})
    definition = tokens.read_tokenizer(path)
    tokens.encoder(definition, 0)
    tracemalloc.start()
    pieces = sum(b.num_rows for b in packing._cut(iter([batch]), definition, 1024, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces >= 4000
    assert peak < 100 << 20
