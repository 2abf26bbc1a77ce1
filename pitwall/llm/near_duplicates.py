"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of band hashes are computed per document.  Every pair of one band
from each collection is the key of one hash table, so ``bands * bands`` tables need only
``2 * bands`` band hashes.  Documents that meet in a table are candidates, and each
candidate link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.graph import connected_components
from pitwall.llm.storage import stored
from pitwall.llm.words import mix, shingle_sets, slices, split_words

#: Members compared with one copy of their table's centre in one group.
GROUP_ROWS = 512
#: Counters for how common shingles are.  Shingles that share one look more common, which only costs time.
COUNTERS = 1 << 18


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, percent: int = 75, bands: int = 14, band_rows: int = 3
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document.

    Documents are linked if their shingle sets share at least ``percent`` % of their
    union; ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept``
    marks that document.  With the default bands a link at exactly 75 % is met in a table
    with probability 0.999.

    Null, empty and blank texts have no shingles and link with nothing.  A repeated row
    gives a repeated result.  A row without ``doc_id`` stays apart.  Columns other than
    ``doc_id`` and ``text`` are ignored.

    Documents with equal sets are one node, so copies cost nothing.  In each table the
    members are compared with one centre: first the document whose bands are the most
    common (an original among its edited copies), then, where a table still holds several
    components, with one drawn at random for the table.  Work therefore grows with the
    rows of a table, not with their pairs.  Documents that still meet others of another
    component are then paired by their rarest shingles, which misses no link among them.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = stored(
        texts.mapInArrow(
            partial(_features, width=shingle_words, bands=bands, band_rows=band_rows),
            "doc_id long, n_shingles long, set_id binary, bands array<long>",
        ),
        "features",
    )
    first = features.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id")
    nodes = stored(first.agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("set_id", "first.*"), "nodes")
    tables = stored(_tables(nodes, bands), "tables")
    check = partial(_confirmed, texts=texts, width=shingle_words, percent=percent)

    links = check(_with_centre(tables.withColumn("component_id", F.col("doc_id")), F.col("weight")))
    found = stored(connected_components(links), "components")
    placed = tables.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = stored(placed.withColumn("component_id", F.coalesce("component_id", "doc_id")), "placed")
    more = check(_with_centre(placed, F.xxhash64("doc_id", "key")))
    found = stored(connected_components(links.union(more)), "components")
    last = check(_with_rare_shingles(_apart(placed, found), texts, shingle_words, percent))
    known = found.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    found = stored(connected_components(known.union(last)), "components")

    named = nodes.select("set_id", F.col("doc_id").alias("id")).join(found, "id", "left")
    named = stored(named.select("set_id", F.coalesce("component_id", "id").alias("component_id")), "sets")
    result = features.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _features(batches: Iterator[pa.RecordBatch], width: int, bands: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    turns = mix(np.arange(9000, 9000 + 2 * bands * band_rows, dtype=np.uint64)) | np.uint64(1)
    for batch in slices(batches, "text", 1 << 20):
        sets = shingle_sets(split_words(batch.column("text")), width)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        hashes = np.zeros((len(sets), 2 * bands), np.uint64)
        if len(full):
            values = np.concatenate(sets)
            first = (np.cumsum(sizes) - sizes)[full]
            for band in range(2 * bands):
                total = np.full(len(full), band, np.uint64)
                for turn in turns[band * band_rows:(band + 1) * band_rows]:
                    total = mix(total + np.minimum.reduceat(values * turn, first))
                hashes[full, band] = total
        flat = pa.array(hashes.view(np.int64).ravel())
        offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * (2 * bands))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _tables(nodes: DataFrame, bands: int) -> DataFrame:
    """``(doc_id, weight, key)``: a row for each table in which the document can meet another.

    Bands that no other document has are left out before pairs are formed.  ``weight``
    grows with the number of documents that share the document's bands.
    """
    single = stored(nodes.select("doc_id", F.posexplode("bands").alias("band", "value")), "bands")
    common = stored(single.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1"), "common")
    shared = single.join(common, ["band", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("band", "value")).alias("bands"), F.sum("n").alias("n")
    )
    keys = F.flatten(F.transform(
        F.filter("bands", lambda x: x["band"] < bands),
        lambda x: F.transform(F.filter("bands", lambda y: y["band"] >= bands), lambda y: F.xxhash64(x, y)),
    ))
    weight = F.shiftleft("n", 20) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    return shared.select("doc_id", weight.alias("weight"), F.explode(keys).alias("key"))


def _with_centre(tables: DataFrame, order) -> DataFrame:
    """Candidate links ``(doc_id, centre)`` between components that meet in a table."""
    centres = tables.groupBy("key").agg(
        F.max_by("doc_id", order).alias("centre"),
        F.max_by("component_id", order).alias("of"),
        F.min("component_id").alias("low"),
        F.max("component_id").alias("high"),
    )
    centres = stored(centres.filter("low < high").select("key", "centre", "of"), "centres")
    return tables.join(centres, "key").filter("component_id != of").select("doc_id", "centre").distinct()


def _apart(tables: DataFrame, found: DataFrame) -> DataFrame:
    """``(doc_id, component_id)`` of the documents that meet one of another component in a table."""
    placed = tables.drop("component_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = stored(placed.select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")), "placed")
    mixed = placed.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    mixed = stored(mixed.filter("low < high").select("key"), "mixed")
    return stored(placed.join(mixed, "key").select("doc_id", "component_id").distinct(), "apart")


def _with_rare_shingles(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Candidate links ``(doc_id, centre)`` between components: every pair that can be alike enough.

    Each set is ordered from its rarest shingle to its most common.  After the first
    shingle that two sets share, they have at most the rest of either in common.  If that
    is too little for a link, they are no candidates; so a passage that many documents
    hold pairs only those that have hardly anything else.
    """
    members = stored(members.join(texts, "doc_id").select("doc_id", "component_id", "text"), "members")
    counts = members.mapInArrow(partial(_shingle_counts, width=width), "counter int, n long")
    counts = counts.groupBy("counter").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()  # at most COUNTERS rows
    common = np.ones(COUNTERS, np.int64)
    common[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    rare = stored(
        members.mapInArrow(
            partial(_rarest, width=width, percent=percent, common=common),
            "doc_id long, component_id long, size long, left long, shingle long",
        ),
        "rarest",
    )
    # Of two linked sets, the smaller has this much left after the first shingle that they share.
    first = rare.filter(F.col("left") * (100 + percent) >= 2 * percent * F.col("size"))
    groups = rare.groupBy("shingle").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    groups = stored(groups.filter("low < high").select("shingle"), "shared")
    first = stored(first.join(groups, "shingle"), "first")
    a, b = first.alias("a"), rare.alias("b")
    enough = F.least("a.left", "b.left") * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component_id") != F.col("b.component_id")) & enough)
    return pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("centre")).distinct()


def _shingle_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches, "text", 1 << 20):
        for found in shingle_sets(split_words(batch.column("text")), width):
            np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["counter", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles that can be the first one shared with a linked set, and how many are ``left`` from each on."""
    for batch in slices(batches, "text", 1 << 20):
        sets = shingle_sets(split_words(batch.column("text")), width)
        sizes, left, shingles = [], [], []
        for found in sets:
            n = common[(found % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((found, n))[:len(found) - -(-percent * len(found) // 100) + 1]
            order, rest = order[n[order] > 1], (len(found) - np.arange(len(order)))[n[order] > 1]
            sizes.append(len(order))
            left.append(rest)
            shingles.append(found[order])
        row = np.repeat(np.arange(len(sets)), sizes)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                batch.column("component_id").take(pa.array(row)),
                pa.array(np.array([len(s) for s in sets], np.int64)[row]),
                pa.array(np.concatenate(left)),
                pa.array(np.concatenate(shingles).view(np.int64)),
            ],
            ["doc_id", "component_id", "size", "left", "shingle"],
        )


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough, as links ``(a, b)``."""
    pairs = stored(pairs, "pairs")
    groups = stored(pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups")), "groups")
    pairs = pairs.join(groups, "centre").select(
        "centre", F.pmod(F.xxhash64("doc_id"), "groups").alias("part"), "doc_id", F.lit(1).alias("member")
    )
    centres = groups.select(
        "centre", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.col("centre").alias("doc_id"), F.lit(0)
    )
    rows = pairs.union(centres).join(texts, "doc_id").repartition("centre", "part")
    rows = rows.sortWithinPartitions("centre", "part", "member").select("centre", "part", "member", "doc_id", "text")
    return stored(rows.mapInArrow(partial(_alike, width=width, percent=percent), "a long, b long"), "confirmed")


def _alike(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    centre, own = None, None
    for batch in slices(batches, "text", 1 << 20):
        links = []
        sets = shingle_sets(split_words(batch.column("text")), width)
        columns = (batch.column(c).to_pylist() for c in ("centre", "member", "doc_id"))
        for group, member, doc_id, found in zip(*columns, sets, strict=True):
            if not member:
                centre, own = group, found
            elif group == centre:
                common = len(np.intersect1d(own, found, assume_unique=True))
                if common and 100 * common >= percent * (len(own) + len(found) - common):
                    links.append((doc_id, centre))
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
