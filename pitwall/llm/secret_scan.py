"""Scan texts for secrets through a ledger of what was scanned before.

Every text is a blob named by its SHA-256.  The ledger holds the findings of each blob
under each rule and rule version.  A run scans only the pairs that the ledger lacks, adds
them, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.storage import stored
from pitwall.sources.workspace import fresh_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` are findings if ``group`` of them has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: A raised version makes the next run scan all blobs for that rule again.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

_LEDGER = "blob binary, kind string, version int, spans array<struct<start: long, end: long>>"


def scan(documents: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger`` lacks of ``documents(text)``, add it, and return the whole ledger.

    The ledger is a folder of Parquet files ``(blob, kind, version, spans)``, made on first
    use; each run appends to it.  Spans are in characters with exclusive ends, apart from
    each other within a kind.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Copies of a text are merged before they are shuffled.
    blobs = documents.select(_blob().alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    known = _read(documents, ledger)
    if known is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = known.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    for rule in rules:
        found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        blobs = blobs.withColumn(rule.kind, F.when(~F.array_contains("seen", f"{rule.kind}:{rule.version}"), found))
    entries = F.array(*(_entry(rule) for rule in rules))
    found = stored(blobs.select("blob", F.inline(F.filter(entries, lambda e: e["found"].isNotNull()))), "scanned")
    nothing = F.array().cast("array<struct<start: long, end: long>>").alias("spans")
    clean = found.filter("size(found) = 0").select("blob", "kind", "version", nothing)
    clean.union(_spans(found, rules)).write.mode("append").parquet(ledger)
    return documents.sparkSession.read.schema(_LEDGER).parquet(ledger)


def findings(documents: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, secrets)`` for each text with secrets: its spans with their kinds, by start, then in the order of ``rules``."""
    current = documents.sparkSession.createDataFrame([(r.kind, r.version, k) for k, r in enumerate(rules)], "kind string, version int, rank int")
    spans = scan(documents, ledger, rules=rules).filter("size(spans) > 0").join(F.broadcast(current), ["kind", "version"])
    spans = spans.select("blob", "kind", "rank", F.inline("spans")).distinct()
    secret = F.struct("start", "rank", "end", "kind")
    return stored(spans.groupBy("blob").agg(F.array_sort(F.collect_list(secret)).alias("secrets")), "findings")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of findings of each kind and all spans as ``kind:start:end``, from a new ledger.

    Repeated rows are reported each; a document without findings has zeros and empty text.
    """
    documents = documents.select("doc_id", "text")
    found = findings(documents, fresh_dir(documents.sparkSession, "secret-ledger"))
    rows = documents.select("doc_id", _blob().alias("blob")).join(found, "blob", "left")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = F.coalesce(spans, F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("secrets", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return rows.select(
        "doc_id", *(count(rule.kind) for rule in RULES), F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans")
    )


def without_secrets(documents: DataFrame, ledger: str, *, mark: str = "<removed>") -> DataFrame:
    """The documents with ``mark`` in place of each secret; all other columns and texts stay as they were."""
    found = findings(documents, ledger).select(F.col("blob").alias("_found_blob"), F.col("secrets").alias("_found_secrets"))
    rows = documents.join(found, _blob() == F.col("_found_blob"), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, secret: Column) -> Column:
        """Copy the text up to the secret; spans that overlap get one mark."""
        between = F.substring("text", done["at"].cast("int") + 1, (secret["start"] - done["at"]).cast("int"))
        text = F.when((secret["start"] >= done["at"]), F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], secret["end"]).alias("at"))

    cleaned = F.aggregate("_found_secrets", start, step, lambda done: F.concat(done["text"], F.substring("text", done["at"].cast("int") + 1, F.length("text"))))
    columns = [F.coalesce(cleaned, "text").alias(c) if c == "text" else documents[c] for c in documents.columns]
    return rows.select(*columns)


def _blob() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256))


def _read(documents: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return documents.sparkSession.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _entry(rule: Rule) -> Column:
    """The matches of a rule and the lengths of the texts between them."""
    found = F.col(rule.kind)
    gaps = F.when(F.size(found) > 0, F.transform(F.split("text", rule.pattern, -1), lambda x: F.length(x)))
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), found.alias("found"), gaps.alias("gaps"))


def _spans(found: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Turn matches into spans: each starts where all gaps and matches before it end."""
    each = found.filter("size(found) > 0").select(
        "blob", "kind", "version", F.posexplode(F.arrays_zip("found", "gaps")).alias("number", "part")
    )
    # After the last match only a gap follows.
    length = F.coalesce(F.length("part.found"), F.lit(0))
    end = F.sum(F.col("part.gaps") + length).over(Window.partitionBy("blob", "kind", "version").orderBy("number"))
    span = F.struct((end - length).alias("start"), end.alias("end"))
    wanted = F.lit(False)
    for rule in rules:
        secret = F.regexp_extract("part.found", rule.pattern, rule.group)
        wanted |= (F.col("kind") == rule.kind) & (F.length(secret) >= rule.least)
    placed = each.select("blob", "kind", "version", span.alias("span"), wanted.alias("wanted"))
    spans = F.array_sort(F.collect_list(F.when(F.col("wanted"), F.col("span"))))
    return placed.groupBy("blob", "kind", "version").agg(spans.alias("spans"))
