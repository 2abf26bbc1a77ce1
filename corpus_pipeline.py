"""Turn raw documents into packed training sequences, stage by stage.

Each stage gets what the one before it kept and returns documents with the same columns;
the last returns the pieces of the packed sequences.  ``run`` writes every stage's result,
so that a later failure does not repeat earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import decontamination, jobs, language_id, near_duplicates, packing, secret_scan
from pitwall.llm.storage import stored
from pitwall.sources.workspace import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike the labelled texts of every language."""
    model = language_id.train_languages(docs)
    return language_id.with_known_language(docs, model, language_id.usual_losses(docs, model))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of several equal rows; documents without words stay."""
    dropped = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    kept = docs.join(stored(dropped, "dropped"), "doc_id", "left_anti").select(*docs.columns)
    # Only ids are shuffled to find repeated rows, which are few.
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    cleaned = secret_scan.without_secrets(docs, fresh_dir(spark, "secret-ledger"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
