"""The text operators as complete jobs over a data folder.

``data_dir`` holds one Parquet table each for ``documents``, ``benchmark``, ``embeddings``,
``labels`` and ``pages``.  The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names
unless its path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import (
    collocations,
    decontamination,
    language_id,
    language_model,
    lexical_search,
    near_duplicates,
    near_vectors,
    packing,
    secret_scan,
    token_files,
    toxicity,
    url_reputation,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from the others."""
    return language_model.score_report(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from its text alone."""
    return language_id.language_report(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and of which items."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of almost parallel embeddings within each label."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rules and host reputation."""
    return url_reputation.page_verdicts(_table(spark, data_dir, "pages"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with one to keep in each."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary shards and list what the shards hold."""
    return token_files.token_file_listing(_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in each document."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    found = collocations.collocations(_table(spark, data_dir, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of the others."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, by their words."""
    return lexical_search.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
