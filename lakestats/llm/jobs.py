"""One function per corpus job: (spark, tables folder) -> DataFrame.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakestats.llm import alignment, bpe, decontaminate, exact, jaccard, language, pages, \
    quality, repeats, secrets, surrogates, warc
from lakestats.sources.tables import read_table

#: Key of the surrogates; set SURROGATE_KEY for texts that leave the house.
DEFAULT_KEY = "lakestats"


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_path() -> str:
    return vocabulary_path("byte_bpe_50k.tiktoken")


def surrogate_key() -> bytes:
    return os.environ.get("SURROGATE_KEY", DEFAULT_KEY).encode()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"),
                             bpe.ByteBpe(spark, rank_path()))


def secret_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document and how widely each is copied."""
    return secrets.secret_scan(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their 3-word shingles."""
    return jaccard.components(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, tokenizer fertility and verdict per document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"), rank_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other values."""
    return decontaminate.contamination_report(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings found elsewhere."""
    return repeats.remaining_texts(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return pages.page_texts(read_table(spark, tables_dir, "pages"))


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    return surrogates.surrogate_texts(read_table(spark, tables_dir, "documents"), surrogate_key())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.cross_predicted(read_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.alignment_report(
        read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"),
        vocabulary_path("piece_bpe_32k.model"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact.exact_groups(read_table(spark, tables_dir, "documents"))
